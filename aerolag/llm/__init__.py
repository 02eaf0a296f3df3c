"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

Unless documented otherwise, an operator preserves all input rows and columns and appends its output columns. An
input column with the same name as an output column is overwritten; no other name collisions are possible. Null text
is treated as an empty string, and an empty input gives an empty result.

Documents are never truncated. A very long document is processed on its own, in full, by a single task, so its size
is limited by task memory and ultimately by Spark's 2 GB limit per value. Each operator documents its approximate
memory usage for a 20 MB document.

Nothing else in the library imports this package.
"""

from aerolag.session import register_pickle_by_value

register_pickle_by_value(__name__)
