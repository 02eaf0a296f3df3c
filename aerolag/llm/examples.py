"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.storage import materialize
from aerolag.operators.joins import as_lookup
from aerolag.operators.sampling import sample_exactly


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, size: int, doc_id: str, text: str
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for at most ``size`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, null ids and empty texts are dropped. Rows are deduplicated by id, keeping the maximum
    label and the minimum text. Sampling runs on the ids, so only the sampled texts are shuffled.
    """
    texts = docs.select(
        F.col(doc_id).alias("id"), F.make_valid_utf8(text).alias("text")
    )
    numeric_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).try_cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = sample_exactly(
        materialize(valid_labels.join(texts.select("id"), "id", "semi")), size, "id"
    )
    # Set the partition count explicitly, or AQE would coalesce a small sample into a single partition.
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sampled_docs = texts.join(as_lookup(sampled_labels), "id").repartition(
        num_partitions, "id"
    )
    return materialize(
        sampled_docs.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .filter("text != ''")
    )
