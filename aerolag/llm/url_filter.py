"""Filter URLs against allow/block lists that may contain millions of rules.

Spark range-partitions the rules by XXH64 digest, and each task writes its sorted partition as an Arrow file. Executors
memory-map those files, so all Python workers on a machine share one copy and a lookup touches only the pages visited by
its binary search. The index size is therefore limited by executor disk, and no process ever loads it fully into memory.
"""

from __future__ import annotations

import math
import posixpath
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import expand_ranges
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.storage import materialize
from aerolag.session import new_temp_path
from aerolag.sources import files

ALLOW, BLOCK = "allow", "block"
INDEX_FILE_BYTES = 64 * 2**20
MAX_INDEX_BYTES = 64 * 2**30

# Must match the seed of Spark's xxhash64.
_SEED = 42
_BYTES_PER_ENTRY = 40
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    file_bytes: int = INDEX_FILE_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` (its host and path, or null) and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path; a null path matches every path. The longest
    rule takes precedence, with ties broken by longer host and then in favour of ``block``. Unmatched URLs get the
    ``default`` verdict. Rules without a host or verdict are ignored, and duplicate pages get identical results.

    ``pages`` is never shuffled, and matching a URL of any length costs little more than reading it. The index is split
    into files of about ``file_bytes``. Its size is checked before executors fetch it, and exceeding
    ``max_index_bytes`` raises ``ValueError``.
    """
    rules = materialize(_deduplicate_rules(rules))
    entry_bytes = F.octet_length("host") + F.octet_length("path") + _BYTES_PER_ENTRY
    is_malformed = (
        ~F.col("verdict").isin(ALLOW, BLOCK)
        | F.col("host").contains("/")
        | F.col("path").rlike("^[^/]")
    )
    stats_df = rules.agg(
        F.zeroifnull(F.sum(2 * entry_bytes)),
        F.max(F.length("host")),
        F.count_if(is_malformed),
    )
    index_bytes, max_host_length, malformed_count = stats_df.first()
    if malformed_count or default not in (ALLOW, BLOCK):
        raise ValueError(
            f"Verdicts are {ALLOW} or {BLOCK}, hosts hold no slash, and paths start with one"
        )
    if index_bytes > max_index_bytes:
        raise ValueError(
            f"The index would take up to {index_bytes} bytes on every executor's disk; raise max_index_bytes"
        )

    sanitized_url = F.coalesce(F.make_valid_utf8(url), F.lit(""))
    host, path = (
        F.regexp_extract(sanitized_url, _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    # Keep only the longest host suffix that any rule could match, however many labels the host has.
    host_suffix = F.right(
        F.concat(F.lit("."), "host"), F.lit((max_host_length or 0) + 1)
    )
    file_names = _publish_index(rules, max(math.ceil(index_bytes / file_bytes), 1))
    schema = "rule string, verdict string"
    result_df = add_batch_columns(
        parsed_df,
        ["path", host_suffix],
        schema,
        lambda: partial(_look_up, DigestIndex.open(file_names)),
    )
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


class DigestIndex:
    """Lookup table keyed by the string ``entry``, stored as non-overlapping partitions sorted by its ``digest``."""

    def __init__(self, *partitions: pa.RecordBatch):
        self._ranges = sorted(partitions, key=lambda batch: batch["digest"][0].as_py())
        self._firsts = np.array(
            [batch["digest"][0].as_py() for batch in self._ranges], np.int64
        )

    @classmethod
    def open(cls, file_names: list[str]) -> DigestIndex:
        """Memory-map index files distributed with ``SparkContext.addFile``, without loading them."""
        return cls(
            *[
                pa.ipc.open_stream(
                    pa.memory_map(SparkFiles.get(name))
                ).read_next_batch()
                for name in file_names
            ]
        )

    def find(self, keys: list[str], column: str) -> list[tuple[int, object]]:
        """Return (position in ``keys``, ``column`` value) for each key found. Hash collisions are filtered out."""
        hashes = map(xxhash.xxh64_intdigest, map(str.encode, keys), repeat(_SEED))
        digests = np.fromiter(hashes, np.uint64).view(np.int64)
        key_array = pa.array(keys, pa.string())
        order, matches = np.argsort(digests), []
        for batch, key_indices in zip(
            self._ranges,
            np.split(order, np.searchsorted(digests[order], self._firsts))[1:],
        ):
            if len(key_indices):
                starts, ends = (
                    batch["digest"].to_numpy().searchsorted(digests[key_indices], side)
                    for side in ("left", "right")
                )
                probe_indices = np.repeat(key_indices, ends - starts)
                row_indices = expand_ranges(starts, ends)
                is_match = pc.equal(
                    key_array.take(probe_indices), batch["entry"].take(row_indices)
                ).to_numpy(zero_copy_only=False)
                matches += zip(
                    probe_indices[is_match].tolist(),
                    batch[column].take(row_indices[is_match]).to_pylist(),
                )
        return sorted(matches)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter("host != '' AND verdict IS NOT NULL")
    keys = _ascii_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias(
        "path"
    )
    return valid_df.groupBy(*keys).agg(F.max("verdict").alias("verdict"))


def _collect_path_lengths(rules: DataFrame) -> DataFrame:
    return rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("path_lengths")
    )


def _publish_index(rules: DataFrame, file_count: int) -> list[str]:
    """Write the index to shared storage from the tasks, distribute it to every executor, and return its file names.

    The index has one entry per rule, plus one per host listing the path lengths of that host's rules.
    """
    rule_entries_df = rules.select(F.concat("host", "path").alias("entry"), "verdict")
    entries_df = rule_entries_df.join(
        _collect_path_lengths(rules).withColumnRenamed("host", "entry"), "entry", "full"
    )
    partitioned_df = entries_df.withColumn(
        "digest", F.xxhash64("entry")
    ).repartitionByRange(file_count, "digest")
    spark = rules.sparkSession
    index_dir = new_temp_path(spark, "url-rules")
    # The text writer copies the bytes verbatim and appends a newline, which the Arrow reader never reaches.
    streams_df = partitioned_df.mapInArrow(
        _serialize_arrow_stream, "first long, content binary"
    ).selectExpr("first", "string(content)")
    streams_df.write.partitionBy("first").text(index_dir, compression="none")
    paths = files.glob(spark, f"{index_dir}/first=*/part-*")
    for path in paths:
        spark.sparkContext.addFile(path)
    return list(map(posixpath.basename, paths))


def _serialize_arrow_stream(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort a partition's entries by digest and serialise them as a single-batch Arrow IPC stream."""
    if batches := list(batches):
        entries = pa.Table.from_batches(batches).sort_by("digest").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, entries.schema) as writer:
            writer.write_table(entries)
        yield pa.record_batch(
            {"first": [entries["digest"][0]], "content": [sink.getvalue().to_pybytes()]}
        )


def _look_up(index: DigestIndex, paths: pa.Array, host_ends: pa.Array) -> ColumnBatch:
    """Find each URL's best rule: probe the host and its parent domains, then path prefixes of their rules' lengths."""
    paths = paths.to_pylist()
    domains = []
    for row, suffix in enumerate(host_ends.to_pylist()):
        while suffix := suffix.partition(".")[2]:
            domains.append((row, suffix))
    candidates = sorted(
        (len(domain) + length, len(domain), row, domain + paths[row][:length])
        for idx, path_lengths in index.find(
            [domain for _, domain in domains], "path_lengths"
        )
        for row, domain in [domains[idx]]
        for length in path_lengths
        if length <= len(paths[row])
    )
    rules = [None] * len(paths)
    verdicts = [None] * len(paths)
    for idx, verdict in index.find([rule for *_, rule in candidates], "verdict"):
        *_, row, rule = candidates[idx]
        rules[row], verdicts[row] = rule, verdict
    return {"rule": rules, "verdict": verdicts}
