"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Each job returns a compact report in which long outputs, such as texts and token ids, are replaced by SHA-256 digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.bpe import encode_texts
from aerolag.llm.decontamination import find_contamination
from aerolag.llm.grid_whitening import fit_grid_whitening
from aerolag.llm.licenses import scan_licenses
from aerolag.llm.minhash import cluster_by_jaccard
from aerolag.llm.neighbours import find_nearest_neighbours
from aerolag.llm.quality import fit_quality_model
from aerolag.llm.shingles import JaccardSimilarity
from aerolag.llm.simhash import cluster_near_duplicates
from aerolag.llm.storage import materialize
from aerolag.llm.substring_dedup import remove_repeated_words
from aerolag.llm.suffix_dedup import remove_repeated_bytes
from aerolag.llm.toxicity import ToxicityModel, fit_toxicity_model
from aerolag.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from aerolag.llm.vector_codes import fit_codebooks
from aerolag.llm.vectors import Quantizer
from aerolag.operators.joins import as_lookup
from aerolag.session import ensure_scan_parallelism
from aerolag.sources.tables import read_with_inferred_schema

BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with ``doc_id``, ``text`` and any other stored columns."""
    return ensure_scan_parallelism(
        read_with_inferred_schema(spark, data_dir, "documents"), "doc_id"
    )


def resolve_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def train_production_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the production toxicity model, holding out a third of the labels for testing."""
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, its permissiveness score and the positions of the three base notices."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(F.flatten(base_findings["labels"]))), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 4-word shingles and its cluster, linking pairs within Hamming distance 4."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, best-matching rule and verdict. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    verdicts = apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = train_production_toxicity_model(
        docs, read_with_inferred_schema(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        *_prediction_columns(
            _is_toxicity_holdout(), F.col("toxicity"), TOXICITY_THRESHOLD
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's kNN quality score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = _doc_id_bucket(5) == 0
    model = fit_quality_model(
        docs, read_with_inferred_schema(spark, data_dir, "labels").filter(~is_holdout)
    )
    return model.score(docs).select(
        *_prediction_columns(is_holdout, F.col("quality"), QUALITY_THRESHOLD)
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count removed per document as 35-word duplicates, and a digest of the space-joined remainder."""
    deduplicated = remove_repeated_words(
        read_documents(spark, data_dir), single_spaces=True
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        resolve_vocabulary_path(tokenizer_dir),
        decode_again=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest_match.length").alias("longest_match_words"),
        F.col("longest_match.start").alias("longest_match_start"),
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the byte and span counts removed per document as 200-byte duplicates, and a digest of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at 80% Jaccard similarity of 4-word shingles, and whether it is the one kept."""
    return cluster_by_jaccard(
        read_documents(spark, data_dir),
        similarity=JaccardSimilarity(words=4, percent=80),
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first 16 whitened components of every embedding, one per row, with precision metrics for the fit.

    Entries are quantized to longs as ``floor(64 * c) + 1000000``. The fit uses the ``n`` distinct vectors, whose sums
    are ``S``. ``deviation`` is the exact sum of ``(n * x - S) ** 2``, or null if it overflows a long.
    """
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_grid_whitening(
        vectors, components=16, grid=Quantizer(scale=64, offset=1_000_000)
    )
    components = F.posexplode(F.lit(model.whitening.explained)).alias("at", "explained")
    return (
        model.transform(vectors)
        .select("*", components)
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.mean.count).cast("long").alias("n"),
            "deviation",
            F.get("whitened", "at").alias("whitened"),
            "explained",
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's 16 indexes into 64-entry codebooks, its squared error and its label's total error."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    encoded = materialize(
        codebooks.encode(vectors).select("vec_id", "label", "code", "error")
    )
    label_errors = as_lookup(
        encoded.groupBy(F.col("label").alias("of_label")).agg(
            F.sum("error").alias("label_error")
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return encoded.join(
        label_errors, F.col("label").eqNullSafe(F.col("of_label")), "left"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _doc_id_bucket(num_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets


def _is_toxicity_holdout() -> Column:
    return _doc_id_bucket(3) == 1


def _prediction_columns(
    is_holdout: Column, score: Column, threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_holdout.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
