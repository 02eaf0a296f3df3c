"""Ridge regression on one-hot encoded categorical features of any cardinality.

The normal equations are solved by conjugate gradients. If the weights are small enough to broadcast, each iteration is
one pass over the cached rows, with no shuffle of those rows (`aerolag.models.indicator_sums`). Otherwise, one pass counts
the co-occurrences of each pair of values, giving the equations as a sparse table, and the same iterations run as joins.
Neither the weights nor the equations therefore have to fit on one machine.

The ill-conditioning comes from frequent values, since the penalty dominates the counts of rare ones. The bounded-size
block of frequent values is therefore inverted exactly as a preconditioner, so the iteration count does not grow with
the table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aerolag.functions.columns import alias_columns, number
from aerolag.models.indicator_sums import (
    count_cooccurrences,
    gram_product,
    pack_index_blocks,
)
from aerolag.operators.cleaning import drop_incomplete_rows
from aerolag.operators.encoding import join_category_values
from aerolag.operators.joins import hint_sort_merge_join
from aerolag.operators.ordering import write_sorted
from aerolag.operators.reshape import create_summary_table
from aerolag.session import cached, checkpoint, new_temp_path
from aerolag.sources.commits import CommitFolder

INTERCEPT = "intercept"
FREQUENT_VALUES = 2000
# A vector of this many weights takes 16 MB.
MAX_BROADCAST_WEIGHTS = 2_000_000

_MAX_ITERATIONS = 500


def fit_effects(
    df: DataFrame,
    categories: Mapping[str, Column],
    label: str,
    alpha: float,
    tolerance: float = 0.001,
    frequent_values: int = FREQUENT_VALUES,
) -> DataFrame:
    """Fit the weights that minimise mean(error^2)/2 + alpha * sum(weight^2)/2.

    Returns ``category``, ``value`` (as a string) and ``weight``. The unpenalised intercept is stored under the category
    `INTERCEPT`. Every prediction is within ``tolerance`` of the exact solution's. Unlabelled rows are dropped, and the
    result is empty if no rows remain.
    """
    if alpha <= 0:
        raise ValueError(f"Only a positive alpha makes the weights unique, got {alpha}")
    labelled = drop_incomplete_rows(df, [label])
    row_terms = labelled.select(
        F.array_compact(F.array(_terms(categories))).alias("terms"), label
    )
    aggregates = F.count("*").alias("rows"), F.sum(number(label)).alias("total")
    term_stats = (
        labelled.select(F.explode(F.array(_terms(categories))).alias("term"), label)
        .groupBy("term")
        .agg(*aggregates)
    )
    terms, metrics = _checkpoint_with_metrics(
        term_stats.dropna(subset="term"),
        rows=F.zeroifnull(F.max("rows")),
        terms=F.count("*"),
    )
    penalty = alpha * metrics["rows"]
    term_penalty = F.when(F.col("term") != f"{INTERCEPT}=", penalty).otherwise(0.0)

    # Every eigenvalue is at least the penalty divided by the number of terms per row, so the residual bounds the error.
    max_residual = (
        tolerance * min(penalty, metrics["rows"]) / (2 * (len(categories) + 1) ** 1.5)
    )
    if 0 < metrics["terms"] <= MAX_BROADCAST_WEIGHTS:
        indexed_terms = _rank_by_frequency(terms.withColumn("penalty", term_penalty))
        with cached(
            pack_index_blocks(
                _places(labelled, categories, indexed_terms), metrics["rows"]
            )
        ) as blocks:
            solution = _solve_with_arrays(
                blocks, indexed_terms, max_residual, frequent_values
            )
    else:
        combinations = row_terms.groupBy("terms").agg(*aggregates)
        pairs = combinations.withColumn("term", F.explode("terms")).withColumn(
            "other", F.explode("terms")
        )
        pairs = pairs.groupBy("term", "other").agg(
            F.sum("rows").alias("rows"), F.sum("total").alias("total")
        )
        entry = F.col("rows") + F.when(
            F.col("term") == F.col("other"), term_penalty
        ).otherwise(0.0)
        solution = _solve_with_joins(
            checkpoint(pairs).withColumn("entry", entry), max_residual, frequent_values
        )
    return solution.select(*_parse_term(), "weight")


def add_prediction(
    df: DataFrame, categories: Mapping[str, Column], effects: DataFrame, output_col: str
) -> DataFrame:
    """Add a prediction column: the intercept plus the weights of the row's values. Null or unseen values add 0."""
    (intercept,) = (
        effects.filter(F.col("category") == INTERCEPT)
        .agg(F.zeroifnull(F.sum("weight")))
        .first()
    )
    weight_lookups = {
        f"_weight_{i}": category for i, category in enumerate(categories.items())
    }
    with_weights = join_category_values(
        df, effects.select("category", "value", "weight"), weight_lookups
    )
    return with_weights.select(
        *df.columns,
        sum(map(F.zeroifnull, weight_lookups), F.lit(intercept)).alias(output_col),
    )


def _terms(categories: Mapping[str, Column]) -> list[Column]:
    if INTERCEPT in categories or any("=" in name for name in categories):
        raise ValueError(
            f"A category cannot be called {INTERCEPT} or have '=' in its name"
        )
    values = {INTERCEPT: F.lit(""), **categories}
    return [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in values.items()
    ]


def _parse_term() -> list[Column]:
    return [
        F.split("term", "=", 2)[i].alias(name)
        for i, name in enumerate(["category", "value"])
    ]


def _rank_by_frequency(terms: DataFrame) -> DataFrame:
    """Assign each term a 1-based index, ``place``, in descending order of frequency."""
    folder = CommitFolder(
        terms.sparkSession, new_temp_path(terms.sparkSession, "terms")
    )
    return write_sorted(
        terms.withColumn("rarity", -F.col("rows")), ["rarity", "term"], folder, "place"
    )


def _places(
    df: DataFrame, categories: Mapping[str, Column], terms: DataFrame
) -> DataFrame:
    """Encode each row as the indexes of its terms, using 0 for a null value."""
    index_lookups = {
        f"_place_{i}": category
        for i, category in enumerate({INTERCEPT: F.lit(""), **categories}.items())
    }
    return (
        join_category_values(df, terms.select(*_parse_term(), "place"), index_lookups)
        .select(*index_lookups)
        .fillna(0)
    )


def _solve_with_arrays(
    blocks: RDD, terms: DataFrame, max_residual: float, frequent_values: int
) -> DataFrame:
    """Run preconditioned conjugate gradients, storing the vectors as NumPy arrays ordered by term index."""
    term_stats = (
        terms.select("place", F.col("rows").cast("double"), "penalty", "total")
        .toArrow()
        .sort_by("place")
    )
    indexes, counts, penalties, residual = (
        column.to_numpy() for column in term_stats.columns
    )
    diagonal = counts + penalties
    num_frequent = min(frequent_values, len(indexes))
    inverse = np.linalg.inv(
        count_cooccurrences(blocks, num_frequent) + np.diag(diagonal[:num_frequent])
    )
    weights = np.zeros(len(indexes))
    direction = np.zeros(len(indexes))
    prev_rho = math.inf
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max_residual:
            weights_df = terms.sparkSession.createDataFrame(
                pa.table({"place": indexes, "weight": weights})
            )
            return terms.join(hint_sort_merge_join(weights_df), "place")
        preconditioned = np.append(
            inverse @ residual[:num_frequent],
            residual[num_frequent:] / diagonal[num_frequent:],
        )
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        matvec = gram_product(blocks, direction) + penalties * direction
        step_size = rho / (direction @ matvec)
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
    raise RuntimeError(f"The weights did not converge in {_MAX_ITERATIONS} steps")


def _solve_with_joins(
    matrix: DataFrame, max_residual: float, frequent_values: int
) -> DataFrame:
    """Run preconditioned conjugate gradients, storing the vectors as DataFrame columns with one row per ``term``."""
    diagonal = matrix.filter("term = other")
    precondition = _build_preconditioner(
        matrix, diagonal.orderBy(F.desc("rows"), "term").limit(frequent_values)
    )
    vectors = diagonal.selectExpr(
        "term",
        "entry AS diagonal",
        "0D AS weight",
        "total AS residual",
        "0D AS direction",
    )
    prev_rho = math.inf
    for _ in range(_MAX_ITERATIONS):
        vectors, metrics = _checkpoint_with_metrics(
            vectors, squares=F.sum(F.col("residual") ** 2)
        )
        if math.sqrt(metrics["squares"] or 0) <= max_residual:
            return vectors
        vectors, metrics = _checkpoint_with_metrics(
            precondition(vectors), alignment=F.sum(F.col("residual") * F.col("guess"))
        )
        direction = F.col("guess") + metrics["alignment"] / prev_rho * F.col(
            "direction"
        )
        vectors = vectors.withColumn("direction", direction).drop("guess")
        prev_rho = metrics["alignment"]

        products = matrix.join(
            hint_sort_merge_join(
                vectors.select(F.col("term").alias("other"), "direction")
            ),
            "other",
        )
        matvec = products.groupBy("term").agg(
            F.sum(F.col("entry") * F.col("direction")).alias("effect")
        )
        vectors, metrics = _checkpoint_with_metrics(
            vectors.join(matvec, "term"),
            curvature=F.sum(F.col("direction") * F.col("effect")),
        )
        step_size = prev_rho / metrics["curvature"]
        vectors = vectors.withColumns(
            {
                "weight": F.col("weight") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("effect"),
            }
        ).drop("effect")
    raise RuntimeError(f"The weights did not converge in {_MAX_ITERATIONS} steps")


def _build_preconditioner(
    matrix: DataFrame, frequent_terms: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the preconditioned ``residual`` as the ``guess`` column.

    Everything collected or broadcast here is limited to one row per frequent term or per pair of frequent terms.
    """
    spark = matrix.sparkSession
    terms = [term for (term,) in frequent_terms.select("term").collect()]
    term_indexes = F.broadcast(
        create_summary_table(spark, enumerate(terms), "place int, term string")
    )
    block = matrix.join(term_indexes, "term").join(
        term_indexes.toDF("other_place", "other"), "other"
    )
    rows, columns, entries = (
        column.to_numpy()
        for column in block.select("place", "other_place", "entry").toArrow()
    )
    dense = np.zeros((len(terms), len(terms)))
    dense[rows, columns] = entries
    inverse = np.linalg.inv(dense)

    def precondition(vectors: DataFrame) -> DataFrame:
        residual = [
            value
            for _, value in sorted(
                vectors.join(term_indexes, "term").select("place", "residual").collect()
            )
        ]
        block_solution = create_summary_table(
            spark,
            zip(terms, (inverse @ residual).tolist()),
            "term string, guess double",
        )
        preconditioned = F.coalesce("guess", F.col("residual") / F.col("diagonal"))
        return vectors.join(F.broadcast(block_solution), "term", "left").withColumn(
            "guess", preconditioned
        )

    return precondition


def _checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    observation = Observation()
    return (
        checkpoint(df.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )
