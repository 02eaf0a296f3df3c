"""Validate flight reports against the column definitions and detect duplicates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import ROW_ID_COL
from aerolag.functions.calendar import is_clock_time
from aerolag.functions.columns import alias_columns, number
from aerolag.operators.duplicates import content_digest, find_duplicate_ids
from aerolag.schemas import drop_fields
from aerolag.session import checkpoint, ensure_scan_parallelism
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table

DUPLICATE_RULE = "repeated"

_KEY_COLUMNS = (
    "fl_date",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
)
_CLOCK_TIME_COLUMNS = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
_TOLERANCE_MINUTES = 0.5


def row_rules() -> dict[str, Column]:
    """Map each row-level rule to a predicate that is true on violation. A null result is not a violation."""
    actual_elapsed = number("actual_elapsed_time")
    scheduled_elapsed = number("crs_elapsed_time")
    implied_elapsed = number("taxi_out") + number("air_time") + number("taxi_in")
    implied_delay = number("dep_delay") + actual_elapsed - scheduled_elapsed
    return {
        "missing_key": reduce(operator.or_, map(F.isnull, _KEY_COLUMNS)),
        "bad_clock": ~reduce(operator.and_, map(is_clock_time, _CLOCK_TIME_COLUMNS)),
        "bad_duration": scheduled_elapsed <= 0,
        "elapsed_mismatch": F.abs(implied_elapsed - actual_elapsed)
        > _TOLERANCE_MINUTES,
        "delay_mismatch": F.abs(implied_delay - number("arr_delay"))
        > _TOLERANCE_MINUTES,
        "missing_delay": number("arr_delay").isNull()
        & (F.col("cancelled") == 0)
        & (F.col("diverted") == 0),
    }


def find_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated ``rule``. The wide input rows are scanned once and never shuffled."""
    violated_rules = F.array_compact(
        F.array(
            [F.when(is_violated, rule) for rule, is_violated in row_rules().items()]
        )
    )
    digest_cols = content_digest(drop_fields(flights.schema, [ROW_ID_COL]))
    checked_df = checkpoint(
        flights.select(
            ROW_ID_COL, *alias_columns(digest_cols), violated_rules.alias("broken")
        )
    )
    duplicates_df = find_duplicate_ids(
        checked_df, ROW_ID_COL, list(digest_cols)
    ).withColumn("rule", F.lit(DUPLICATE_RULE))
    return checked_df.select(ROW_ID_COL, F.explode("broken").alias("rule")).unionByName(
        duplicates_df
    )


def flight_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each flight's rule violations and report the violation count per rule."""
    output = JobOutput(spark, output_dir)
    count_exprs = {
        rule: F.count_if(F.col("rule") == rule)
        for rule in (*row_rules(), DUPLICATE_RULE)
    }
    violations = find_violations(
        ensure_scan_parallelism(read_table(spark, data_dir, "flights"), ROW_ID_COL)
    )
    written_df, rows_per_rule = output.write_measured(
        "violations", violations, count_exprs
    )
    output.report("rows_per_rule", rows_per_rule)
    return written_df
