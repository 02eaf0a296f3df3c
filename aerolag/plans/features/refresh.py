"""Incrementally refresh the airport feature table without rereading previously processed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.features.history import LAGGED_WEEK_FRAME
from aerolag.functions.columns import number
from aerolag.operators.rolling import aggregate_by_key_and_date
from aerolag.schemas import DATE, DOUBLE, LONG, schema_of
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table

_AIRPORT_KEY = "origin_airport_id"
_SUM_COLUMNS = ("flight_count", "delay_count", "delay_sum")

# Store sums alongside the means so the means can be recomputed for late-arriving data.
AIRPORT_FEATURES_SCHEMA = schema_of(
    origin_airport_id=LONG,
    fl_date=DATE,
    flight_count=LONG,
    delay_count=LONG,
    delay_sum=DOUBLE,
    mean_dep_delay=DOUBLE,
    dep_delay_by_origin=DOUBLE,
)


def airport_features_table(output: JobOutput) -> KeyedTable:
    """Return the airport feature table, keyed by origin and date."""
    return KeyedTable(
        output.spark,
        output.path("airport_features"),
        AIRPORT_FEATURES_SCHEMA,
        [_AIRPORT_KEY, "fl_date"],
    )


def merge_load(table: KeyedTable, flights: DataFrame, load_id: str) -> None:
    """Upsert the features for a batch of new flights, unless ``load_id`` has already been applied.

    A late-arriving record can add a date, shifting every subsequent window frame for its airport. Each airport's rows
    are therefore rewritten from its earliest date in the batch onward.
    """
    if load_id in table.loads():
        return
    delay = number("dep_delay")
    batch_totals = aggregate_by_key_and_date(
        flights,
        [_AIRPORT_KEY],
        "fl_date",
        flight_count=F.count("*"),
        delay_count=F.count(delay),
        delay_sum=F.sum(delay),
    )
    combined = batch_totals.withColumn("touched", F.col("fl_date")).unionByName(
        table.read(), allowMissingColumns=True
    )
    daily = combined.groupBy(table.key).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        F.min("touched").alias("touched"),
    )
    updated = daily.withColumn(
        "mean_dep_delay", F.try_divide("delay_sum", "delay_count")
    ).withColumns(
        {
            "dep_delay_by_origin": LAGGED_WEEK_FRAME.mean(
                "mean_dep_delay", [_AIRPORT_KEY], "fl_date"
            ),
            "affected": F.count("touched").over(
                Window.partitionBy(_AIRPORT_KEY).orderBy("fl_date")
            )
            > 0,
        }
    )
    table.upsert(load_id, updated.filter("affected"))


def rolling_feature_refresh(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored airport features with flights appended since the last run, and return the features.

    New flights are split into ``loads`` batches by ``flight_id`` range. Each range's upper bound is its load ID,
    which serves as the high-water mark for the next run or a restart.
    """
    table = airport_features_table(JobOutput(spark, output_dir))
    flight_id = F.col("flight_id")
    pending = read_table(spark, data_dir, "flights")
    if applied_loads := table.loads():
        pending = pending.filter(flight_id > int(applied_loads[-1]))

    min_id, max_id = pending.agg(F.min(flight_id), F.max(flight_id)).first()
    if min_id is not None:
        for upper_bound in sorted(
            {
                min_id + (max_id - min_id) * load_number // loads
                for load_number in range(1, loads + 1)
            }
        ):
            merge_load(
                table, pending.filter(flight_id <= upper_bound), str(upper_bound)
            )
            pending = pending.filter(flight_id > upper_bound)
    return table.read().drop("delay_count", "delay_sum")
