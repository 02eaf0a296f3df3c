"""Maintain a deduplicated flight history from incremental loads that contain duplicates and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from aerolag.features.labels import ROW_ID_COL
from aerolag.functions.columns import alias_columns
from aerolag.operators.cleaning import nan_to_null
from aerolag.operators.duplicates import content_digest, split_unique_key_rows
from aerolag.operators.joins import as_lookup, hint_sort_merge_join
from aerolag.plans.ingest.csv_tables import write_data_folder
from aerolag.schemas import FLIGHTS, LONG, schema_of, drop_fields
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, table_path

# Natural key that uniquely identifies a flight.
FLIGHT_KEY = (
    "fl_date",
    "mkt_unique_carrier",
    "mkt_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
)
HISTORY_SCHEMA = StructType(
    FLIGHTS.fields + schema_of(report_count=LONG, corrected=BooleanType()).fields
)


class FlightHistory:
    """A job's persisted flight history, holding each flight's latest report (highest ID) and report count.

    Reports are deduplicated across loads by ``flight_id``. New reports are first appended to the ``reports`` log and
    then upserted into the ``history`` table. The upsert commits both writes, so a failure between them neither loses
    nor duplicates data.
    """

    def __init__(self, output: JobOutput):
        self._table = KeyedTable(
            output.spark, output.path("history"), HISTORY_SCHEMA, FLIGHT_KEY
        )
        self._log = output.folder("reports")

    def read(self) -> DataFrame:
        """Return one row per flight. ``corrected`` is true if any two of its reports differ in more than their ID."""
        return self._table.read_whole()

    def reports(self) -> DataFrame:
        """Return every merged report exactly once."""
        log_paths = self._log.current()
        return self._log.read_parquet(
            FLIGHTS, [log_paths[load_id] for load_id in self._table.loads()]
        )

    def set_aside(self) -> DataFrame:
        """Return the reports quarantined for having a null in any `FLIGHT_KEY` column."""
        return self.reports().filter(~_has_key())

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of reports, which may overlap earlier loads and arrive out of order.

        Only the affected flights are written. Existing IDs and flights are read only within the batch's ID and date
        ranges, and flights with a single report are written without being shuffled.
        """
        id_aggs = (
            F.count("*"),
            F.count_distinct(ROW_ID_COL),
            F.min(ROW_ID_COL),
            F.max(ROW_ID_COL),
        )
        row_count, id_count, *id_range = batch_df.agg(*id_aggs).first()
        if id_count < row_count:
            raise ValueError(
                f"Each report needs a {ROW_ID_COL} of its own, but {row_count} have {id_count} distinct ones"
            )
        existing_ids = (
            self.reports()
            .select(ROW_ID_COL)
            .filter(F.col(ROW_ID_COL).between(*id_range))
        )
        new_df = (
            batch_df
            if existing_ids.isEmpty()
            else batch_df.join(hint_sort_merge_join(existing_ids), ROW_ID_COL, "anti")
        )
        if new_df.isEmpty():
            return

        load_id = str(len(self._table.loads()))
        log_path = self._log.commit(
            nan_to_null(new_df.to(FLIGHTS)).write.parquet, load_id
        )
        valid_df = self._log.read_parquet(FLIGHTS, [log_path]).filter(_has_key())
        in_date_range = F.col("fl_date").between(
            *valid_df.agg(F.min("fl_date"), F.max("fl_date")).first()
        )
        updates_df = valid_df.withColumns(
            {"report_count": F.lit(1), "corrected": F.lit(False)}
        )
        unique_df, duplicates_df = split_unique_key_rows(
            updates_df, FLIGHT_KEY, self._table.stored_keys().filter(in_date_range)
        )
        existing_df = self._table.read(
            matching=as_lookup(duplicates_df.select(*FLIGHT_KEY).distinct())
        ).filter(in_date_range)
        self._table.upsert(
            load_id,
            unique_df.unionByName(_combined(duplicates_df.unionByName(existing_df))),
        )


def flight_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = 3,
    with_tables: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge flight reports in batches into a persisted history with one row per flight.

    A later report fully overwrites an earlier one, including with nulls. Reports with an incomplete key are quarantined
    (see `FlightHistory.set_aside`), and the ``counts`` report accounts for all rows. A rerun with the same
    ``output_dir`` adds only new reports. The history is also written as ``flights`` to the ``tables`` data directory
    for the feature and model jobs; ``with_tables`` lists other input tables to copy there.
    """
    if loads < 1:
        raise ValueError(f"At least one load is needed, got {loads}")
    output = JobOutput(spark, output_dir)
    history = FlightHistory(output)
    reports = read_table(spark, data_dir, "flights")
    for batch_df in _split_into_loads(reports, loads):
        history.merge(batch_df)

    extra_tables = {name: read_table(spark, data_dir, name) for name in with_tables}
    tables_dir = write_data_folder(output, {**extra_tables, "flights": history.read()})
    flights = spark.read.schema(HISTORY_SCHEMA).parquet(
        table_path(tables_dir, "flights")
    )
    count_exprs = {
        "flights": F.count("*"),
        "corrected": F.count_if("corrected"),
        "merged_reports": F.sum("report_count"),
    }
    counts = flights.agg(*alias_columns(count_exprs)).fillna(0).first().asDict()
    output.report(
        "counts", {**counts, "reports_set_aside": history.set_aside().count()}
    )
    return flights


def _split_into_loads(reports: DataFrame, count: int) -> list[DataFrame]:
    """Split the reports by ID range into batches of roughly equal size, in arrival order."""
    quantiles = [i / count for i in range(count)]
    min_id, max_id, splits = reports.agg(
        F.min(ROW_ID_COL), F.max(ROW_ID_COL), F.percentile_approx(ROW_ID_COL, quantiles)
    ).first()
    bounds = sorted({min_id, *splits[1:], max_id + 1}) if splits else []
    return [
        reports.filter(F.col(ROW_ID_COL).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def _has_key() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY))


def _combined(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per flight. Each input row may already represent several reports.

    As a plain aggregation, this partially aggregates skewed flight keys in each task before the shuffle.
    """
    digest_cols = content_digest(drop_fields(FLIGHTS, [ROW_ID_COL, *FLIGHT_KEY]))
    content_differs_sql = " OR ".join(
        f"min({name}) < max({name})" for name in digest_cols
    )
    aggregated_df = (
        rows.withColumns(digest_cols)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max_by(
                F.struct(*drop_fields(FLIGHTS, FLIGHT_KEY).names), ROW_ID_COL
            ).alias("latest"),
            F.sum("report_count").alias("report_count"),
            F.expr(f"bool_or(corrected) OR {content_differs_sql}").alias("corrected"),
        )
    )
    return aggregated_df.select("*", "latest.*").select(HISTORY_SCHEMA.names)
