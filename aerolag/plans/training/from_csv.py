"""Train and evaluate models from CSV files, for use without access to the flight database."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import ROW_ID_COL
from aerolag.features.sets import BASELINE_FEATURES, LINEAR_FEATURES
from aerolag.models.boosting import BoostingSettings
from aerolag.operators.joins import hint_sort_merge_join
from aerolag.operators.metrics import regression_scores
from aerolag.operators.ordering import write_sorted
from aerolag.operators.sampling import DEFAULT_SEED, TEST, TRAIN
from aerolag.plans.features.tables import baseline_feature_table, linear_feature_table
from aerolag.plans.ingest.csv_tables import load_csv_tables, write_data_folder
from aerolag.plans.ingest.extracts import Source, flights_extract
from aerolag.plans.training.boosted import boosted_delay_model, late_flight_classifier
from aerolag.plans.training.linear import train_and_score
from aerolag.plans.training.penalized import score_tuned_rows, tuned_linear_delay_model
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_with_inferred_schema, read_table

# The input tables each recipe requires in addition to flights.
RECIPES = {
    "baseline": (),
    "linear": ("weather",),
    "tuned_linear": ("weather", "holidays"),
    "boosted": ("weather", "holidays"),
    "late_classifier": ("weather", "holidays"),
}
_LEAST_SQUARES_RECIPES = {
    "baseline": (baseline_feature_table, BASELINE_FEATURES),
    "linear": (linear_feature_table, LINEAR_FEATURES),
}
_SCORE_COLUMNS = ("split", "label", "prediction")


def csv_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    flight_csv: str | None = None,
    weather_csv: str | None = None,
    holiday_csv: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Load flight and weather CSV files, then train, evaluate and save the boosted model.

    Writes the outputs of `load_csv_tables` and `boosted_delay_model`. Each returned prediction includes its source file
    and line number, plus five features that show whether the history, weather and holiday joins matched.
    """
    output = JobOutput(spark, output_dir)
    tables_dir = load_csv_tables(output, data_dir, flight_csv, weather_csv, holiday_csv)
    scores = boosted_delay_model(
        spark, tables_dir, settings=settings, output_dir=output.root
    )
    diagnostic_cols = [
        "dep_delay_by_origin",
        "arr_delay_by_tail",
        "origin_wspd",
        "dest_rain",
        "federal_holiday",
    ]
    lineage_df = read_with_inferred_schema(spark, tables_dir, "flights").select(
        "file_name", "line_no", ROW_ID_COL
    )
    joined_df = _join_by_id(
        lineage_df,
        output.read_table("rows").select(ROW_ID_COL, *diagnostic_cols),
        scores,
    )
    return joined_df.select(*lineage_df.columns, *diagnostic_cols, *_SCORE_COLUMNS)


def carrier_extract_model(
    spark: SparkSession,
    data_dir: str,
    *,
    carrier_pattern: str | None = "X3",
    start: str | None = "2019-01-01",
    until: str | None = "2019-12-31",
    recipe: str = "linear",
    recipe_options: Mapping[str, Any] | None = None,
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
    source: Source | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one carrier's flights in a date range to CSV, then train and evaluate a model on that extract alone.

    None disables the carrier filter or a date bound. ``recipe`` is a key of `RECIPES`, and ``recipe_options`` are
    passed to its job. Each prediction includes its flight details and, except for the baseline, three rolling features.
    The ``summary`` report contains the test metrics and the row counts before and after dropping nulls. A rerun
    overwrites all outputs.
    """
    if recipe not in RECIPES:
        raise ValueError(f"The recipe is one of {', '.join(RECIPES)}, got {recipe!r}")
    output = JobOutput(spark, output_dir)
    pattern = "%" if carrier_pattern is None else carrier_pattern
    extract_df = flights_extract(
        spark,
        data_dir,
        start=start,
        until=until,
        carrier_pattern=pattern,
        source=source,
        output_dir=output.root,
    )
    # Sort by all columns so that row IDs do not depend on how the extract was split into files.
    flights = write_sorted(
        extract_df, extract_df.columns, output.folder("numbered"), ROW_ID_COL
    )
    if not (extracted_count := flights.count()):
        raise ValueError(
            f"No train row is left: no flight matches {pattern!r} from {start} until {until}"
        )
    extra_tables = {name: read_table(spark, data_dir, name) for name in RECIPES[recipe]}
    tables_dir = write_data_folder(output, {"flights": flights, **extra_tables})

    features, scores = _train(
        recipe, output, tables_dir, train_share, seed, recipe_options or {}
    )
    diagnostic_cols = (
        []
        if recipe == "baseline"
        else ["traffic_by_origin", "dep_delay_by_origin", "taxi_in_by_dest"]
    )
    flight_details = flights.select(
        ROW_ID_COL,
        "fl_date",
        "mkt_carrier_fl_num",
        "origin_airport_id",
        "dest_airport_id",
        "crs_dep_time",
    )
    metric_exprs = regression_scores(
        F.when(F.col("split") == TEST, F.col("label")), "prediction"
    )
    summary_exprs = {
        "after_dropping_nulls": F.count("*"),
        "train_count": F.count_if(F.col("split") == TRAIN),
        **{f"test_{name}": metric_exprs[name] for name in ("rmse", "r2")},
    }
    joined_df = _join_by_id(
        flight_details,
        features.select(ROW_ID_COL, *diagnostic_cols),
        scores.select(ROW_ID_COL, *_SCORE_COLUMNS),
    )
    written_df, summary = output.write_measured(
        "scored_flights", joined_df.drop(ROW_ID_COL), summary_exprs
    )
    if not summary["train_count"]:
        raise ValueError(
            f"No train row is left of the {extracted_count} extracted flights after dropping nulls"
        )
    output.report("summary", {"before_dropping_nulls": extracted_count, **summary})
    return written_df


def _train(
    recipe: str,
    output: JobOutput,
    data_dir: str,
    train_share: float,
    seed: int,
    options: Mapping[str, Any],
) -> tuple[DataFrame, DataFrame]:
    """Run a recipe on a data directory and return its saved features and the scores for all usable rows."""
    spark = output.spark
    options = {**options, "output_dir": output.root}
    if recipe in _LEAST_SQUARES_RECIPES:
        build_features, feature_cols = _LEAST_SQUARES_RECIPES[recipe]
        features = build_features(spark, data_dir, **options)
        return features, train_and_score(
            features, {"prediction": feature_cols}, train_share, seed, output
        )

    options |= {"train_share": train_share, "seed": seed}
    if recipe == "tuned_linear":
        tuned_linear_delay_model(spark, data_dir, **options)
        scores = score_tuned_rows(output)
    elif recipe == "boosted":
        scores = boosted_delay_model(spark, data_dir, **options)
    else:
        scores = late_flight_classifier(spark, data_dir, **options).withColumnRenamed(
            "probability", "prediction"
        )
    return output.read_table("rows"), scores


def _join_by_id(
    flights: DataFrame, features: DataFrame, scores: DataFrame
) -> DataFrame:
    return flights.join(hint_sort_merge_join(features), ROW_ID_COL).join(
        hint_sort_merge_join(scores), ROW_ID_COL
    )
