"""A delay model that treats carriers, flight numbers, aircraft and airports as categorical features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.features.training_rows import load_training_flights
from aerolag.models.categorical import add_prediction, fit_effects
from aerolag.operators.cleaning import drop_incomplete_rows
from aerolag.operators.metrics import regression_scores
from aerolag.operators.reshape import tagged_union
from aerolag.operators.sampling import DEFAULT_SEED, TEST, TRAIN, split
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table


def flight_categories() -> dict[str, Column]:
    """Return the categorical schedule features. Flight numbers get a carrier prefix because carriers share them."""
    return {
        "airline": F.col("mkt_unique_carrier"),
        "flight_number": F.concat(
            "mkt_unique_carrier", F.lit(" "), F.col("mkt_carrier_fl_num").cast("string")
        ),
        "aircraft": F.col("tail_num"),
        "origin": F.col("origin_airport_id"),
        "dest": F.col("dest_airport_id"),
        "month": F.month("fl_date"),
        "dep_hour": F.floor(F.col("crs_dep_time") / 100),
    }


def categorical_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 0.0001,
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a delay effect per carrier, flight number, aircraft, airport, month and hour, and score the schedule.

    Writes the ``effects`` table, then uses the saved table to write ``predictions`` for all labelled and scheduled
    flights. The ``test_errors`` report contains RMSE and R2 on the test set.
    """
    output = JobOutput(spark, output_dir)
    labelled_df = drop_incomplete_rows(
        load_training_flights(spark, data_dir), [DELAY_COL]
    )
    flights = labelled_df.withColumns(
        {"split": split(ROW_ID_COL, train_share, seed), "label": F.col(DELAY_COL)}
    )
    fitted_effects = fit_effects(
        flights.filter(F.col("split") == TRAIN), flight_categories(), "label", alpha
    )
    effects = output.write_table("effects", fitted_effects)

    placeholder_cols = {"split": F.lit("schedule"), "label": F.lit(None).cast("double")}
    schedule = read_table(spark, data_dir, "flights_test").withColumns(placeholder_cols)
    all_flights = tagged_union({"flights": flights, "flights_test": schedule}, "source")
    scored_df = add_prediction(all_flights, flight_categories(), effects, "prediction")
    metric_exprs = regression_scores(
        F.when(F.col("split") == TEST, F.col("label")), "prediction"
    )
    predictions, test_metrics = output.write_measured(
        "predictions",
        scored_df.select("source", ROW_ID_COL, "split", "label", "prediction"),
        metric_exprs,
    )
    output.report("test_errors", test_metrics)
    return predictions
