"""Score a stream of scheduled flights with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.features.sets import MINIMAL_FEATURES, build_baseline_features
from aerolag.models.linear import least_squares, measure
from aerolag.plans.training.linear import score_with_saved_model
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table
from aerolag.streaming.runner import Trigger, start_append_stream
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table


def start_schedule_scoring(
    schedule: DataFrame, model_path: str, output: JobOutput, trigger: Trigger = None
) -> StreamingQuery:
    """Append each flight's predicted delay to ``predictions``. The prediction is null if any feature is missing."""
    scored = score_with_saved_model(schedule, model_path, "predicted_delay")
    return start_append_stream(
        scored.select(ROW_ID_COL, "fl_date", "predicted_delay"),
        output,
        "predictions",
        trigger,
    )


def stream_schedule_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on date, duration and distance features, then load it to score the streamed schedule.

    A resumed run reuses the saved model, so all predictions in the table come from the same model.
    """
    output = JobOutput(spark, output_dir)
    if not output.has("model"):
        train_df = build_baseline_features(read_table(spark, data_dir, "flights"))
        least_squares(measure(train_df, MINIMAL_FEATURES, DELAY_COL)).save(
            spark, output.path("model")
        )
    columns = [ROW_ID_COL, "fl_date", "crs_elapsed_time", "distance"]
    schedule = stream_table(output, data_dir, "flights_test", columns, batches)
    start_schedule_scoring(schedule, output.path("model"), output).awaitTermination()
    return spark.read.parquet(output.path("predictions"))
