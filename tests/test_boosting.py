"""Tests for boosted trees: exact steps on synthetic data, early stopping, and the jobs' holdout accuracy."""

import datetime as dt
import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolag import schemas
from aerolag.features import sets
from aerolag.features.weather import WEATHER_FEATURES
from tests.support import collect_sorted_tuples


def collect_predictions_by_x(model, df):
    return dict(model.transform(df).select("x", "prediction").distinct().collect())


def collect_tree_nodes(fit_result, spark):
    return collect_sorted_tuples(fit_result.model.to_table(spark))


def make_nonlinear_df(spark, num_rows=3000):
    df = spark.range(num_rows).selectExpr(
        "id", "sin(id) AS a", "if(id % 9 = 0, NULL, cos(id / 7)) AS b", "id % 5 AS c"
    )
    return df.withColumn("y", F.expr("10 * a * coalesce(b, 2) + c + 3 * sin(id * id)"))


def test_feature_sets_exclude_label_and_week_ahead_set_excludes_outcomes():
    feature_sets = [
        sets.BASELINE_FEATURES,
        sets.LINEAR_FEATURES,
        sets.TUNED_LINEAR_FEATURES,
        sets.BOOSTED_FEATURES,
    ]
    assert [len(set(names) - {"arr_delay", "flight_id"}) for names in feature_sets] == [
        8,
        35,
        38,
        53,
    ]
    assert [len(names) for names in feature_sets] == [8, 35, 38, 53]
    assert (
        len(
            set(sets.WEEK_AHEAD_FEATURES)
            - {*schemas.OUTCOME_COLUMNS, *WEATHER_FEATURES}
        )
        == 38
    )
