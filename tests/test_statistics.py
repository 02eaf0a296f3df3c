"""Test quantiles, outlier fences, correlations, moments and sketches against NumPy, pandas and known values."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from aerolag.functions.columns import alias_columns
from aerolag.operators.cleaning import (
    fill_missing,
    fit_fences,
    fit_means,
    remove_outliers,
)
from aerolag.operators.correlation import correlate_with, correlation_matrix
from aerolag.operators.moments import pair_moments
from aerolag.operators.quantiles import exact_quantiles
from aerolag.plans.exploration.distributions import delay_normal_quantiles
from aerolag.plans.exploration.profiles import (
    approx_cardinality_profile,
    approx_outlier_fences,
)
from aerolag.session import using_settings
from tests.support import read_pandas

RNG = np.random.default_rng(3)
PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]
SAMPLES = {
    "whole minutes": RNG.exponential(30, 3000).round() - 20,
    "probabilities": RNG.random(3001),
    "crowded far from zero": 1e9 + RNG.random(2000) * 1e-5,
    "many magnitudes": RNG.choice([-1, 1], 2000) * 10 ** RNG.uniform(-9, 200, 2000),
    "one value in three": np.where(
        RNG.random(3000) < 1 / 3, 0.3, RNG.normal(size=3000)
    ),
    "neighbouring doubles": np.array([1.0, np.nextafter(1.0, 2), -0.0, 0.0]),
    "a single value": np.array([4096.0]),
}


def column(spark, values, data_type="double"):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize("sample", SAMPLES)
def test_exact_quantiles_match_numpy(spark, sample):
    df = column(spark, [*SAMPLES[sample].tolist(), None, math.nan])
    actual = exact_quantiles(df, ["x"], PROBABILITIES)["x"]
    np.testing.assert_allclose(
        actual, np.quantile(SAMPLES[sample], PROBABILITIES), rtol=1e-15
    )


def test_exact_quantiles_handle_infinite_values(spark):
    df = column(spark, [-math.inf, 1.0, 2.0, 3.0, math.inf])
    assert exact_quantiles(df, ["x"], [0, 0.25, 0.75, 1]) == {
        "x": [-math.inf, 1.0, 3.0, math.inf]
    }


@pytest.mark.parametrize(
    ("values", "fences", "kept", "inlier_mean", "plain_mean"),
    [
        (
            [1, 2, 3, 4, 5, 6, 7, 13, 100],
            (3, 7, -3, 13),
            [1, 2, 3, 4, 5, 6, 7],
            4,
            141 / 9,
        ),
        ([1, 2, 3, 4], (1.75, 3.25, -0.5, 5.5), [1, 2, 3, 4], 2.5, 2.5),
        ([5, 5, 5], (5, 5, 5, 5), [], None, 5),
        ([], (None, None, None, None), [], None, None),
    ],
)
def test_outlier_fences_and_mean_imputation(
    spark, values, fences, kept, inlier_mean, plain_mean
):
    df = column(spark, [*values, None], "int")
    assert fit_fences(df, ["x"]) == {"x": fences}
    assert [row.x for row in remove_outliers(df, "x").collect()] == kept
    assert fit_means(df, ["x"], include_outliers=True) == {"x": plain_mean}
    assert [row.x for row in fill_missing(df, fit_means(df, ["x"])).collect()] == [
        *values,
        inlier_mean,
    ]


def test_correlations_match_pandas_across_batches_with_missing_values(spark):
    rng = np.random.default_rng(1)
    signal = rng.normal(size=4000)
    pdf = pd.DataFrame(
        {
            "signal": signal,
            "far_from_zero": 737_000 + (signal + rng.normal(size=4000)) / 100,
            "gappy": np.where(
                rng.random(4000) < 0.5, np.nan, rng.normal(size=4000) - signal
            ),
            "constant": 0.1,
            "only_where_positive": np.where(signal > 0, signal**2, np.nan),
            "constant_where_positive": np.where(signal > 0, 0.7, signal * 1000),
            "single": [1.0] + [np.nan] * 3999,
            "absent": np.nan,
        }
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = correlation_matrix(spark.createDataFrame(pdf), list(pdf)).collect()
    assert len(actual) == 64
    for a, b, pair_count, correlation in actual:
        pairs = pdf[pdf[a].notna() & pdf[b].notna()]
        has_variance = pairs[a].nunique() > 1 and pairs[b].nunique() > 1
        assert pair_count == len(pairs)
        assert correlation == (
            pytest.approx(pairs[a].corr(pairs[b]), abs=1e-8) if has_variance else None
        ), (a, b)


def test_correlation_treats_rounding_noise_as_constant(spark):
    means_df = spark.createDataFrame(
        [(size, float(np.full(size, 0.1).cumsum()[-1] / size)) for size in range(1, 50)]
    )
    assert means_df.select("_2").distinct().count() > 1
    assert (
        correlation_matrix(means_df, means_df.columns, full=False).first().correlation
        is None
    )


def test_pair_moments_when_group_count_exceeds_task_capacity(spark):
    df = spark.range(0, 7500, 1, 1).selectExpr(
        "nullif(id % 2500, 0) AS group", "id AS x"
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "600"}):
        actual = pair_moments(df, ["x"], ["group"]).collect()
    assert len(actual) == 2500
    assert {
        (row.pair_count, row.mean_a - (row.group or 0), row.squares_a) for row in actual
    } == {(3, 2500, 2 * 2500**2)}


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flights = read_pandas(data_dir, "flights")
    scores = read_pandas(data_dir, "holdout_scores")
    rows = approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        values = (flights if row.column_name in flights else scores)[
            row.column_name
        ].dropna()
        assert row.value_count == len(values)
        for probability, estimate in [
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ]:
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinalities_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flights = read_pandas(data_dir, "flights")
    rows = approx_cardinality_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(flights)
    for name, value_count, estimate in rows:
        assert value_count == flights[name].count()
        assert estimate == pytest.approx(flights[name].nunique(), rel=0.05), name


def test_normal_quantiles_match_numpy(spark, awkward_dir):
    delays = read_pandas(awkward_dir, "flights")["arr_delay"].dropna()
    actual = delay_normal_quantiles(spark, awkward_dir).toPandas()
    normal = NormalDist(delays.mean(), delays.std())
    np.testing.assert_allclose(actual["probability"], np.arange(1, 100) / 100)
    np.testing.assert_allclose(
        actual["quantile"], np.quantile(delays, actual["probability"]), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["normal_quantile"].map(normal.cdf), actual["probability"]
    )


def test_target_correlation_is_null_for_constant_column_across_partitions(spark):
    columns = {
        "constant": "0.1D",
        "far_off": "737000D + id % 2",
        "where_target_is_constant": "if(id % 2 = 0, id, NULL)",
        "once": "if(id = 5, 1D, double('NaN'))",
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in columns.items()]
    df = spark.range(0, 999, 1, 13).selectExpr(*select_exprs, "0.7D - id % 2 AS target")
    actual = {
        name: stats
        for name, *stats in correlate_with(df, list(columns), "target").collect()
    }
    assert actual == dict(
        zip(columns, [[999, None], [999, pytest.approx(-1)], [500, None], [1, None]])
    )
