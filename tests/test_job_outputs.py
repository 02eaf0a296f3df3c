"""Tests for persisted job artifacts and the command-line interface."""

import pytest

from aerolag.catalog import discover_jobs
from aerolag.cli import main
from aerolag.sources.output import JobOutput
from tests.support import collect_sorted_tuples, read_pandas


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda job: (
        discover_jobs()[job](spark, awkward_dir, output_dir=tmp_path),
        JobOutput(spark, tmp_path),
    )


@pytest.fixture
def flights(awkward_dir):
    return read_pandas(awkward_dir, "flights")


def test_fill_values_are_saved(run, flights):
    features_df, output = run("baseline_feature_table")
    null_delay_id = flights.query("arr_delay.isna()")["flight_id"].iloc[0]
    assert (
        output.read_report("fill_values")["arr_delay"]
        == features_df.where(f"flight_id = {null_delay_id}").first().arr_delay
    )
    assert collect_sorted_tuples(
        output.read_table("features")
    ) == collect_sorted_tuples(features_df)


def test_rows_are_counted_before_and_after_dropping_nulls(run, flights):
    features_df, output = run("linear_feature_table")
    expected = {
        "before_dropping_nulls": len(flights),
        "after_dropping_nulls": features_df.count(),
    }
    assert output.read_report("row_counts") == expected


def test_nulls_are_counted_before_and_after_imputation(
    spark, awkward_dir, tmp_path, flights
):
    discover_jobs()["impute_missing_means"](
        spark, awkward_dir, columns=["flights"], output_dir=tmp_path
    )
    null_count = flights["flights"].isna().sum()
    assert JobOutput(spark, tmp_path).read_report("null_counts") == {
        "flights_plain": {"before": null_count, "after": 0, "fill_value": 1.0},
        "flights_inlier": {
            "before": null_count,
            "after": null_count,
            "fill_value": None,
        },
    }


def test_vocabulary_is_saved_with_indicator_names_and_positions(run, flights):
    _, output = run("one_hot_categories")
    columns = ("mkt_carrier", "origin", "dest")
    names = [
        f"{column}_{value}"
        for column in columns
        for value in sorted(flights[column].dropna().unique())
    ]
    assert collect_sorted_tuples(
        output.read_table("vocabulary").select("position", "indicator")
    ) == list(enumerate(names))


def test_scaler_is_saved(run, flights):
    _, output = run("standardize_features")
    assert output.read_report("scaler")["deviations"]["distance"] == pytest.approx(
        flights["distance"].std(ddof=0)
    )


def test_violations_are_counted_per_rule(run):
    violations_df, output = run("flight_validation")
    assert output.read_report("rows_per_rule") == dict(
        violations_df.groupBy("rule").count().collect()
    )


def test_cli_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_cli_runs_job_with_parameters_and_saves_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "delay_sample",
            "--data",
            awkward_dir,
            "--set",
            "size=7",
            "--output",
            str(tmp_path),
            "--save",
        ]
    )
    assert JobOutput(spark, tmp_path).read_table("result").count() == 7


def test_sql_reads_nan_as_null(spark, awkward_dir, flights, capsys):
    main(["sql", "SELECT count(arr_delay) AS n FROM Flights", "--data", awkward_dir])
    assert f"|{flights['arr_delay'].count()}|" in capsys.readouterr().out


def test_sql_runs_verbatim_and_preserves_existing_temp_views(
    spark, awkward_dir, flights
):
    statement = "SELECT flight_id, '{flights} {' AS text FROM flights -- latest first\nORDER BY flight_id DESC;\n"
    spark.range(3).createOrReplaceTempView("flights")
    try:
        actual = discover_jobs()["adhoc_sql_query"](
            spark, awkward_dir, statement=statement
        ).collect()
        assert spark.table("flights").count() == 3
    finally:
        spark.catalog.dropTempView("flights")
    assert actual == [
        (flight_id, "{flights} {")
        for flight_id in sorted(flights["flight_id"], reverse=True)
    ]


@pytest.mark.parametrize(
    ("statement", "row_count"),
    [
        ("SELECT count(*) FROM flights; -- all", 1),
        ("EXPLAIN SELECT * FROM flights", 1),
        ("DESCRIBE holidays", 3),
    ],
)
def test_sql_accepts_any_statement_type(spark, awkward_dir, statement, row_count):
    rows = discover_jobs()["adhoc_sql_query"](
        spark, awkward_dir, statement=statement
    ).collect()
    assert len(rows) == row_count and "Error" not in str(rows)


@pytest.mark.parametrize(
    "arguments",
    [["unknown"], ["roc_auc", "--set", "x=1"], ["rolling_taxi", "--set", "lag=a"]],
)
def test_cli_reports_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert "error:" in capsys.readouterr().err
