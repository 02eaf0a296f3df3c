"""Test helpers for writing input tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from aerolag import schemas
from aerolag.plans.statements import duckdb_statements
from aerolag.sources import files


def write_tables(data_dir, **rows):
    """Write each input table to Parquet from a list of dicts. Omitted columns are null and omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_pandas(data_dir, name, with_ordinal=False):
    """Read an input table into pandas, optionally adding a ``date_ordinal`` column."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    if with_ordinal:
        pdf["date_ordinal"] = [
            date.toordinal() if date else np.nan for date in pdf["fl_date"]
        ]
    return pdf


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes the data contains none.
            source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        return pa.table(connection.sql(statement))


def get_expected_result(data_dir, job_name):
    """Return the result of a job's DuckDB reference query."""
    return run_sql(data_dir, duckdb_statements()[job_name])


def assert_table_equal(actual, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows, ignoring row order."""
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (field.name, mismatches[:5])


def _sort_table(table):
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def fit_and_predict(train, rows, features):
    """Fit a least-squares model of ``arr_delay`` on ``train`` and return predictions for ``rows``."""
    x_train = train[list(features)].astype(float)
    means = x_train.mean()
    scales = x_train.std(ddof=0).replace(0, 1)
    weights = np.linalg.lstsq(
        (x_train - means) / scales,
        train["arr_delay"] - train["arr_delay"].mean(),
        rcond=1e-9,
    )[0]
    return ((rows[list(features)] - means) / scales).to_numpy() @ weights + train[
        "arr_delay"
    ].mean()


def r2(labels, predictions):
    """Return the coefficient of determination."""
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stop_before_commit(path_part, after_marker=False):
    """Inject a failure at the first commit whose path contains ``path_part`` and assert that the block raises.

    The failure occurs between the data write and the commit, or just after the commit if ``after_marker`` is set.
    """
    original_write_text = files.write_text

    def write_or_fail(spark, path, text):
        if after_marker or path_part not in path:
            original_write_text(spark, path, text)
        if path_part in path:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield
