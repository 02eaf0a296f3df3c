"""Check that corpus reports expressible in SQL match their DuckDB queries in column names, types and rows."""

import duckdb
import pyarrow as pa
import pytest

from aerolag.llm.queries import minhash_classes, vector_code_report
from aerolag.llm.statements import MINHASH_CLASSES_SQL, VECTOR_CODE_REPORT_SQL
from tests.support import assert_table_equal

SQL_BY_REPORT = {
    minhash_classes: MINHASH_CLASSES_SQL,
    vector_code_report: VECTOR_CODE_REPORT_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_REPORT)
def test_report_matches_duckdb_query(spark, large_dir, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{large_dir}/{table_name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_REPORT[job]))
    assert_table_equal(job(spark, large_dir), expected)
