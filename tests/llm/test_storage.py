"""Check that intermediate results survive executor loss and that unneeded temporary files are cleaned up."""

from aerolag.llm.storage import materialize, stored_for_now
from aerolag.session import get_shared_folder
from aerolag.sources import files
from tests.test_executor_loss import simulate_executor_loss


def list_shuffle_files(spark):
    paths = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString("\n")
    )
    return {path for path in paths.splitlines() if "/shuffle_" in path}


def test_materialized_table_does_not_depend_on_shuffle_files_or_temp_table(spark):
    initial_shuffle_files = list_shuffle_files(spark)
    with stored_for_now(spark.range(100), "numbers") as numbers_df:
        counts_df = materialize(
            numbers_df.selectExpr("id % 2 AS key").groupBy("key").count()
        )
        assert files.glob(spark, f"{get_shared_folder(spark)}/numbers-*")
    assert not files.glob(spark, f"{get_shared_folder(spark)}/numbers-*")
    simulate_executor_loss(spark)
    assert sorted(counts_df.collect()) == [(0, 50), (1, 50)]
    assert list_shuffle_files(spark) <= initial_shuffle_files
