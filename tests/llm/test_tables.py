"""Test how corpus tables are partitioned on read."""

from pyspark.sql.functions import spark_partition_id

from martwright.llm.tables import read_documents
from tests.llm.corpus import run_duckdb_query
from tests.support.spark import assert_same_rows, get_final_plan


def test_repartitions_single_small_file_across_all_cores_without_losing_rows(
    spark, corpora
):
    docs = read_documents(spark, corpora["odd"]).withColumn(
        "task", spark_partition_id()
    )
    rows = docs.toArrow().to_pylist()
    assert len({row["task"] for row in rows}) == spark.sparkContext.defaultParallelism
    assert_same_rows(rows, run_duckdb_query(corpora["odd"], "FROM documents"))


def test_multi_file_table_is_not_shuffled(spark, corpora, tmp_path):
    docs = read_documents(spark, corpora["odd"])
    docs.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    assert "Exchange" not in get_final_plan(read_documents(spark, str(tmp_path)))
