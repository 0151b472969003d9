"""Grouping for two-stage sketch aggregation."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr

TASKS_PER_MERGE = 1000


def group_for_partial_merge(rows: DataFrame, *keys: str | Column) -> GroupedData:
    """Group by the keys within buckets of input partitions; the caller merges the partial results.

    Grouping by the keys alone would make a single task merge a sketch from every input partition.
    """
    partition_bucket = expr(f"spark_partition_id() div {TASKS_PER_MERGE}")
    return rows.withColumn("_tasks", partition_bucket).groupBy(*keys, "_tasks")
