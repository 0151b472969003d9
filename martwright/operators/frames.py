"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from martwright.model.table import build_schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_sparse_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Apply a highly selective filter and rebalance to avoid writing one small file per task."""
    return df.where(condition).hint("rebalance")


def create_arrow_table(
    columns: Mapping[str, DataType], rows: Iterable[Sequence[object]]
) -> pa.Table:
    """Create a small Arrow table from rows whose values are in column order."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(build_schema(columns)))


def create_literal_df(
    spark: SparkSession,
    columns: Mapping[str, DataType],
    rows: Iterable[Sequence[object]] = (),
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer, without Python workers."""
    return spark.createDataFrame(
        create_arrow_table(columns, rows), build_schema(columns)
    )
