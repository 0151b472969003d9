"""Readers and views for declared tables."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.dates import time_sql
from martwright.model.feeds import FEEDS, STAGED_ROWS, Feed
from martwright.model.table import Table
from martwright.operators.frames import union_all


class Tables(Protocol):
    """Maps table definitions to DataFrames, e.g. a warehouse, an export or a plain dict."""

    def __getitem__(self, table: Table, /) -> DataFrame: ...


def with_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``feed`` and ``feed_rank`` columns to a staging table's rows."""
    return df.selectExpr(f"'{feed.name}' AS feed", f"{feed.rank} AS feed_rank", "*")


def staged_rows(tables: Tables) -> DataFrame:
    """Union both staging tables into the ``STAGED_ROWS`` view."""
    return union_all(with_feed_columns(tables[feed.table], feed) for feed in FEEDS)


def file_log(tables: Tables) -> DataFrame:
    """Union the file logs of all feeds, interleaving their IDs to keep them unique."""
    return union_all(
        tables[feed.file_log].withColumn("id", expr(f"id * {len(FEEDS)} + {feed.rank}"))
        for feed in FEEDS
    )


def snapshot_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time snapshot of staging or entity rows as seen by a load at ``cutoff``.

    Rows loaded at or after the cutoff are excluded. A version is active unless it ended earlier.
    """
    load_time_column = "refresh_dt" if "refresh_dt" in df.columns else "insert_dt"
    snapshot_df = df.filter(f"{load_time_column} < {time_sql(cutoff)}")
    if "is_active" not in df.columns:
        return snapshot_df
    return snapshot_df.withColumn(
        "is_active", expr(f"if(end_dt >= {time_sql(cutoff)}, 'Y', 'N')")
    )


class Export:
    """A read-only directory that stores each table as ``<table name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def path(self, table: Table) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self._folder}/{table.name}.parquet"

    def _open(self, table: Table) -> DataFrame:
        if table is STAGED_ROWS:
            return staged_rows(self)
        return self.spark.read.schema(table.schema).parquet(self.path(table))
