"""Crash recovery simulation: interrupt a build mid-load, resume it and reconcile row counts."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.dates import Calendar
from martwright.model.entities import ENTITY_TABLES
from martwright.model.star import STAR_TABLES
from martwright.operators.frames import union_all
from martwright.plans.layers import get_non_default_rows
from martwright.plans.load import Load
from martwright.runs.build import build_warehouse
from martwright.sources.load_log import LOAD_LOG, SUCCESS, Draft, LogEntry
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing error handlers, so nothing is logged."""


class _CrashingWarehouse(Warehouse):
    """A warehouse that crashes after the given load writes its files but before it commits."""

    def __init__(self, spark: SparkSession, root: str, fatal_load: Load):
        super().__init__(spark, root)
        self._fatal_load = fatal_load

    def commit(
        self, proc_name: str, drafts: Sequence[Draft], *args, **kwargs
    ) -> LogEntry:
        if proc_name == self._fatal_load.name:
            raise _SimulatedCrash
        return super().commit(proc_name, drafts, *args, **kwargs)


def simulate_crash_recovery(
    spark: SparkSession,
    staging: Tables,
    fatal_load: Load,
    load_time: datetime,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Crash a full build during one load, resume from storage alone, and count rows per table.

    ``rows_at_stop`` is the count visible to readers after the crash, ``rows_final`` the count
    after recovery, and ``logged_inserts`` the inserts logged across both attempts. Default rows
    are excluded.
    """
    root = ScratchDirectory(spark).location
    with suppress(_SimulatedCrash):
        crashing_warehouse = _CrashingWarehouse(spark, root, fatal_load)
        build_warehouse(
            crashing_warehouse, load_time, staging, with_drop=True, calendar=calendar
        )
    after_crash = Warehouse(spark, root)
    build_warehouse(Warehouse(spark, root), load_time, staging, calendar=calendar)
    after_recovery = Warehouse(spark, root)

    row_count_dfs = [
        get_non_default_rows(warehouse, table).selectExpr(
            f"'{table.name}' AS table_name", f"1L AS {count_column}"
        )
        for warehouse, count_column in (
            (after_crash, "rows_at_stop"),
            (after_recovery, "rows_final"),
        )
        for table in ENTITY_TABLES + STAR_TABLES
    ]
    logged_inserts = (
        after_recovery[LOAD_LOG]
        .filter(f"table_name IS NOT NULL AND status = '{SUCCESS}'")
        .selectExpr("table_name", "rows_inserted AS logged_inserts")
    )
    count_columns = ("rows_at_stop", "rows_final", "logged_inserts")
    totals = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    return (
        union_all([*row_count_dfs, logged_inserts]).groupBy("table_name").agg(*totals)
    )
