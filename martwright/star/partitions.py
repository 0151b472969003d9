"""Plan, load, list and export three-month order partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from martwright.functions.dates import with_order_period
from martwright.model.table import DEFAULT_DATE, Table
from martwright.operators.changes import Changes
from martwright.operators.joins import never_broadcast
from martwright.operators.ordering import number_rows
from martwright.plans.load import Load
from martwright.plans.runner import run_loads
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse

# Eight three-month steps (two years) reach the shortest month a sequence of ranges can start in.
_MAX_DAY_CLAMP_STEPS = 8


def build_partition_plan(orders: DataFrame, prefix: str = "fct_orders") -> DataFrame:
    """Return the three-month ranges from the earliest order to the latest, with order counts.

    Each range starts where the previous one ends, so a day of month clamped by a short month
    stays clamped: 30 November, 28 February, 28 May. Orders without a date are ignored.
    """
    dated_orders = orders.filter(f"order_dt != DATE '{DEFAULT_DATE}'")
    daily_counts = dated_orders.groupBy("order_dt").count()
    ranges = (
        daily_counts.selectExpr("min(order_dt) AS first_dt", "max(order_dt) AS last_dt")
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_dt, first_dt) / 3) + 1)) n",
        )
        .selectExpr(
            "last_dt",
            f"{_range_start_sql('n')} start_dt",
            f"{_range_start_sql('n + 1')} end_dt",
        )
        .filter("start_dt <= last_dt")
    )
    range_days = ranges.selectExpr(
        "*", "explode(sequence(start_dt, end_dt - 1)) AS order_dt"
    )
    name_sql = f"format_string('{prefix}_%04d_b%03d', year(start_dt), month(start_dt))"
    return (
        range_days.join(daily_counts, "order_dt", "left")
        .groupBy(expr(f"{name_sql} AS partition_name"), "start_dt", "end_dt")
        .agg(expr("coalesce(sum(count), 0) AS order_count"))
    )


def append_new_orders(
    warehouse: Warehouse, table: Table, orders: DataFrame, load_time: datetime
) -> None:
    """Append orders missing from the table to their order date's partition, regardless of age.

    ``orders`` must be unique on the table's natural key. Existing files are not modified.
    """

    def plan_inserts(tables: Tables, _load_time: datetime) -> Changes:
        new_orders = orders.join(
            never_broadcast(tables[table]), list(table.natural_key), "left_anti"
        )
        return Changes(inserts=with_order_period(new_orders))

    run_loads(warehouse, [Load(table, (), plan_inserts, kind="append")], load_time)


def list_periods(orders: DataFrame) -> DataFrame:
    """Return the row count and the first and last order date of each ``order_period``."""
    return orders.groupBy("order_period").agg(
        expr("count(*) AS row_count"),
        expr("min(order_dt) AS first_dt"),
        expr("max(order_dt) AS last_dt"),
    )


def export_period(
    orders: DataFrame, period: str, order_by: str, path: str
) -> DataFrame:
    """Write one period to a new directory, sorted and numbered in ``line_no``, and read it back.

    Only that period's partition is scanned. Output file names sort in row order.
    """
    period_df = orders.filter(col("order_period") == period).drop("order_period")
    numbered_df = number_rows(period_df, [order_by], "line_no")
    numbered_df.orderBy("line_no").write.parquet(path)
    return orders.sparkSession.read.schema(numbered_df.schema).parquet(path)


def _range_start_sql(steps: str) -> str:
    """Return SQL that advances ``first_dt`` by ``steps`` three-month intervals.

    Steps are applied one at a time until the day of month cannot be clamped any further.
    """
    clamp_steps = f"least({steps}, {_MAX_DAY_CLAMP_STEPS})"
    clamped_date = f"aggregate(array_repeat(3, {clamp_steps}), first_dt, (day, by) -> add_months(day, by))"
    return f"add_months({clamped_date}, 3 * ({steps} - {clamp_steps}))"
