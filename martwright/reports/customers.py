"""Customer reports: revenue rankings, daily activity, cohort retention and RFM scores."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull

from martwright.entities.members import get_customers_with_location
from martwright.entities.sales import (
    get_customer_codes,
    get_orders_in_period,
    aggregate_sales_by_customer,
    with_payment,
)
from martwright.functions.dates import CALENDAR, Calendar
from martwright.operators.frames import union_all
from martwright.operators.ordering import running_totals
from martwright.operators.picking import top_per_key
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables


def top_per_country(
    tables: Tables, limit: int = 10, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each country's top customers by net revenue, with their share of the country total.

    The country subtotal row is ranked together with its customers and sorts first. This way
    sales are scanned once, and only a country's top rows are ever shuffled into a single task.
    """
    customer_countries_df = get_customers_with_location(tables).select(
        "cust_id", "country", "customers_src_id"
    )
    group_keys = ["country", "customers_src_id"]
    totals_df = (
        aggregate_sales_by_customer(tables, calendar)
        .join(customer_countries_df, "cust_id")
        .groupingSets([group_keys, ["country"]], *group_keys)
        .agg(
            expr("sum(order_count) AS order_count"),
            expr("sum(net_amount) AS net_amount"),
        )
    )
    order_by = [isnotnull("customers_src_id"), desc("net_amount"), "customers_src_id"]
    country_total = "first(net_amount) OVER (PARTITION BY country ORDER BY place)"
    return (
        top_per_key(totals_df, ["country"], order_by, limit + 1)
        .selectExpr(
            "country",
            "place - 1 AS place",
            "customers_src_id",
            "order_count",
            "net_amount",
            f"try_divide(double(net_amount), double({country_total})) AS share",
        )
        .filter("place > 0")
    )


def daily_activity(
    tables: Tables, days: int = 28, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return daily order and customer counts, with an exact rolling distinct customer count.

    Each order date starts an active interval that lasts until the customer's next order date,
    capped at ``days``. A customer's intervals never overlap, so counting them is equivalent to
    counting distinct customers. Each customer has at most one interval per calendar day,
    regardless of order volume.
    """
    next_order_date = (
        "lead(order_dt) OVER (PARTITION BY customers_src_id ORDER BY order_dt)"
    )
    active_days = f"if(customers_src_id IS NULL, 0, least(datediff({next_order_date}, order_dt), {days}))"
    active_counts = ", ".join(
        f"count_if(span > {day_offset})" for day_offset in range(days)
    )
    activity_df = (
        _with_customer(get_orders_in_period(tables, calendar), tables, "left")
        .groupBy("customers_src_id", "order_dt")
        .count()
        .withColumn("span", expr(active_days))
        .groupBy("order_dt")
        .agg(
            expr("sum(count) AS orders"),
            expr(f"array({active_counts}) AS still_active"),
        )
        .selectExpr("order_dt", "orders", "posexplode(still_active) AS (later, active)")
        .withColumn("order_dt", expr("date_add(order_dt, later)"))
    )
    return (
        union_all([activity_df, calendar.days(activity_df.sparkSession)])
        .filter(calendar.covers("order_dt"))
        .groupBy("order_dt")
        .agg(
            expr("sum(if(later = 0, orders, 0)) AS order_count"),
            expr("sum(if(later = 0, active, 0)) AS customers"),
            expr(f"sum(coalesce(active, 0)) AS customers_{days}d"),
        )
    )


def cohort_retention(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return monthly customer retention for each first-order-month cohort."""
    customer_months_df = (
        _with_customer(get_orders_in_period(tables, calendar), tables, "inner")
        .selectExpr("customers_src_id", "trunc(order_dt, 'month') AS order_month")
        .distinct()
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY customers_src_id) AS cohort_month"
        )
    )
    months_since = expr(
        "int(months_between(order_month, cohort_month)) AS months_since"
    )
    return (
        customer_months_df.groupBy("cohort_month", months_since)
        .agg(expr("count(*) AS active_customers"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def rfm_scores(
    tables: Tables, bands: int = 5, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Score each customer's recency, frequency and net revenue from 1 to ``bands``.

    The score is ``1 + floor(bands * p)``, where ``p`` is the fraction of customers with a
    strictly smaller value. Exact band boundaries are computed from the distinct values, so each
    customer only needs to be compared with a few thresholds.
    """
    customers_df = materialize(
        aggregate_sales_by_customer(tables, calendar)
        .join(get_customer_codes(tables), "cust_id")
        .groupBy("customers_src_id")
        .agg(
            expr("max(last_order_dt) AS last_order_dt"),
            expr("sum(order_count) AS order_count"),
            expr("sum(net_amount) AS net_amount"),
        )
    )
    measures = {
        "r_score": "unix_date(last_order_dt)",
        "f_score": "order_count",
        "m_score": "net_amount",
    }
    boundaries = _compute_band_boundaries(customers_df, list(measures.values()), bands)
    score_exprs = [
        " + ".join(["1", *(f"int({measure} > {bound}BD)" for bound in upper_bounds)])
        + f" AS {score_column}"
        for (score_column, measure), upper_bounds in zip(
            measures.items(), boundaries, strict=True
        )
    ]
    return customers_df.selectExpr("*", *score_exprs)


def _compute_band_boundaries(
    df: DataFrame, measures: list[str], bands: int
) -> list[list[Decimal]]:
    """Return each measure's inclusive upper bounds for all bands except the last."""
    values_sql = ", ".join(f"CAST({measure} AS decimal(38,2))" for measure in measures)
    unpivoted_df = df.selectExpr(f"posexplode(array({values_sql})) AS (measure, value)")
    cumulative_df = running_totals(
        unpivoted_df.groupBy("measure", "value").count(),
        ["measure", "value"],
        {"n": col("count")},
    )
    row_count = f"(total_n div {len(measures)})"
    count_below = f"(running_n - count - measure * {row_count})"
    boundary_exprs = [
        expr(f"max(if({count_below} * {bands} < {band} * {row_count}, value, NULL))")
        for band in range(1, bands)
    ]
    boundaries = {
        row[0]: row[1:]
        for row in cumulative_df.groupBy("measure").agg(*boundary_exprs).collect()
    }
    return [list(boundaries.get(index, ())) for index in range(len(measures))]


def _with_customer(orders_df: DataFrame, tables: Tables, how: str) -> DataFrame:
    """Add ``customers_src_id`` for the non-default customer on each order's first payment."""
    return with_payment(orders_df, tables, how).join(
        get_customer_codes(tables), "cust_id", how
    )
