"""Revenue and margin reports by period, geography, discount and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lag,
    map_from_entries,
    struct,
    try_divide,
    year,
)

from martwright.entities.members import get_customers_with_location
from martwright.entities.sales import (
    get_orders_in_period,
    build_sales,
    aggregate_sales_by_customer,
    with_payment,
)
from martwright.functions.dates import CALENDAR, Calendar
from martwright.functions.money import cost_amount
from martwright.model.table import UNKNOWN
from martwright.sources.tables import Tables
from martwright.star.facts import preview_facts, build_fact_view
from martwright.star.layer import has_star

_SUBTOTAL_LABEL = "ALL"
_AMOUNT_COLUMNS = ("gross_amount", "net_amount")


def sales_cube(tables: Tables) -> DataFrame:
    """Aggregate the fact table by year, category and country, with all subtotals.

    Rolled-up columns show 'ALL'. ``summed_over`` is their grouping ID bitmask: 4 for year,
    2 for category and 1 for country. If the star schema is not stored yet, the cube is built
    from the facts that its initial load would write.
    """
    dimensions = ["order_year", "prod_category", "country"]
    required_columns = [
        "order_dt",
        *dimensions[1:],
        "customers_src_id",
        "quantity",
        "cost_each",
        *_AMOUNT_COLUMNS,
    ]
    facts = (
        build_fact_view(tables, *required_columns)
        if has_star(tables)
        else preview_facts(tables)
    )
    # Each customer has one country, so summing across countries does not double count.
    customer_count_sql = """decode(grouping_id() div 2, 0, sum(in_cell), 1, sum(in_year),
        2, sum(in_category), sum(in_country)) AS customers"""
    return (
        _aggregate_base_cells(facts)
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS summed_over"),
            expr("sum(order_count) AS order_count"),
            expr(customer_count_sql),
            *_sum_columns(*_AMOUNT_COLUMNS, "margin"),
        )
        .fillna(_SUBTOTAL_LABEL, dimensions)
        .selectExpr("summed_over", "* EXCEPT (summed_over)")
    )


def _aggregate_base_cells(facts: DataFrame) -> DataFrame:
    """Aggregate facts to the cube's finest grain, with additive distinct customer counts.

    A customer counts towards a year only in their first category of that year, towards a
    category only in their first year in it, and towards their country in just one cell. Subtotals
    can then be computed from this small result without replicating the facts per grouping set.
    """
    partition_clause = "PARTITION BY customers_src_id"
    is_first_year = f"order_year = min(order_year) OVER ({partition_clause})"
    is_first_in_year = (
        f"prod_category = min(prod_category) OVER ({partition_clause}, order_year)"
    )
    is_first_in_category = (
        f"order_year = min(order_year) OVER ({partition_clause}, prod_category)"
    )
    return (
        facts.withColumn("order_year", expr("string(year(order_dt))"))
        .groupBy("customers_src_id", "order_year", "prod_category", "country")
        .agg(
            expr("count(*) AS order_count"),
            *_sum_columns(*_AMOUNT_COLUMNS),
            F.sum(col("net_amount") - cost_amount()).alias("margin"),
        )
        .selectExpr("*", f"{is_first_year} AS first_year")
        .selectExpr(
            "*",
            f"{is_first_in_year} AS opens_year",
            f"{is_first_in_category} AS opens_category",
        )
        .groupBy("order_year", "prod_category", "country")
        .agg(
            *_sum_columns("order_count", *_AMOUNT_COLUMNS, "margin"),
            expr("count(*) AS in_cell"),
            expr("count_if(opens_year) AS in_year"),
            expr("count_if(opens_category) AS in_category"),
            expr("count_if(opens_year AND first_year) AS in_country"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in names]


def by_geography(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Roll up orders, paying customers and net revenue to 'city', 'country' and 'total' levels.

    Locations are grouped by name. Unresolved customer locations map to the unknown member.
    """
    location_columns = ["country", "city"]
    customer_locations = get_customers_with_location(tables, "left").select(
        "cust_id", *location_columns
    )
    return (
        aggregate_sales_by_customer(tables, calendar)
        .join(customer_locations, "cust_id", "left")
        .fillna(UNKNOWN, location_columns)
        .rollup(*location_columns)
        .agg(
            expr("decode(grouping_id(), 0, 'city', 1, 'country', 'total') AS level"),
            expr("sum(order_count) AS order_count"),
            expr("count(*) AS customers"),
            expr("sum(net_amount) AS net_amount"),
        )
        .fillna(_SUBTOTAL_LABEL, location_columns)
        .selectExpr("level", "* EXCEPT (level)")
    )


def monthly_trend(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return monthly sales per feed, with year-to-date net revenue and year-over-year growth.

    Months without sales are zero-filled. Growth is null if the prior-year month is missing or zero.
    """
    monthly_sales = (
        build_sales(tables, calendar)
        .groupBy("source_system", expr("trunc(order_dt, 'month') AS order_month"))
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(net_amount) AS net_amount"),
            expr("sum(net_amount - cost_amount) AS margin"),
        )
    )
    measures = ["order_count", "net_amount", "margin"]
    measures_by_month = map_from_entries(
        collect_list(struct("order_month", struct(*measures)))
    )
    gap_filled_sales = (
        monthly_sales.groupBy("source_system")
        .agg(measures_by_month.alias("months"))
        .withColumn("order_month", explode(calendar.month_starts()))
        .selectExpr(
            "source_system",
            "order_month",
            *(
                f"coalesce(months[order_month].{name}, 0) AS {name}"
                for name in measures
            ),
        )
    )
    ytd_window = Window.partitionBy("source_system", year("order_month")).orderBy(
        "order_month"
    )
    feed_window = Window.partitionBy("source_system").orderBy("order_month")
    prior_year_net = lag("net_amount", 12).over(feed_window)
    yoy_change = col("net_amount") - prior_year_net
    return gap_filled_sales.withColumns(
        {
            "net_ytd": F.sum("net_amount").over(ytd_window),
            "growth": try_divide(
                yoy_change.cast("double"), prior_year_net.cast("double")
            ),
        }
    )


def by_discount(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Aggregate sales, discount cost, margin and loss-making orders by year and discount code."""
    return (
        build_sales(tables, calendar)
        .groupBy(expr("year(order_dt) AS order_year"), "discount_code")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(quantity) AS units"),
            expr("sum(gross_amount) AS gross_amount"),
            expr("sum(net_amount) AS net_amount"),
            expr("sum(gross_amount - net_amount) AS discount_amount"),
            expr("sum(net_amount - cost_amount) AS margin"),
            expr("count_if(quantity > 0 AND net_amount < cost_amount) AS loss_orders"),
        )
    )


def by_payment_type(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Count orders, cancellations and returns by year, feed and payment type.

    ``share`` is the payment type's fraction of the orders for that year and feed.
    """
    total_orders_sql = "sum(order_count) OVER (PARTITION BY order_year, source_system)"
    return (
        with_payment(get_orders_in_period(tables, calendar), tables, "left")
        .fillna({"payment_type": UNKNOWN})
        .groupBy(expr("year(order_dt) AS order_year"), "source_system", "payment_type")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(order_status = 'Cancelled') AS cancelled"),
            expr("count_if(order_status = 'Returned') AS returned"),
        )
        .selectExpr("*", f"order_count / {total_orders_sql} AS share")
    )
