"""Product sales and price history reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from martwright.entities.members import get_current_versions, with_category_name
from martwright.entities.sales import get_orders_in_period, with_product
from martwright.functions.dates import CALENDAR, Calendar, with_order_period
from martwright.model.entities import PRODUCTS
from martwright.model.table import UNKNOWN_ID
from martwright.operators.history import as_of_join
from martwright.operators.joins import lookup
from martwright.operators.ordering import running_totals
from martwright.operators.picking import first_per_key, top_per_key
from martwright.plans.layers import get_non_default_rows
from martwright.sources.tables import Tables

_PRODUCT_CODE_COLUMN = "products_src_id"


def top_per_quarter(
    tables: Tables, limit: int = 10, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the top products by gross amount per category and quarter, across all versions."""
    group_columns = ["order_period", "prod_category"]
    orders = with_order_period(get_orders_in_period(tables, calendar))
    product_sales = (
        with_category_name(
            _aggregate_sales_by_version(orders, tables, "order_period"), tables
        )
        .groupBy(*group_columns, _PRODUCT_CODE_COLUMN)
        .agg(expr("sum(quantity) AS units"), expr("sum(gross_amount) AS gross_amount"))
    )
    top_products = top_per_key(
        product_sales,
        group_columns,
        [desc("gross_amount"), _PRODUCT_CODE_COLUMN],
        limit,
    )
    return top_products.select(
        *group_columns, "place", _PRODUCT_CODE_COLUMN, "units", "gross_amount"
    )


def abc_classes(
    tables: Tables,
    a_percent: int = 80,
    b_percent: int = 95,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class is determined by the cumulative revenue share of all higher-ranked products.
    """
    product_sales = (
        _aggregate_sales_by_version(get_orders_in_period(tables, calendar), tables)
        .groupBy(_PRODUCT_CODE_COLUMN)
        .agg(expr("sum(gross_amount) AS gross_amount"))
        .filter("gross_amount > 0")
    )
    measures = {"gross": col("gross_amount"), "products": lit(1)}
    scaled_preceding_gross = "(running_gross - gross_amount) * 100"
    return running_totals(
        product_sales, [desc("gross_amount"), _PRODUCT_CODE_COLUMN], measures
    ).selectExpr(
        _PRODUCT_CODE_COLUMN,
        "gross_amount",
        "running_products AS place",
        "double(running_gross) / double(total_gross) AS cumulative_share",
        f"""CASE WHEN {scaled_preceding_gross} < total_gross * {a_percent} THEN 'A'
            WHEN {scaled_preceding_gross} < total_gross * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def at_historical_price(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each order with its historical and current product price.

    The historical price comes from the latest version inserted by the end of the order date.
    ``restated_amount`` is the amount the fact table adds to the order by using the current price.
    """
    current_prices = get_current_versions(tables[PRODUCTS]).selectExpr(
        _PRODUCT_CODE_COLUMN, "price_each AS current_price"
    )
    products = lookup(
        get_non_default_rows(tables, PRODUCTS).select("prod_id", _PRODUCT_CODE_COLUMN),
        current_prices,
        [_PRODUCT_CODE_COLUMN],
    )
    orders = get_orders_in_period(tables, calendar).join(products, "prod_id")
    effective_date = expr(f"greatest(date(insert_dt), DATE '{calendar.first_day}')")
    daily_versions = first_per_key(
        tables[PRODUCTS]
        .withColumn("order_dt", effective_date)
        .filter(calendar.covers("order_dt")),
        [_PRODUCT_CODE_COLUMN, "order_dt"],
        [desc("insert_dt"), desc("prod_id")],
    ).selectExpr(
        _PRODUCT_CODE_COLUMN,
        "order_dt",
        "prod_id historical_prod_id",
        "price_each historical_price",
    )
    return as_of_join(
        orders, daily_versions, [_PRODUCT_CODE_COLUMN], "order_dt", calendar.last_day
    ).selectExpr(
        "order_id",
        _PRODUCT_CODE_COLUMN,
        "order_dt",
        "historical_prod_id",
        "historical_price",
        "current_price",
        "CAST((current_price - historical_price) * quantity AS decimal(28,2)) AS restated_amount",
    )


def catalog_snapshots(tables: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return product counts and price statistics per category as of the start of each quarter."""
    valid_versions = (
        get_non_default_rows(tables, PRODUCTS)
        .withColumn("snapshot_dt", explode(calendar.quarter_starts()))
        .withColumn("moment", expr("CAST(snapshot_dt AS timestamp_ntz)"))
        .filter("insert_dt <= moment AND moment < end_dt")
    )
    latest_first = [desc("insert_dt"), desc("prod_id")]
    return (
        with_category_name(
            first_per_key(
                valid_versions, ["snapshot_dt", _PRODUCT_CODE_COLUMN], latest_first
            ),
            tables,
        )
        .groupBy("snapshot_dt", "prod_category")
        .agg(
            expr("count(*) AS products"),
            expr("min(price_each) AS min_price"),
            expr("max(price_each) AS max_price"),
            expr("double(sum(price_each)) / count(*) AS mean_price"),
            expr("count_if(price_each < cost_each) AS below_cost"),
        )
    )


def _aggregate_sales_by_version(
    orders: DataFrame, tables: Tables, *group_columns: str
) -> DataFrame:
    """Return units and gross amount per product version, excluding the unknown member.

    Aggregating first keeps the join small.
    """
    known_product_orders = orders.filter(f"prod_id != {UNKNOWN_ID}")
    units = known_product_orders.groupBy(*group_columns, "prod_id").agg(
        expr("sum(quantity) AS quantity")
    )
    return with_product(units, tables)
