"""Loads for the six dimension tables.

Dimensions are deduplicated by business key, keeping the entity row with the lowest id.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from martwright.entities.members import (
    get_current_versions,
    get_customers_with_location,
    with_category_name,
)
from martwright.functions.dates import CALENDAR, Calendar
from martwright.functions.money import gross_amount
from martwright.model.entities import (
    ADDRESSES,
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    DISCOUNTS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from martwright.model.star import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_DISCOUNTS,
    DIM_ORDERS,
    DIM_PAYMENTS,
    DIM_PRODUCTS,
)
from martwright.model.table import DEFAULT_DATE, UNKNOWN, UNKNOWN_ID
from martwright.operators.changes import Changes, insert_if_absent, scd2, upsert
from martwright.operators.history import build_scd2_history
from martwright.operators.joins import never_broadcast
from martwright.operators.picking import first_per_key
from martwright.plans.load import Load
from martwright.sources.tables import Tables

# A category change alone does not create a new SCD2 version in the product dimension.
_PRICING_COLUMNS = ["price_each", "cost_each"]


def build_customer_members(tables: Tables) -> DataFrame:
    """Return, per business key, the lowest-id customer whose address, city and country exist."""
    return first_per_key(
        get_customers_with_location(tables), ["customers_src_id"], ["cust_id"]
    )


def plan_dim_customers(tables: Tables, load_time: datetime) -> Changes:
    """Upsert customers with denormalized geography; only the surname is updated on a match."""
    customers = build_customer_members(tables).filter(
        f"customers_src_id != '{UNKNOWN}'"
    )
    target = tables[DIM_CUSTOMERS]
    return upsert(
        target, customers, ["customers_src_id"], ["cust_last_name"], load_time
    )


def plan_dim_products(tables: Tables, load_time: datetime) -> Changes:
    """Add an SCD2 version, with its category name, for each product with a new price or cost."""
    current = get_current_versions(
        tables[PRODUCTS].filter(f"products_src_id != '{UNKNOWN}'")
    )
    source = with_category_name(current, tables)
    return scd2(
        tables[DIM_PRODUCTS], source, ["products_src_id"], _PRICING_COLUMNS, load_time
    )


def plan_dim_discounts(tables: Tables, load_time: datetime) -> Changes:
    """Insert discount codes that are not yet in the dimension."""
    key = ["discounts_src_id"]
    discounts = first_per_key(tables[DISCOUNTS], key, ["discount_id"])
    source = discounts.withColumn("discount_code", col("discounts_src_id"))
    return insert_if_absent(tables[DIM_DISCOUNTS], source, key, load_time)


def plan_dim_orders(tables: Tables, load_time: datetime) -> Changes:
    """Insert new order numbers, with their status at load time."""
    key = ["orders_src_id"]
    orders = first_per_key(tables[ORDERS], key, ["order_id"])
    return insert_if_absent(tables[DIM_ORDERS], orders, key, load_time)


def plan_dim_payments(tables: Tables, load_time: datetime) -> Changes:
    """Insert new payment codes, with their order's gross amount."""
    key = ["payments_src_id"]
    # Join prices to orders first to avoid shuffling the wider payment rows by product.
    priced_orders = (
        tables[ORDERS]
        .join(tables[PRODUCTS].select("prod_id", "price_each"), "prod_id")
        .select("order_id", "quantity", "price_each")
    )
    priced_payments = (
        tables[PAYMENTS]
        .filter(f"payment_id != {UNKNOWN_ID} AND payments_src_id != '{UNKNOWN}'")
        .join(never_broadcast(priced_orders), "order_id")
    )
    source = first_per_key(priced_payments, key, ["payment_id"]).withColumn(
        "amount", gross_amount()
    )
    return insert_if_absent(tables[DIM_PAYMENTS], source, key, load_time)


def plan_dim_dates(
    calendar: Calendar | None, tables: Tables, _load_time: datetime
) -> Changes:
    """Insert calendar dates that are not yet in the dimension. Date rows have no load timestamp."""
    target = tables[DIM_DATES]
    dates = (
        calendar.days(target.sparkSession)
        if calendar
        else _generate_order_year_dates(tables[ORDERS])
    )
    return Changes(
        inserts=dates.join(target, "order_dt", "left_anti").selectExpr(
            "order_dt",
            "date_format(order_dt, 'EEEE') AS day_in_week",
            "day(order_dt) AS day_number_in_month",
            "month(order_dt) AS month_number",
            "date_format(order_dt, 'MMMM') AS month_name",
            "quarter(order_dt) AS quarter_number",
            "year(order_dt) AS year",
        )
    )


def _generate_order_year_dates(orders: DataFrame) -> DataFrame:
    """Generate all dates of each year that has at least one order."""
    dated_orders = orders.filter(f"order_dt != DATE '{DEFAULT_DATE}'")
    years = dated_orders.selectExpr("year(order_dt) AS year").distinct()
    dates_sql = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS order_dt"
    )
    return years.selectExpr(dates_sql)


def backfill_product_history(tables: Tables) -> DataFrame:
    """Rebuild the product dimension's SCD2 history as if it were loaded after every entity change.

    The history has no gaps or overlaps and one active row per product, regardless of the entity's
    own flags. For versions with the same ``insert_dt``, the one with the highest id is kept.
    """
    key = ["products_src_id"]
    versions = tables[PRODUCTS].filter(f"products_src_id != '{UNKNOWN}'")
    deduplicated = first_per_key(versions, [*key, "insert_dt"], [desc("prod_id")])
    history = build_scd2_history(deduplicated, key, _PRICING_COLUMNS)
    return with_category_name(history, tables).withColumn("update_dt", col("insert_dt"))


def extend_calendar(orders: DataFrame, base_calendar: Calendar = CALENDAR) -> Calendar:
    """Extend the calendar by whole years to cover every order date except the default date."""
    first_year, last_year = (
        orders.filter(f"order_dt != DATE '{DEFAULT_DATE}'")
        .selectExpr(
            f"least(year(min(order_dt)), {base_calendar.first_day.year})",
            f"greatest(year(max(order_dt)), {base_calendar.last_day.year})",
        )
        .first()
    )
    return Calendar(date(first_year, 1, 1), date(last_year, 12, 31))


def build_dates_load(calendar: Calendar | None = None) -> Load:
    """Build the date dimension load for ``calendar``, or by default for every year with an order.

    Orders outside a given calendar are excluded from the fact table.
    """
    return Load(
        DIM_DATES, () if calendar else (ORDERS,), partial(plan_dim_dates, calendar)
    )


DIM_CUSTOMERS_LOAD = Load(
    DIM_CUSTOMERS, (CUSTOMERS, ADDRESSES, CITIES, COUNTRIES), plan_dim_customers
)
DIM_PRODUCTS_LOAD = Load(DIM_PRODUCTS, (PRODUCTS, CATEGORIES), plan_dim_products)
DIM_DISCOUNTS_LOAD = Load(DIM_DISCOUNTS, (DISCOUNTS,), plan_dim_discounts)
DIM_ORDERS_LOAD = Load(DIM_ORDERS, (ORDERS,), plan_dim_orders)
DIM_PAYMENTS_LOAD = Load(DIM_PAYMENTS, (PAYMENTS, ORDERS, PRODUCTS), plan_dim_payments)
