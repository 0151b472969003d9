"""Sales views built from stored orders, for reports and models.

Unlike the fact table, these views include every stored order regardless of status, priced at
the product version that the order references.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.entities.members import first_payments
from martwright.functions.dates import Calendar
from martwright.functions.money import cost_amount, gross_amount, net_amount
from martwright.model.entities import CUSTOMERS, DISCOUNTS, ORDERS, PAYMENTS, PRODUCTS
from martwright.model.table import UNKNOWN
from martwright.operators.joins import lookup
from martwright.plans.layers import get_non_default_rows
from martwright.sources.tables import Tables


def get_orders_in_period(tables: Tables, calendar: Calendar) -> DataFrame:
    """Return the stored orders within the calendar's date range."""
    return tables[ORDERS].filter(calendar.covers("order_dt"))


def with_payment(orders_df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``cust_id``, ``payment_type`` and ``discount_id`` from each order's first payment."""
    payments_df = first_payments(
        tables[PAYMENTS], "cust_id", "payment_type", "discount_id"
    )
    return orders_df.join(payments_df, "order_id", how)


def with_product(orders_df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join the product code, category, price and cost on ``prod_id``, and add ``gross_amount``."""
    versions_df = tables[PRODUCTS].select(
        "prod_id", "products_src_id", "prod_category_id", "price_each", "cost_each"
    )
    return orders_df.join(versions_df, "prod_id", how).withColumn(
        "gross_amount", gross_amount()
    )


def with_discount(payments_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``discount_code`` and ``discount_rate``; an unknown or unmatched discount is 0%."""
    discounts_df = get_non_default_rows(tables, DISCOUNTS).selectExpr(
        "discount_id", "discounts_src_id AS discount_code", "discount_rate"
    )
    defaults = {"discount_code": UNKNOWN, "discount_rate": 0}
    return lookup(payments_df, discounts_df, ["discount_id"], defaults=defaults)


def get_customer_codes(tables: Tables) -> DataFrame:
    """Return ``cust_id`` and ``customers_src_id`` for all customers, excluding default rows."""
    return get_non_default_rows(tables, CUSTOMERS).select("cust_id", "customers_src_id")


def build_sales(tables: Tables, calendar: Calendar) -> DataFrame:
    """Return in-period orders with a product and a payment, adding gross, net and cost amounts."""
    paid_orders_df = with_discount(
        with_payment(get_orders_in_period(tables, calendar), tables), tables
    )
    amount_columns = {"net_amount": net_amount(), "cost_amount": cost_amount()}
    return with_product(paid_orders_df, tables).withColumns(amount_columns)


def aggregate_sales_by_customer(tables: Tables, calendar: Calendar) -> DataFrame:
    """Aggregate sales by ``cust_id``, so downstream joins run at customer, not order, grain."""
    return (
        build_sales(tables, calendar)
        .groupBy("cust_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(net_amount) AS net_amount"),
            expr("max(order_dt) AS last_order_dt"),
        )
    )
