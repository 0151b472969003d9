"""Star schema layer: six dimensions and one order fact table."""

from dataclasses import replace

from martwright.model.entities import CUSTOMERS, DISCOUNTS, ORDERS, PAYMENTS, PRODUCTS
from martwright.model.table import (
    AMOUNT,
    BIGINT,
    DATE,
    INT,
    MISSING,
    PRICE,
    AUDIT_COLUMNS,
    TEXT,
    Table,
    define_member_table,
)

DIM_CUSTOMERS = define_member_table(
    "dim_customers",
    "cust_surr_id",
    "customers_src_id",
    {
        "cust_first_name": TEXT,
        "cust_last_name": TEXT,
        "cust_company_name": TEXT,
        "cust_type": TEXT,
        "address_id": BIGINT,
        "address": TEXT,
        "postal_code": TEXT,
        "city_id": BIGINT,
        "city": TEXT,
        "country_id": BIGINT,
        "country": TEXT,
    },
).with_default_row(postal_code=MISSING)

DIM_PRODUCTS = define_member_table(
    "dim_products_scd",
    "prod_surr_id",
    "products_src_id",
    {
        "prod_category_id": BIGINT,
        "prod_category": TEXT,
        "price_each": PRICE,
        "cost_each": PRICE,
    },
    natural_key=("products_src_id", "insert_dt"),
    versioned=True,
).with_default_row()

DIM_DISCOUNTS = define_member_table(
    "dim_discounts",
    "discount_surr_id",
    "discounts_src_id",
    {"discount_code": TEXT, "discount_rate": INT},
).with_default_row(discount_code=MISSING, discount_rate=0)

DIM_ORDERS = define_member_table(
    "dim_order_details", "order_surr_id", "orders_src_id", {"order_status": TEXT}
).with_default_row()

DIM_PAYMENTS = define_member_table(
    "dim_payments",
    "payment_surr_id",
    "payments_src_id",
    {"payment_type": TEXT, "amount": AMOUNT},
).with_default_row()

DIM_DATES = Table(
    "dim_dates",
    {
        "order_dt": DATE,
        "day_in_week": TEXT,
        "day_number_in_month": INT,
        "month_number": INT,
        "month_name": TEXT,
        "quarter_number": INT,
        "year": INT,
    },
    natural_key=("order_dt",),
).with_default_row()


def partition_by_period(table: Table) -> Table:
    """Return the table partitioned by ``order_period``, the calendar quarter of the order date."""
    columns = {**table.columns, "order_period": TEXT}
    return replace(table, columns=columns, partition_column="order_period")


FCT_ORDERS = partition_by_period(
    Table(
        "fct_orders",
        {
            "order_surr_id": BIGINT,
            "prod_surr_id": BIGINT,
            "cust_surr_id": BIGINT,
            "payment_surr_id": BIGINT,
            "discount_surr_id": BIGINT,
            "order_dt": DATE,
            "orders_src_id": TEXT,
            "quantity": INT,
            "price_each": PRICE,
            "cost_each": PRICE,
            "discount_rate": INT,
            "gross_amount": AMOUNT,
            "net_amount": AMOUNT,
            **AUDIT_COLUMNS,
        },
        natural_key=("order_surr_id", "order_dt"),
    )
)

DIMENSIONS = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_DISCOUNTS,
    DIM_ORDERS,
    DIM_PAYMENTS,
    DIM_DATES,
)
# These dimensions are as large as the fact table.
ORDER_GRAIN_DIMENSIONS = (DIM_ORDERS, DIM_PAYMENTS)
STAR_TABLES = (*DIMENSIONS, FCT_ORDERS)
STAR_FOREIGN_KEYS = tuple((FCT_ORDERS, dimension) for dimension in DIMENSIONS)

# Maps each star table to the entity that supplies its business keys.
STAR_SOURCES = {
    DIM_CUSTOMERS: CUSTOMERS,
    DIM_PRODUCTS: PRODUCTS,
    DIM_DISCOUNTS: DISCOUNTS,
    DIM_ORDERS: ORDERS,
    DIM_PAYMENTS: PAYMENTS,
    FCT_ORDERS: ORDERS,
}
