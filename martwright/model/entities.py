"""Entity layer: nine normalised tables that integrate both feeds."""

from martwright.model.table import (
    BIGINT,
    DATE,
    INT,
    MISSING,
    PRICE,
    TEXT,
    UNKNOWN,
    define_member_table,
)

COUNTRIES = define_member_table(
    "ce_countries", "country_id", "countries_src_id", {"country": TEXT}
).with_default_row()

CITIES = define_member_table(
    "ce_cities", "city_id", "cities_src_id", {"city": TEXT, "country_id": BIGINT}
).with_default_row()

ADDRESSES = define_member_table(
    "ce_addresses",
    "address_id",
    "addresses_src_id",
    {"postal_code": TEXT, "address": TEXT, "city_id": BIGINT},
).with_default_row()

CATEGORIES = define_member_table(
    "ce_product_categories",
    "prod_category_id",
    "product_categories_src_id",
    {"prod_category": TEXT},
    natural_key=("prod_category",),
).with_default_row()

PRODUCTS = define_member_table(
    "ce_products_scd",
    "prod_id",
    "products_src_id",
    {"prod_category_id": BIGINT, "price_each": PRICE, "cost_each": PRICE},
    versioned=True,
).with_default_row()

ORDERS = define_member_table(
    "ce_orders",
    "order_id",
    "orders_src_id",
    {"prod_id": BIGINT, "quantity": INT, "order_dt": DATE, "order_status": TEXT},
).with_default_row()

DISCOUNTS = define_member_table(
    "ce_discounts", "discount_id", "discounts_src_id", {"discount_rate": INT}
).with_default_row(source_system=UNKNOWN)

CUSTOMERS = define_member_table(
    "ce_customers",
    "cust_id",
    "customers_src_id",
    {
        "cust_first_name": TEXT,
        "cust_last_name": TEXT,
        "cust_company_name": TEXT,
        "cust_type": TEXT,
        "address_id": BIGINT,
    },
).with_default_row()

PAYMENTS = define_member_table(
    "ce_payments",
    "payment_id",
    "payments_src_id",
    {
        "order_id": BIGINT,
        "cust_id": BIGINT,
        "payment_type": TEXT,
        "discount_id": BIGINT,
    },
    natural_key=("order_id", "payments_src_id"),
).with_default_row(payments_src_id=MISSING, payment_type=MISSING)

ENTITY_TABLES = (
    COUNTRIES,
    CITIES,
    ADDRESSES,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    DISCOUNTS,
    CUSTOMERS,
    PAYMENTS,
)

# (child, parent) pairs. Each foreign key has the same name as the parent's first column.
ENTITY_FOREIGN_KEYS = (
    (CITIES, COUNTRIES),
    (ADDRESSES, CITIES),
    (CUSTOMERS, ADDRESSES),
    (PRODUCTS, CATEGORIES),
    (ORDERS, PRODUCTS),
    (PAYMENTS, ORDERS),
    (PAYMENTS, CUSTOMERS),
    (PAYMENTS, DISCOUNTS),
)
