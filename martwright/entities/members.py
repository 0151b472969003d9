"""Lookups that resolve each business key to a single stored row.

Business keys may be duplicated, a product may have several active versions, and an order may
have several payments. These views deduplicate each case in one place to prevent join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from martwright.model.entities import (
    ADDRESSES,
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
)
from martwright.model.table import UNKNOWN_ID, UNMATCHED, Table
from martwright.operators.joins import lookup
from martwright.operators.picking import first_per_key
from martwright.sources.tables import Tables


def get_min_id_per_code(
    tables: Tables, table: Table, key_column: str, key_expr: str | None = None
) -> DataFrame:
    """Return each stored business key, aliased as ``key_column``, with its lowest id."""
    grouped = tables[table].groupBy(
        expr(f"{key_expr or table.code_column} AS {key_column}")
    )
    return grouped.agg(expr(f"min({table.id_column}) AS {table.id_column}"))


def with_surrogate_id(
    df: DataFrame,
    tables: Tables,
    table: Table,
    key_column: str,
    key_expr: str | None = None,
) -> DataFrame:
    """Add the table's lowest id matching ``key_column``, defaulting to the unknown member id."""
    ids_df = get_min_id_per_code(tables, table, key_column, key_expr)
    return lookup(df, ids_df, [key_column], defaults={table.id_column: UNKNOWN_ID})


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the most recently updated version of each product, breaking ties by highest id."""
    return first_per_key(
        versions_df, ["products_src_id"], [desc("update_dt"), desc("prod_id")]
    )


def get_current_versions(products_df: DataFrame) -> DataFrame:
    """Return the latest active version of each product."""
    return get_latest_versions(products_df.filter("is_active = 'Y'"))


def first_payments(payments_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the payment with the lowest id for each ``order_id``."""
    return first_per_key(payments_df, ["order_id"], ["payment_id"]).select(
        "order_id", *columns
    )


def with_category_name(versions_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the category name ``prod_category``, looked up by ``prod_category_id``."""
    categories_df = tables[CATEGORIES].select("prod_category_id", "prod_category")
    return lookup(
        versions_df,
        categories_df,
        ["prod_category_id"],
        defaults={"prod_category": UNMATCHED},
    )


def get_customers_with_location(tables: Tables, how: str = "inner") -> DataFrame:
    """Join customers to their address, city and country; a left join keeps unmatched customers."""
    addresses_df = tables[ADDRESSES].select(
        "address_id", "address", "postal_code", "city_id"
    )
    return (
        tables[CUSTOMERS]
        .join(addresses_df, "address_id", how)
        .join(tables[CITIES].select("city_id", "city", "country_id"), "city_id", how)
        .join(tables[COUNTRIES].select("country_id", "country"), "country_id", how)
    )
