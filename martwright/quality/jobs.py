"""Data quality jobs that run on an export folder or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import CALENDAR
from martwright.model.entities import (
    CITIES,
    ENTITY_FOREIGN_KEYS,
    ENTITY_TABLES,
    PRODUCTS,
)
from martwright.model.feeds import INDIVIDUAL, STAGED_ROWS, STAGING_TABLES
from martwright.model.star import STAR_FOREIGN_KEYS, STAR_TABLES
from martwright.plans.trial import DAY_BEFORE, LOAD_TIME
from martwright.quality.columns import staged_field_profile, stored_column_profile
from martwright.quality.history import find_scd2_violations
from martwright.quality.keys import (
    broken_links,
    duplicate_keys,
    unpublished_codes,
    untransferred_codes,
)
from martwright.quality.matching import resolve_customer_identities, suggest_spellings
from martwright.quality.orders import lost_orders, reconcile_orders
from martwright.quality.registry import register_checks, run_registered_checks
from martwright.quality.staged import (
    find_attribute_conflicts,
    count_derived_field_errors,
    find_duplicate_order_numbers,
)
from martwright.sources.tables import Export
from martwright.sources.warehouse import Warehouse, open_tables
from martwright.star.layer import load_star, get_stored_calendar, open_tables_with_star


def check_no_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys in the nine entity tables and the seven star schema tables."""
    return duplicate_keys(
        open_tables_with_star(spark, folder), ENTITY_TABLES + STAR_TABLES
    )


def check_data_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged business keys that are missing from their entity table."""
    return untransferred_codes(open_tables(spark, folder))


def run_all_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from an export, then register and run the standard checks."""
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, STAGING_TABLES + ENTITY_TABLES)
    load_star(warehouse, LOAD_TIME, calendar=CALENDAR)
    register_checks(warehouse, DAY_BEFORE)
    return run_registered_checks(warehouse, LOAD_TIME).drop(
        "check_purpose", "outcome", "check_sql"
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entity rows that reference a missing parent row or the unknown member."""
    return broken_links(open_tables(spark, folder), ENTITY_FOREIGN_KEYS)


def check_nulls_and_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged values that are missing, empty or too long."""
    return staged_field_profile(open_tables(spark, folder))


def check_entity_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored entity values that are null or exceed their column's length limit."""
    return stored_column_profile(open_tables(spark, folder), ENTITY_TABLES)


def check_star_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows that reference a missing dimension row or the unknown member."""
    return broken_links(open_tables_with_star(spark, folder), STAR_FOREIGN_KEYS)


def check_star_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entity business keys that are missing from the star schema."""
    return unpublished_codes(open_tables_with_star(spark, folder))


def check_orders_lost_before_fact(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored orders that the fact load would drop, with the reason for each."""
    tables = open_tables(spark, folder)
    return lost_orders(tables, get_stored_calendar(tables))


def check_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """List the products whose SCD2 history has gaps, overlaps, no-op changes or invalid flags."""
    tracked_columns = ["price_each", "cost_each", "prod_category_id"]
    versions_df = open_tables(spark, folder)[PRODUCTS]
    return find_scd2_violations(
        versions_df, "products_src_id", "prod_id", tracked_columns
    )


def check_repeated_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate staged order numbers, distinguishing exact duplicates from conflicts."""
    return find_duplicate_order_numbers(open_tables(spark, folder)[STAGED_ROWS])


def check_derived_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged totals and date parts that are inconsistent with their source columns."""
    return count_derived_field_errors(open_tables(spark, folder))


def check_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the business keys whose staged rows have conflicting attribute values."""
    return find_attribute_conflicts(open_tables(spark, folder)[STAGED_ROWS])


def reconcile_staging_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged orders against stored orders by feed and month."""
    return reconcile_orders(open_tables(spark, folder))


def city_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an existing city for each staged spelling that would create a new member."""
    return suggest_spellings(open_tables(spark, folder), CITIES, "city")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the customer codes in the individual feed that belong to the same person."""
    return resolve_customer_identities(open_tables(spark, folder)[INDIVIDUAL.table])
