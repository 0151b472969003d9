"""Entity jobs that run on an export directory.

Loads run in a temporary warehouse that references the export's tables, so the export itself is
never modified. Each load returns the rows it wrote, read back from storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.entities.customers import (
    ADDRESS_REPAIR,
    CUSTOMERS_LOAD,
    WITHOUT_ADDRESS,
)
from martwright.entities.geography import ADDRESSES_LOAD, CITIES_LOAD, COUNTRIES_LOAD
from martwright.entities.keying import build_key_map, with_entity_keys
from martwright.entities.layer import ENTITY_LOADS
from martwright.entities.orders import DISCOUNTS_LOAD, ORDERS_LOAD, PAYMENTS_LOAD
from martwright.entities.products import CATEGORIES_LOAD, PRODUCTS_LOAD
from martwright.model.entities import CUSTOMERS, ENTITY_TABLES, ORDERS
from martwright.model.feeds import STAGED_ROWS
from martwright.operators.frames import union_all
from martwright.plans.audit import outcome_from_status
from martwright.plans.layers import describe_tables, set_up_tables
from martwright.plans.load import Load
from martwright.plans.runner import run_loads
from martwright.plans.trial import DAY_AFTER, LOAD_TIME, get_run_and_rerun_log
from martwright.session import run_concurrently
from martwright.sources.load_log import LOAD_LOG
from martwright.sources.tables import Export
from martwright.sources.warehouse import Warehouse, open_tables


def countries_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country entity, and return the inserted countries."""
    return _load_and_get_changes(spark, folder, COUNTRIES_LOAD).drop("action")


def cities_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the city entity, and return the inserted cities."""
    return _load_and_get_changes(spark, folder, CITIES_LOAD).drop("action")


def addresses_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the address entity, and return the inserted addresses."""
    return _load_and_get_changes(spark, folder, ADDRESSES_LOAD).drop("action")


def product_categories_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category entity, and return the inserted categories."""
    return _load_and_get_changes(spark, folder, CATEGORIES_LOAD).drop("action")


def discounts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the discount entity, and return the inserted discounts."""
    return _load_and_get_changes(spark, folder, DISCOUNTS_LOAD).drop("action")


def payments_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment entity, and return the inserted payments."""
    return _load_and_get_changes(spark, folder, PAYMENTS_LOAD).drop("action")


def products_scd2_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the SCD Type 2 product history, and return the closed and opened versions."""
    return _load_and_get_changes(spark, folder, PRODUCTS_LOAD).selectExpr(
        "products_src_id",
        "if(action = 'insert', 'open', 'close') AS action",
        _previous_id_sql("prod_id"),
        "prod_id",
        "prod_category_id",
        "price_each",
        "cost_each",
        "source_system",
        "insert_dt",
        "update_dt",
        "is_active",
        "end_dt",
    )


def orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order entity, and return the inserted and updated orders."""
    return _load_and_get_changes(spark, folder, ORDERS_LOAD).selectExpr(
        "orders_src_id",
        "action",
        _previous_id_sql("order_id"),
        "order_id",
        "prod_id",
        "quantity",
        "order_dt",
        "order_status",
        "source_system",
        "update_dt",
    )


def customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer entity, and return inserted customers and those with a name change."""
    return _load_and_get_changes(spark, folder, CUSTOMERS_LOAD).selectExpr(
        "customers_src_id",
        "action",
        _previous_id_sql("cust_id"),
        "cust_id",
        "cust_first_name",
        "cust_last_name",
        "cust_company_name",
        "cust_type",
        "address_id",
        "source_system",
        "update_dt",
    )


def unknown_member_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill unknown customer addresses, and return all affected customers, repaired or not."""
    repaired_df = _load_and_get_changes(spark, folder, ADDRESS_REPAIR)
    no_address_df = Export(spark, folder)[CUSTOMERS].filter(WITHOUT_ADDRESS)
    return union_all(
        [repaired_df, no_address_df.join(repaired_df, "cust_id", "left_anti")]
    ).selectExpr(
        "cust_id",
        "customers_src_id",
        "action IS NOT NULL AS repaired",
        "address_id",
        "update_dt",
    )


def entity_layer_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the entity layer with and without dropping tables, and describe the results."""
    export = Export(spark, folder)

    def set_up_and_describe(with_drop: bool) -> DataFrame:
        warehouse = Warehouse.temporary(spark).adopt(export, ENTITY_TABLES)
        set_up_tables(warehouse, ENTITY_TABLES, with_drop)
        return describe_tables(warehouse, ENTITY_TABLES).selectExpr(
            f"{with_drop} with_drop", "*"
        )

    return union_all(
        run_concurrently(
            spark,
            partial(set_up_and_describe, False),
            partial(set_up_and_describe, True),
        )
    )


def entity_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine entity loads twice, and return the log, which shows the rerun is a no-op."""
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, ENTITY_TABLES)
    for load_time in (LOAD_TIME, DAY_AFTER):
        run_loads(warehouse, ENTITY_LOADS, load_time, export)
    return get_run_and_rerun_log(warehouse)


def load_failure_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the entity loads in strict mode, continuing after failures, and return the log."""
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, ENTITY_TABLES)
    run_loads(warehouse, ENTITY_LOADS, LOAD_TIME, export, strict=True, keep_going=True)
    count_columns = ["rows_inserted", "rows_updated", "rows_after"]
    log_df = warehouse[LOAD_LOG].filter("table_name IS NOT NULL")
    return log_df.select(
        "table_name", outcome_from_status().alias("outcome"), *count_columns, "status"
    )


def surrogate_key_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Map each staged order number to its existing surrogate key or a new, consecutive one."""
    return build_key_map(open_tables(spark, folder), ORDERS, "ordernumber")


def dimension_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all staged rows with their business keys replaced by surrogate keys."""
    tables = open_tables(spark, folder)
    return with_entity_keys(tables[STAGED_ROWS], tables).select(
        "feed",
        "ordernumber",
        "refresh_dt",
        "prod_id",
        "cust_id",
        "address_id",
        "discount_id",
    )


def _load_and_get_changes(spark: SparkSession, folder: str, load: Load) -> DataFrame:
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, [load.target])
    committed = run_loads(warehouse, [load], LOAD_TIME, export)
    return warehouse.changed_rows(committed[load.target])


def _previous_id_sql(id_column: str) -> str:
    """Return a SQL expression for a changed row's id before the load, or 0 for an insert."""
    return f"if(action = 'insert', 0, {id_column}) AS stored_{id_column}"
