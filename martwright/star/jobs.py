"""Star schema jobs on an export folder. They write to a temporary warehouse and read it back.

An export has no star schema, so the single-dimension jobs replay two loads: one on a snapshot of
the entity at ``EARLIER_LOAD_TIME``, and one on its current data.
"""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.entities.customers import CUSTOMERS_LOAD
from martwright.functions.dates import CALENDAR, time_sql
from martwright.functions.money import gross_amount
from martwright.model.entities import CUSTOMERS, DISCOUNTS, ORDERS, PAYMENTS, PRODUCTS
from martwright.model.star import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    STAR_TABLES,
    partition_by_period,
)
from martwright.model.table import AMOUNT, PRICE, TEXT, Table
from martwright.operators.frames import union_all
from martwright.plans.layers import (
    describe_tables,
    get_non_default_rows,
    set_up_tables,
    with_default_row,
)
from martwright.plans.load import Load
from martwright.plans.runner import run_loads
from martwright.plans.trial import (
    DAY_AFTER,
    DAY_BEFORE,
    EARLIER_LOAD_TIME,
    LOAD_TIME,
    get_run_and_rerun_log,
)
from martwright.sources.tables import Export, snapshot_before
from martwright.sources.warehouse import Warehouse, open_tables
from martwright.star.dimensions import (
    DIM_CUSTOMERS_LOAD,
    DIM_DISCOUNTS_LOAD,
    DIM_ORDERS_LOAD,
    DIM_PAYMENTS_LOAD,
    DIM_PRODUCTS_LOAD,
    backfill_product_history,
    extend_calendar,
    build_dates_load,
)
from martwright.star.facts import build_fact_view
from martwright.star.layer import load_star
from martwright.star.partitions import (
    append_new_orders,
    export_period,
    list_periods,
    build_partition_plan,
)

ORDERS_BY_PERIOD = partition_by_period(
    Table("orders_by_period", ORDERS.columns, natural_key=("order_id",))
)
PRICED_ORDERS = partition_by_period(
    Table(
        "priced_orders",
        {
            **ORDERS.columns,
            "products_src_id": TEXT,
            "price_each": PRICE,
            "gross_amount": AMOUNT,
        },
        natural_key=("order_id",),
    )
)


def dim_customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the customer dimension, and return its members."""
    warehouse = Warehouse.temporary(spark)
    set_up_tables(warehouse, [DIM_CUSTOMERS])
    run_loads(warehouse, [DIM_CUSTOMERS_LOAD], LOAD_TIME, open_tables(spark, folder))
    return get_non_default_rows(warehouse, DIM_CUSTOMERS)


def dim_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged customers and surnames into a loaded dimension; return each member's action."""
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, [CUSTOMERS])
    set_up_tables(warehouse, [DIM_CUSTOMERS])
    run_loads(warehouse, [DIM_CUSTOMERS_LOAD], DAY_BEFORE, export)
    run_loads(warehouse, [CUSTOMERS_LOAD, DIM_CUSTOMERS_LOAD], LOAD_TIME, export)
    return get_non_default_rows(warehouse, DIM_CUSTOMERS).selectExpr(
        "cust_surr_id",
        "customers_src_id",
        f"""CASE {time_sql(LOAD_TIME)} WHEN insert_dt THEN 'insert' WHEN update_dt THEN 'update'
            ELSE 'keep' END AS action""",
        "cust_first_name",
        "cust_last_name",
        "cust_company_name",
        "city",
        "country",
        "insert_dt",
        "update_dt",
    )


def dim_products_scd2_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay two loads of the product dimension, and return all its SCD2 versions."""
    warehouse = _replay_loads(spark, folder, DIM_PRODUCTS_LOAD, PRODUCTS)
    return get_non_default_rows(warehouse, DIM_PRODUCTS).select(
        "prod_surr_id",
        "products_src_id",
        "insert_dt",
        "prod_category_id",
        "prod_category",
        "price_each",
        "cost_each",
        "source_system",
        "is_active",
        "end_dt",
    )


def dim_discounts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay two loads of the discount dimension, and return it with its default row."""
    warehouse = _replay_loads(spark, folder, DIM_DISCOUNTS_LOAD, DISCOUNTS)
    return warehouse[DIM_DISCOUNTS_LOAD.target].drop("update_dt")


def dim_order_details_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay two loads of the order dimension, and return it with its default row."""
    warehouse = _replay_loads(spark, folder, DIM_ORDERS_LOAD, ORDERS)
    return warehouse[DIM_ORDERS_LOAD.target].drop("update_dt")


def dim_payments_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay two loads of the payment dimension, and return its members."""
    warehouse = _replay_loads(spark, folder, DIM_PAYMENTS_LOAD, PAYMENTS)
    return get_non_default_rows(warehouse, DIM_PAYMENTS_LOAD.target).drop("update_dt")


def dim_dates_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the default calendar, extend it to every year with an order, and return its dates."""
    orders = open_tables(spark, folder)[ORDERS]
    warehouse = Warehouse.temporary(spark)
    set_up_tables(warehouse, [DIM_DATES])
    run_loads(warehouse, [build_dates_load(CALENDAR)], EARLIER_LOAD_TIME)
    run_loads(warehouse, [build_dates_load(extend_calendar(orders))], LOAD_TIME)
    return warehouse[DIM_DATES]


def dim_products_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the product dimension's full history from the entity, and return its versions."""
    warehouse = Warehouse.temporary(spark)
    history = backfill_product_history(open_tables(spark, folder))
    draft = with_default_row(
        warehouse, warehouse.draft_replacement(DIM_PRODUCTS, history)
    )
    warehouse.commit(f"{DIM_PRODUCTS.name}_backfill", [draft], LOAD_TIME)
    return get_non_default_rows(warehouse, DIM_PRODUCTS).select(
        "prod_surr_id",
        "products_src_id",
        "insert_dt",
        "prod_category",
        "price_each",
        "cost_each",
        "is_active",
        "end_dt",
    )


def fct_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from the entities, and return its facts with their business keys."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, LOAD_TIME, open_tables(spark, folder), CALENDAR)
    return build_fact_view(
        warehouse,
        "orders_src_id",
        "order_dt",
        "order_period",
        "products_src_id",
        "customers_src_id",
        "payments_src_id",
        "discounts_src_id",
        "quantity",
        "price_each",
        "cost_each",
        "discount_rate",
        "gross_amount",
        "net_amount",
        "source_system",
    )


def star_layer_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun setup on loaded star tables, first keeping and then dropping them; describe both."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, LOAD_TIME, open_tables(spark, folder), CALENDAR)

    def set_up_and_describe(with_drop: bool) -> DataFrame:
        set_up_tables(warehouse, STAR_TABLES, with_drop)
        return describe_tables(warehouse, STAR_TABLES).selectExpr(
            f"{with_drop} with_drop", "*"
        )

    return union_all([set_up_and_describe(False), set_up_and_describe(True)]).drop(
        "next_id"
    )


def star_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven star loads twice, and return the log, which shows the rerun is a no-op."""
    entities = open_tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for load_time in (LOAD_TIME, DAY_AFTER):
        load_star(warehouse, load_time, entities, CALENDAR)
    return get_run_and_rerun_log(warehouse)


def fact_partition_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-month partition ranges that cover the orders, with their names and sizes."""
    return build_partition_plan(open_tables(spark, folder)[ORDERS])


def fact_late_orders_append(
    spark: SparkSession, folder: str, first_load: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Partition the orders known at ``first_load``, append late arrivals, and list the periods.

    The append runs twice on all orders; it is idempotent, so the second run adds no rows.
    """
    orders = open_tables(spark, folder)[ORDERS].filter(CALENDAR.covers("order_dt"))
    warehouse = Warehouse.temporary(spark)
    append_new_orders(
        warehouse, ORDERS_BY_PERIOD, snapshot_before(orders, first_load), first_load
    )
    initial_counts = list_periods(warehouse[ORDERS_BY_PERIOD]).selectExpr(
        "order_period", "row_count held"
    )
    for load_time in (LOAD_TIME, DAY_AFTER):
        append_new_orders(warehouse, ORDERS_BY_PERIOD, orders, load_time)
    return (
        list_periods(warehouse[ORDERS_BY_PERIOD])
        .join(initial_counts, "order_period", "left")
        .selectExpr(
            "order_period",
            "coalesce(held, 0) AS rows_before",
            "row_count - coalesce(held, 0) AS rows_added",
            "row_count AS rows_after",
            "first_dt",
            "last_dt",
        )
    )


def fact_period_extract(
    spark: SparkSession, folder: str, period: str = "2023_Q1"
) -> DataFrame:
    """Write priced orders partitioned by period, then export one period sorted by ``order_id``."""
    tables = open_tables(spark, folder)
    priced_orders = (
        tables[ORDERS]
        .filter(CALENDAR.covers("order_dt"))
        .join(
            tables[PRODUCTS].select("prod_id", "products_src_id", "price_each"),
            "prod_id",
        )
        .withColumn("gross_amount", gross_amount())
    )
    warehouse = Warehouse.temporary(spark)
    append_new_orders(warehouse, PRICED_ORDERS, priced_orders, LOAD_TIME)
    path = warehouse.root.path("extract")
    return export_period(warehouse[PRICED_ORDERS], period, "order_id", path).select(
        "order_id",
        "line_no",
        "orders_src_id",
        "order_dt",
        "products_src_id",
        "quantity",
        "price_each",
        "gross_amount",
    )


def _replay_loads(
    spark: SparkSession, folder: str, load: Load, entity: Table
) -> Warehouse:
    current_tables = open_tables(spark, folder)
    earlier_tables = ChainMap(
        {entity: snapshot_before(current_tables[entity], EARLIER_LOAD_TIME)},
        current_tables,
    )
    warehouse = Warehouse.temporary(spark)
    set_up_tables(warehouse, [load.target])
    run_loads(warehouse, [load], EARLIER_LOAD_TIME, earlier_tables)
    run_loads(warehouse, [load], LOAD_TIME, current_tables)
    return warehouse
