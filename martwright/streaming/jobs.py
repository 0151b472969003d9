"""Streaming jobs that run on an export directory.

Each job replays the export's history through one stream into a temporary warehouse, restarting
the stream partway through, and returns the stream's target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import CALENDAR
from martwright.model.entities import CUSTOMERS, DISCOUNTS, PRODUCTS
from martwright.model.feeds import ALL_FIELDS, FEED_FILES, STAGED_ROWS
from martwright.model.table import Table
from martwright.sources.tables import Export
from martwright.sources.warehouse import Warehouse
from martwright.streaming.members import (
    CUSTOMER_SURNAMES_STREAM,
    PRODUCT_VERSIONS_STREAM,
)
from martwright.streaming.monitors import (
    ORDER_COLLISIONS_STREAM,
    DELIVERY_QUALITY_STREAM,
)
from martwright.streaming.orders import DAILY_SALES_STREAM, build_order_facts_stream
from martwright.streaming.replay import replay_files, replay_staged_rows
from martwright.streaming.sink import StreamLoad


def stream_csv_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming CSV files into empty staging tables and return the rows of both tables."""
    warehouse = Warehouse.temporary(spark)
    replay_files(warehouse, Export(spark, folder)[FEED_FILES])
    return warehouse[STAGED_ROWS].select("feed", *ALL_FIELDS, "refresh_dt")


def stream_products_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain SCD Type 2 product history as deliveries arrive."""
    return _replay_stream_load(PRODUCT_VERSIONS_STREAM, Export(spark, folder))


def stream_customers_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each individual customer's current surname (SCD Type 1)."""
    return _replay_stream_load(CUSTOMER_SURNAMES_STREAM, Export(spark, folder))


def stream_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incoming orders and load them as priced facts with surrogate keys."""
    load = build_order_facts_stream(CALENDAR)
    entities = [PRODUCTS, CUSTOMERS, DISCOUNTS]
    return _replay_stream_load(load, Export(spark, folder), entities).drop(
        "order_period"
    )


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain sales totals per feed and order date, updating past dates as late orders arrive."""
    return _replay_stream_load(DAILY_SALES_STREAM, Export(spark, folder))


def stream_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each delivery's rows with null keys, parse errors or unknown products or customers."""
    return _replay_stream_load(
        DELIVERY_QUALITY_STREAM, Export(spark, folder), [PRODUCTS, CUSTOMERS]
    )


def stream_order_number_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when both feeds deliver the same order number within 35 days."""
    return _replay_stream_load(ORDER_COLLISIONS_STREAM, Export(spark, folder))


def _replay_stream_load(
    load: StreamLoad, export: Export, entities: Sequence[Table] = ()
) -> DataFrame:
    warehouse = Warehouse.temporary(export.spark)
    if entities:
        warehouse.adopt(export, entities)
    replay_staged_rows(warehouse, load, export[STAGED_ROWS])
    return warehouse[load.target].select(*load.target.columns)
