"""Orchestration of the star layer loads: dimensions first, then facts."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import SparkSession

from martwright.functions.dates import CALENDAR, Calendar
from martwright.model.star import DIM_DATES, FCT_ORDERS, STAR_TABLES
from martwright.plans.layers import create_missing_tables, get_non_default_rows
from martwright.plans.load import Load
from martwright.plans.runner import run_loads
from martwright.plans.trial import LOAD_TIME
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse, open_tables
from martwright.star.dimensions import (
    DIM_CUSTOMERS_LOAD,
    DIM_DISCOUNTS_LOAD,
    DIM_ORDERS_LOAD,
    DIM_PAYMENTS_LOAD,
    DIM_PRODUCTS_LOAD,
    build_dates_load,
)
from martwright.star.facts import FACTS_LOAD


def build_star_loads(calendar: Calendar | None = None) -> tuple[Load, ...]:
    """Return the dimension loads, then the fact load. See ``build_dates_load`` for ``calendar``."""
    return (
        DIM_CUSTOMERS_LOAD,
        DIM_PRODUCTS_LOAD,
        DIM_DISCOUNTS_LOAD,
        DIM_ORDERS_LOAD,
        DIM_PAYMENTS_LOAD,
        build_dates_load(calendar),
        FACTS_LOAD,
    )


def load_star(
    warehouse: Warehouse,
    load_time: datetime,
    entities: Tables | None = None,
    calendar: Calendar | None = None,
) -> None:
    """Refresh the star schema from the entities, creating any missing tables."""
    create_missing_tables(warehouse, STAR_TABLES)
    run_loads(
        warehouse, build_star_loads(calendar), load_time, entities, skip_idle=True
    )


def get_stored_calendar(tables: Tables) -> Calendar:
    """Return the range of a warehouse's date dimension, or the default calendar if it has none."""
    if not isinstance(tables, Warehouse) or tables.state(DIM_DATES).rows <= 1:
        return CALENDAR
    dates = get_non_default_rows(tables, DIM_DATES)
    return Calendar(*dates.selectExpr("min(order_dt)", "max(order_dt)").first())


def has_star(tables: Tables) -> bool:
    """Return whether the tables include a stored star schema."""
    return isinstance(tables, Warehouse) and FCT_ORDERS in tables


def open_tables_with_star(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in a folder, building a temporary star schema if it has none."""
    tables = open_tables(spark, folder)
    if has_star(tables):
        return tables
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, LOAD_TIME, tables, CALENDAR)
    return ChainMap({table: warehouse[table] for table in STAR_TABLES}, tables)
