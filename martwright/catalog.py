"""Registries of jobs, streams and tables, keyed by name for the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import jobs as entity_jobs
from martwright.entities.layer import ENTITY_LOADS
from martwright.estimates import jobs as estimate_jobs
from martwright.learning import jobs as learning_jobs
from martwright.model.entities import ENTITY_TABLES
from martwright.model.feeds import FEEDS, STAGING_TABLES
from martwright.model.star import STAR_TABLES
from martwright.quality import jobs as quality_jobs
from martwright.quality.registry import CHECK_REGISTRY
from martwright.reports import jobs as report_jobs
from martwright.runs import jobs as run_jobs
from martwright.runs.reconciling import LOST_RECORDS
from martwright.sources.load_log import LOAD_LOG
from martwright.staging import jobs as staging_jobs
from martwright.staging.rows import ACCEPTED_ROWS, QUARANTINED_ROWS
from martwright.star import jobs as star_jobs
from martwright.star.summary import SALES_SUMMARY
from martwright.streaming import jobs as stream_jobs
from martwright.streaming.members import (
    CUSTOMER_SURNAMES_STREAM,
    LATE_PRODUCT_ROWS,
    PRODUCT_VERSIONS_STREAM,
)
from martwright.streaming.monitors import (
    ORDER_COLLISIONS_STREAM,
    DELIVERY_QUALITY_STREAM,
)
from martwright.streaming.orders import (
    DAILY_SALES_STREAM,
    REJECTED_ORDER_ROWS,
    build_order_facts_stream,
)

_JOB_MODULES = (
    staging_jobs,
    entity_jobs,
    star_jobs,
    run_jobs,
    quality_jobs,
    report_jobs,
    stream_jobs,
    estimate_jobs,
    learning_jobs,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    load.target.name: load
    for load in (
        PRODUCT_VERSIONS_STREAM,
        CUSTOMER_SURNAMES_STREAM,
        build_order_facts_stream(),
        DAILY_SALES_STREAM,
        DELIVERY_QUALITY_STREAM,
        ORDER_COLLISIONS_STREAM,
    )
}

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
LAYERS = {
    "entities": ENTITY_TABLES,
    "star": STAR_TABLES,
    "all": ENTITY_TABLES + STAR_TABLES,
}
LOADABLE = LAYERS | {table.name: (table,) for table in LAYERS["all"]}

TABLES = {
    table.name: table
    for table in (
        *STAGING_TABLES,
        *ENTITY_TABLES,
        *STAR_TABLES,
        *(feed.file_log for feed in FEEDS),
        *(feed.quarantine for feed in FEEDS),
        *(load.rejects for load in ENTITY_LOADS if load.screen),
        *(feed.unnumbered for feed in FEEDS),
        *(load.target for load in STREAMS.values()),
        LATE_PRODUCT_ROWS,
        REJECTED_ORDER_ROWS,
        ACCEPTED_ROWS,
        QUARANTINED_ROWS,
        LOST_RECORDS,
        SALES_SUMMARY,
        CHECK_REGISTRY,
        LOAD_LOG,
    )
}
