"""Approximate aggregation jobs that run on an export directory or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from martwright.estimates.distinct import (
    MONTHLY_BUYERS,
    estimate_buyers_per_period,
    estimate_feed_overlap,
    build_monthly_buyer_sketches,
)
from martwright.estimates.distribution import (
    find_hot_keys,
    estimate_order_value_quantiles,
)
from martwright.model.feeds import STAGED_ROWS
from martwright.plans.runner import replace_tables
from martwright.plans.trial import LOAD_TIME
from martwright.sources.warehouse import Warehouse, open_tables


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly buyer sketches and use them to estimate buyers per country and period."""
    sketches_df = build_monthly_buyer_sketches(open_tables(spark, folder)[STAGED_ROWS])
    warehouse = Warehouse.temporary(spark)
    replace_tables(
        warehouse, "sketch_monthly_buyers", {MONTHLY_BUYERS: sketches_df}, LOAD_TIME
    )
    return estimate_buyers_per_period(warehouse[MONTHLY_BUYERS])


def approx_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct business keys in each feed and the overlap between feeds."""
    return estimate_feed_overlap(open_tables(spark, folder)[STAGED_ROWS])


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per feed and category."""
    return estimate_order_value_quantiles(open_tables(spark, folder))


def approx_dominant_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find products, customers, locations and discounts present in 1% or more of a feed's rows."""
    return find_hot_keys(open_tables(spark, folder)[STAGED_ROWS])
