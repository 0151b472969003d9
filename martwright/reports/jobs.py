"""Report jobs that run on an export folder or a warehouse root.

Reports cover the range of the warehouse's date dimension, falling back to the default calendar.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.reports import customers, products, revenue
from martwright.sources.warehouse import open_tables
from martwright.star.layer import get_stored_calendar


def star_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return star schema revenue and margin by year, category and country, with all subtotals."""
    return revenue.sales_cube(open_tables(spark, folder))


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue and customer counts, rolled up from city to country to grand total."""
    return _run_report(revenue.by_geography, spark, folder)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net revenue and margin per feed, with year-to-date totals and growth."""
    return _run_report(revenue.monthly_trend, spark, folder)


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discount cost and resulting margin by discount code and year."""
    return _run_report(revenue.by_discount, spark, folder)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders, cancellations and returns by year, feed and payment method."""
    return _run_report(revenue.by_payment_type, spark, folder)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top ten customers by net revenue."""
    return _run_report(customers.top_per_country, spark, folder)


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order and customer counts, with rolling 28-day active customers."""
    return _run_report(customers.daily_activity, spark, folder)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention for each first-order-month cohort."""
    return _run_report(customers.cohort_retention, spark, folder)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer's recency, frequency and net revenue from 1 to 5."""
    return _run_report(customers.rfm_scores, spark, folder)


def top_products_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    return _run_report(products.top_per_quarter, spark, folder)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return _run_report(products.abc_classes, spark, folder)


def orders_at_historical_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order priced as of its order date, with the restatement at current prices."""
    return _run_report(products.at_historical_price, spark, folder)


def product_catalog_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product catalog and prices as of the start of each quarter."""
    return _run_report(products.catalog_snapshots, spark, folder)


def _run_report(
    report: Callable[..., DataFrame], spark: SparkSession, folder: str
) -> DataFrame:
    tables = open_tables(spark, folder)
    return report(tables, calendar=get_stored_calendar(tables))
