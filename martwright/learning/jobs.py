"""ML jobs that read from an export folder or a warehouse root."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import Calendar
from martwright.learning.anomalies import detect_anomalies
from martwright.learning.cancellations import build_labelled_orders, score, train
from martwright.learning.demand import forecast_by_category
from martwright.learning.segments import segment_customers
from martwright.model.feeds import STAGED_ROWS
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.warehouse import open_tables

TRAINING_YEARS = Calendar(date(2022, 1, 1), date(2023, 12, 31))
SCORING_YEARS = Calendar(date(2024, 1, 1), date(2025, 12, 31))


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a cancellation model on the earlier years, then score the later years."""
    tables = open_tables(spark, folder)
    model_path = ScratchDirectory(spark).path("cancellation_model")
    train(build_labelled_orders(tables, TRAINING_YEARS), model_path)
    return score(build_labelled_orders(tables, SCORING_YEARS), model_path)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(open_tables(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's monthly orders six months ahead."""
    return forecast_by_category(open_tables(spark, folder))


def staged_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag staged quantities, prices, costs and discounts that parse correctly but are outliers."""
    return detect_anomalies(open_tables(spark, folder)[STAGED_ROWS])
