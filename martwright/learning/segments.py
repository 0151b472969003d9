"""Segment customers by recency, frequency and monetary value (RFM) with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from martwright.entities.sales import get_orders_in_period, with_payment, with_product
from martwright.functions.dates import CALENDAR, Calendar
from martwright.model.table import UNKNOWN_ID
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables

# Counts and amounts are long-tailed, so they are log-transformed before clustering.
_RFM_FEATURES = (
    "-unix_date(last_order_dt)",
    "ln(order_count)",
    "log1p(greatest(gross_amount, 0))",
)


def segment_customers(
    tables: Tables, num_segments: int = 5, seed: int = 7, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each paying customer's order count, spend, recency in days and ``segment``.

    Recency is relative to the latest order across these customers. The three features are
    standardized to mean 0 and variance 1, so that they have equal weight.
    """
    customers_df = materialize(
        with_product(
            with_payment(get_orders_in_period(tables, calendar), tables), tables
        )
        .filter(f"cust_id != {UNKNOWN_ID}")
        .groupBy("cust_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(gross_amount) AS gross_amount"),
            expr("max(order_dt) AS last_order_dt"),
        )
    )
    stat_exprs = (
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in _RFM_FEATURES
    )
    latest_day, *stats = customers_df.selectExpr(
        "max(unix_date(last_order_dt))", *stat_exprs
    ).first()
    recency = expr(f"{latest_day or 0} - unix_date(last_order_dt) AS recency_days")
    output_cols = ["cust_id", "order_count", "gross_amount", recency]
    if latest_day is None:
        return customers_df.select(*output_cols, lit(0).alias("segment"))

    scaled_features = [
        (expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_RFM_FEATURES, stats, strict=True)
    ]
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*output_cols, "segment")
