"""Predict order cancellations with logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.entities.sales import (
    get_orders_in_period,
    with_discount,
    with_payment,
    with_product,
)
from martwright.functions.dates import Calendar
from martwright.model.table import BOOLEAN, INT
from martwright.operators.frames import create_literal_df, union_all
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.tables import Tables

# Numeric features are scaled to about 1 and discretized, so that orders with identical features
# can be aggregated before training. An unmatched join gets its own feature value.
_FEATURES = {
    "payment": "coalesce('paid by ' || payment_type, 'unpaid')",
    "feed": "source_system",
    "discount": "least(greatest(discount_rate, 0), 100) / 25",
    "order_size": "round(log1p(abs(coalesce(gross_amount, 0)))) / 10",
}
_NUM_HASH_FEATURES = 2**12
# L2 penalty, measured in orders: it stabilizes rare payment types and weakens with more data.
_PRIOR_STRENGTH = 1.0


def build_labelled_orders(tables: Tables, period: Calendar) -> DataFrame:
    """Return each order in the period with its features and the ``cancelled`` label."""
    orders_df = with_payment(get_orders_in_period(tables, period), tables, "left")
    joined_df = with_product(with_discount(orders_df, tables), tables, "left")
    features = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return joined_df.selectExpr(
        "order_id", "order_status = 'Cancelled' AS cancelled", *features
    )


def train(orders_df: DataFrame, model_path: str) -> None:
    """Fit the model on labelled orders and save it to a new folder.

    The optimizer iterates over pre-aggregated counts, so the orders are scanned only once. One
    dummy row without features is added per class, so that single-class or empty data still fits.
    """
    spark = orders_df.sparkSession
    pseudocounts_df = create_literal_df(
        spark, {"cancelled": BOOLEAN, "count": INT}, [(False, 1), (True, 1)]
    )
    counts_df = union_all(
        [orders_df.groupBy("cancelled", *_FEATURES).count(), pseudocounts_df]
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=[*_FEATURES], outputCol="features"
    )
    with ScratchDirectory(spark) as scratch:
        training_df = scratch.keep(
            counts_df.withColumn("label", expr("double(cancelled)"))
        )
        total = training_df.selectExpr("sum(count)").first()[0]
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / total,
            standardization=False,
            tol=1e-4,
        )
        Pipeline(stages=[hasher, regression]).fit(training_df).save(model_path)


def score(orders_df: DataFrame, model_path: str) -> DataFrame:
    """Predict the cancellation ``probability`` of labelled orders with the saved model."""
    scored_df = PipelineModel.load(model_path).transform(orders_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return scored_df.select("order_id", "cancelled", probability)
