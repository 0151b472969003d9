"""Tests for the ML models, evaluated on held-out data."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from martwright import Export
from martwright.catalog import JOBS
from martwright.learning import jobs
from martwright.learning.anomalies import detect_anomalies
from martwright.learning.demand import forecast_series, forecast_by_category
from martwright.model.entities import ORDERS, PRODUCTS
from martwright.model.feeds import STAGED_ROWS
from martwright.plain_sql import render_sql
from tests.support.odd_export import write_export
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.spark import assert_same_rows, create_table_df, collect_sorted_tuples

MODEL_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_cancellation_model_auc_is_at_least_payment_type_baseline(spark, sample):
    orders_pdf = pd.DataFrame(
        ReferenceWarehouse(sample).rows(
            f"""SELECT order_id, year(order_dt) < 2024 AS training,
                   order_status = 'Cancelled' AS label, coalesce(payment_type, 'none') AS payment
            FROM ce_orders LEFT JOIN ({render_sql('first_payments')}) USING (order_id)
            WHERE year(order_dt) BETWEEN 2022 AND 2025 ORDER BY order_id"""
        )
    )
    holdout_pdf = orders_pdf[~orders_pdf.training].reset_index()
    baseline_scores = holdout_pdf.payment.map(
        orders_pdf[orders_pdf.training].groupby("payment").label.mean()
    )
    scored_pdf = (
        jobs.order_cancellation_model(spark, sample).orderBy("order_id").toPandas()
    )

    assert scored_pdf.order_id.equals(
        holdout_pdf.order_id
    ) and scored_pdf.cancelled.equals(holdout_pdf.label)
    assert scored_pdf.probability.mean() == pytest.approx(
        holdout_pdf.label.mean(), abs=0.02
    )
    assert area_under_roc(holdout_pdf.label, scored_pdf.probability) >= area_under_roc(
        holdout_pdf.label, baseline_scores
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample):
    result = jobs.customer_segments(spark, sample).toArrow()
    expected = ReferenceWarehouse(sample).rows(
        f"""SELECT cust_id, count(*) AS order_count, sum(gross) AS gross_amount,
               max(max(order_dt)) OVER () - max(order_dt) AS recency_days
        FROM ({render_sql('sales')}) WHERE cust_id <> -1 GROUP BY cust_id"""
    )
    assert_same_rows(result.to_pylist(), expected)

    customers_pdf = result.to_pandas()
    log_spend = np.log1p(customers_pdf.gross_amount.astype(float).clip(lower=0))
    features = np.column_stack(
        [customers_pdf.recency_days, np.log(customers_pdf.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, sample):
    result = jobs.category_demand_forecast(spark, sample).toArrow()
    expected = ReferenceWarehouse(sample).rows(
        f"""WITH orders AS ({render_sql('priced_orders')})
        SELECT prod_category_id, make_date(2024, m, 1) AS order_month,
               count(*) FILTER (year(order_dt) = 2024 AND month(order_dt) = m) AS actual_orders,
               count(*) FILTER (year(order_dt) = 2023 AND month(order_dt) = m) AS baseline_orders
        FROM (SELECT *, unnest(range(7, 13)) AS m FROM orders)
        GROUP BY prod_category_id, m HAVING min(order_dt) < '2024-07-01'"""
    )
    assert_same_rows(result.to_pylist(), expected)
    forecast_pdf = result.to_pandas().sort_values(["prod_category_id", "order_month"])
    total_abs_error = (
        (forecast_pdf.forecast_orders - forecast_pdf.actual_orders).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.8 * (forecast_pdf.baseline_orders - forecast_pdf.actual_orders).abs().sum()
    )

    export = Export(spark, sample)
    train_tables = {
        ORDERS: export[ORDERS].where("order_dt < '2024-07-01'"),
        PRODUCTS: export[PRODUCTS],
    }
    train_only_forecast = collect_sorted_tuples(
        forecast_by_category(train_tables),
        "prod_category_id",
        "order_month",
        "forecast_orders",
    )
    assert [row[2] for row in train_only_forecast] == pytest.approx(
        list(forecast_pdf.forecast_orders)
    )


def test_forecast_extrapolates_trend_and_seasonality_exactly():
    months = np.arange(36)
    series = 100 * 1.03**months * (1 + (months % 12 == 11))
    assert forecast_series(series[:30], 6) == pytest.approx(series[30:])
    assert list(forecast_series(np.array([0, 4, 6.0]), 2)) == [5, 5]


def test_flags_injected_anomalies_but_not_normal_orders(spark):
    rng = random.Random(6)
    base_prices = {"cheap": 5, "dear": 500}
    base_quantities = {"small": 2, "bulk": 300}

    def make_order(order_number, product, customer, **overrides):
        defaults = {
            "price_each": f"{base_prices[product] * rng.uniform(0.8, 1.25):.2f}",
            "quantityordered": str(
                round(base_quantities[customer] * rng.uniform(0.5, 2))
            ),
            "discount_rate": rng.choice([None, "5", "10", "25"]),
        }
        business_keys = {
            "ordernumber": order_number,
            "productcode": product,
            "customercode": customer,
        }
        return {
            "feed": "company",
            "refresh_dt": datetime(2025, 1, 1),
            **business_keys,
            **defaults,
            **overrides,
        }

    # Synthetic data: each anomaly would be a normal value for another product or customer.
    rows = [
        make_order("ok", rng.choice([*base_prices]), rng.choice([*base_quantities]))
        for _ in range(400)
    ] + [
        make_order("return", "dear", "bulk", quantityordered="-250"),
        make_order("unreadable", "dear", "bulk", price_each="n/a"),
        make_order("lost point", "cheap", "small", price_each="500"),
        make_order("negative price", "dear", "small", price_each="-500"),
        make_order("extra zeros", "cheap", "small", quantityordered="300"),
        make_order("giveaway", "dear", "bulk", discount_rate="95"),
        make_order(
            "newcomer",
            "cheap",
            "small",
            productcode="x",
            customercode=None,
            discount_rate="95",
        ),
    ]
    anomalies_df = detect_anomalies(create_table_df(spark, STAGED_ROWS, rows))
    assert collect_sorted_tuples(
        anomalies_df, "ordernumber", "column_name", "compared_with"
    ) == [
        ("extra zeros", "quantityordered", "customercode"),
        ("giveaway", "discount_rate", "customercode"),
        ("giveaway", "discount_rate", "productcode"),
        ("lost point", "price_each", "productcode"),
        ("negative price", "price_each", "productcode"),
        ("newcomer", "discount_rate", "feed"),
    ]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_handle_edge_cases_and_empty_tables(spark, odd_export, tmp_path, name):
    result_df = JOBS[name](spark, odd_export)
    prediction_columns = [
        column
        for column, dtype in result_df.dtypes
        if dtype == "double" or column == "segment"
    ]
    values = np.array(
        result_df.select(*map(col, prediction_columns)).collect(), dtype=float
    )
    assert values.size and np.isfinite(values).all()
    assert JOBS[name](spark, write_export(tmp_path, {})).isEmpty()
