"""Forecast each category's monthly orders.

A single category's monthly counts are too noisy to estimate seasonality, so the forecast is
top-down: trend and seasonality are fitted on the total across categories, which is then allocated
by each category's recent share. Only the overall monthly totals are collected to the driver.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from martwright.entities.sales import get_orders_in_period, with_product
from martwright.functions.dates import Calendar
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables

TRAINING_PERIOD = Calendar(date(2022, 1, 1), date(2024, 6, 30))
FORECAST_END = date(2024, 12, 31)

_MONTHS_PER_YEAR = 12
# Half-life, in months, of the exponential decay used to compute a category's share.
_SHARE_HALF_LIFE = 12


def forecast_by_category(
    tables: Tables,
    training_period: Calendar = TRAINING_PERIOD,
    end_date: date = FORECAST_END,
) -> DataFrame:
    """Forecast the months after ``training_period``, alongside actual and prior-year counts.

    Every category with an order in the training period gets a row for each of those months.
    """
    first_month = training_period.first_day.replace(day=1)
    train_months = _months_between(first_month, training_period.last_day) + 1
    horizon = _months_between(training_period.last_day, end_date)
    month_no = f"int(months_between(trunc(order_dt, 'month'), DATE '{first_month}')) AS month_no"
    orders_df = with_product(
        get_orders_in_period(tables, Calendar(training_period.first_day, end_date)),
        tables,
    )
    counts_df = materialize(
        orders_df.groupBy("prod_category_id", expr(month_no)).count()
    )

    totals = dict(
        counts_df.filter(f"month_no < {train_months}")
        .groupBy("month_no")
        .sum("count")
        .collect()
    )
    history = np.array(
        [totals.get(month, 0) for month in range(train_months)], dtype=float
    )
    weighted_total = history @ 0.5 ** (
        (train_months - np.arange(train_months)) / _SHARE_HALF_LIFE
    )
    forecast_per_weight = forecast_series(history, horizon) / (weighted_total or 1.0)

    decay_sql = f"pow(0.5D, ({train_months} - month_no) / {_SHARE_HALF_LIFE})"
    categories_df = counts_df.groupBy("prod_category_id").agg(
        expr(
            f"sum(count * {decay_sql}) FILTER (WHERE month_no < {train_months}) AS weight"
        ),
        expr("map_from_entries(collect_list(struct(month_no, count))) AS orders"),
    )
    return (
        categories_df.filter("weight > 0")
        .select(
            "*",
            posexplode(lit(forecast_per_weight.tolist())).alias("step", "per_weight"),
        )
        .selectExpr(
            "prod_category_id",
            f"add_months(DATE '{first_month}', {train_months} + step) AS order_month",
            f"coalesce(orders[{train_months} + step], 0) AS actual_orders",
            f"coalesce(orders[{train_months - _MONTHS_PER_YEAR} + step], 0) AS baseline_orders",
            "weight * per_weight AS forecast_orders",
        )
    )


def forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast monthly counts with an exponential trend and multiplicative monthly seasonality.

    Fits least squares on the log counts, weighted by the counts because larger ones have less
    relative noise. A year of history or less cannot separate trend from seasonality, so the
    forecast then falls back to the mean.
    """
    months = np.flatnonzero(history)
    if len(months) <= _MONTHS_PER_YEAR:
        return np.full(horizon, history[months].mean() if len(months) else 0.0)

    def build_design_matrix(month_idx: np.ndarray) -> np.ndarray:
        month_dummies = np.eye(_MONTHS_PER_YEAR)[month_idx % _MONTHS_PER_YEAR]
        return np.column_stack(
            [np.ones(len(month_idx)), month_idx / _MONTHS_PER_YEAR, month_dummies]
        )

    weights = np.sqrt(history[months])
    coefs, *_ = np.linalg.lstsq(
        build_design_matrix(months) * weights[:, None],
        np.log(history[months]) * weights,
    )
    return np.exp(
        build_design_matrix(np.arange(len(history), len(history) + horizon)) @ coefs
    )


def _months_between(start: date, end: date) -> int:
    return (end.year - start.year) * _MONTHS_PER_YEAR + end.month - start.month
