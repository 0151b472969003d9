"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from martwright.estimates import jobs, merging
from martwright.estimates.distinct import BUSINESS_KEYS
from martwright.estimates.distribution import (
    MEMBER_FIELDS,
    estimate_order_value_quantiles,
)
from martwright.model.entities import CATEGORIES, ORDERS, PRODUCTS
from martwright.plain_sql import render_sql
from tests.support.odd_export import write_export
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.spark import create_table_df


@pytest.fixture(scope="module", params=["large", "odd", "empty"])
def folder(request, data_dir, odd_export, tmp_path_factory):
    """Return an export path. Only the large sample exceeds what the sketches count exactly."""
    if request.param == "empty":
        return write_export(tmp_path_factory.mktemp("empty"), {})
    return odd_export if request.param == "odd" else str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def staged(folder):
    columns = ", ".join(["feed", "order_dt", *BUSINESS_KEYS])
    return ReferenceWarehouse(folder).rows(
        f"SELECT {columns} FROM ({render_sql('staged_rows')})"
    )


@pytest.fixture(autouse=True)
def two_real_merge_steps(monkeypatch):
    monkeypatch.setattr(merging, "TASKS_PER_MERGE", 1)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_customers(spark, folder, staged):
    codes_by_group = defaultdict(list)
    for row in staged:
        if row["customercode"] is not None and row["order_dt"]:
            country = "n.a." if row["country"] is None else row["country"]
            for period in (f"{row['order_dt']:%Y-%m}", f"{row['order_dt']:%Y}", "ALL"):
                codes_by_group[country, period].append(row["customercode"])

    estimates = jobs.approx_distinct_customers(spark, folder).collect()
    assert sorted(map(tuple, estimates)) == [
        (
            *group,
            len(codes_by_group[group]),
            approx_count(len(set(codes_by_group[group]))),
        )
        for group in sorted(codes_by_group)
    ]


def test_feed_overlap(spark, folder, staged):
    estimates = jobs.approx_feed_overlap(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(BUSINESS_KEYS)
    for row in estimates:
        company_keys, individual_keys = (
            {
                staged_row[row.column_name]
                for staged_row in staged
                if staged_row["feed"] == feed
            }
            - {None}
            for feed in ("company", "individual")
        )
        assert row.company_keys == approx_count(len(company_keys))
        assert row.individual_keys == approx_count(len(individual_keys))
        assert row.all_keys == approx_count(len(company_keys | individual_keys))
        tolerance = max(2, 0.05 * len(company_keys | individual_keys))
        assert (
            0
            <= row.shared_keys
            == pytest.approx(len(company_keys & individual_keys), abs=tolerance)
        )


def test_heavy_hitters(spark, folder, staged):
    feed_row_counts = Counter(row["feed"] for row in staged)
    exact_counts = Counter(
        (row["feed"], field, row[field])
        for row in staged
        for field in MEMBER_FIELDS
        if row[field] is not None
    )
    estimates = {
        row[:3]: row for row in jobs.approx_dominant_members(spark, folder).collect()
    }

    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * feed_row_counts[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.feed_rows == feed_row_counts[row.feed]
        assert (
            exact_counts[key]
            >= 0.005 * row.feed_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_order_value_quantiles(spark, folder):
    groups = ReferenceWarehouse(folder).rows(
        f"""SELECT source_system, prod_category, list(gross ORDER BY gross) AS amounts
        FROM ({render_sql('priced_orders')}) GROUP BY ALL"""
    )
    estimates = {
        row[:2]: row
        for row in jobs.approx_order_value_quantiles(spark, folder).collect()
    }

    assert len(estimates) == len(groups)
    for source_system, category, amounts in map(dict.values, groups):
        row, count = estimates[source_system, category], len(amounts)
        assert row.order_count == count
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_quantiles_return_exact_amounts_at_extreme_price_and_quantity(spark):
    price = Decimal("99999999.99")
    quantities = [-(2**31), -1, 10**9, 2 * 10**9, 2**31 - 1]
    order = {"prod_id": 1, "order_dt": date(2024, 1, 1), "source_system": "Shop"}
    rows_by_table = {
        ORDERS: [order | {"quantity": quantity} for quantity in quantities],
        PRODUCTS: [{"prod_id": 1, "price_each": price}],
        CATEGORIES: [],
    }
    tables = {
        table: create_table_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }
    [estimate] = estimate_order_value_quantiles(tables, [10, 30, 50, 70, 99]).collect()
    assert estimate[2:] == (5, *(price * quantity for quantity in quantities))
