"""Tests that physical plans have the properties needed to scale to large and skewed data."""

import re
from datetime import datetime

import pytest

from martwright import Export
from martwright.catalog import JOBS
from martwright.model.entities import ENTITY_TABLES, ORDERS
from martwright.model.feeds import INDIVIDUAL
from martwright.model.star import STAR_TABLES
from martwright.operators import joins
from martwright.operators.joins import lookup, filter_by_keys, present_in
from martwright.operators.picking import first_per_key
from martwright.session import settings
from martwright.staging.rows import deduplicate_orders
from martwright.star.facts import find_outdated_orders
from tests.support.spark import get_final_plan, create_table_df

NOW = datetime(2026, 1, 2)
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.maxMetadataStringLength": "1000",
}
UNSCALABLE_PLAN_PATTERN = "Broadcast|Cartesian|EvalPython|SinglePartition"
PURE_JOBS = [
    "feeds_conformed",
    "dimension_key_lookup",
    "check_data_transfer",
    "check_foreign_keys",
    "check_orders_lost_before_fact",
    "check_repeated_order_numbers",
    "reconcile_staging_with_orders",
    "orders_at_historical_price",
    "product_catalog_snapshots",
    "star_sales_cube",
    "sales_by_geography",
    "top_customers_per_country",
    "top_products_per_quarter",
    "monthly_sales_trend",
    "daily_active_customers",
    "customer_cohort_retention",
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("join", [lookup, present_in])
def test_skew_join_optimization_applies_between_aggregations(skewed, join):
    lookup_df = skewed.groupBy("key").count()
    joined_df = join(skewed, lookup_df, ["key"])
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").max())


@pytest.mark.parametrize(("wanted", "is_broadcast"), [(20, True), (200, False)])
def test_keys_are_broadcast_only_below_size_threshold(
    skewed, monkeypatch, wanted, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 1000)
    filtered_df = filter_by_keys(
        skewed, skewed.sparkSession.range(1, wanted).toDF("key"), "key"
    )
    assert ("Broadcast" in get_initial_plan(filtered_df)) == is_broadcast
    assert filtered_df.count() == skewed.filter(f"key > 0 AND key < {wanted}").count()


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_initial_plan(first_per_key(skewed, ["key"], ["payload"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", PURE_JOBS)
def test_reports_do_not_force_broadcast_cross_join_or_single_partition(
    spark, odd_export, name
):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_initial_plan(JOBS[name](spark, odd_export))
    )


def get_shuffle_keys(df):
    return re.findall(
        r"Exchange hashpartitioning\((?:greatest\()?(\w+)", get_initial_plan(df)
    )


def test_deduplication_selects_and_counts_rows_in_one_shuffle(spark, odd_export):
    staged_df = Export(spark, odd_export)[INDIVIDUAL.table]
    assert get_shuffle_keys(deduplicate_orders(staged_df, INDIVIDUAL)) == [
        "ordernumber"
    ]


def test_fact_load_joins_fact_table_once_and_handles_product_skew(
    spark, odd_export, skewed
):
    export = Export(spark, odd_export)
    tables = {table: export[table] for table in ENTITY_TABLES}
    fact_row = {"orders_src_id": "1"}
    tables |= {
        t: create_table_df(spark, t, [t.default_row or fact_row]) for t in STAR_TABLES
    }
    tables[ORDERS] = skewed.selectExpr(
        "string(payload) AS orders_src_id", "payload AS order_id", "key - 1 AS prod_id"
    ).unionByName(export[ORDERS], allowMissingColumns=True)
    outdated_df = find_outdated_orders(tables)
    assert get_shuffle_keys(outdated_df).count("orders_src_id") == 2
    assert re.search(
        r"Join\(skew=true\) \[greatest\(prod_id", get_final_plan(outdated_df)
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, odd_export):
    plan = get_initial_plan(JOBS["top_products_per_quarter"](spark, odd_export))
    [scan] = re.findall("FileScan .*ce_orders.*", plan)
    assert "GreaterThanOrEqual(order_dt,2022-01-01)" in scan
    assert scan.endswith(
        "ReadSchema: struct<prod_id:bigint,quantity:int,order_dt:date>"
    )
