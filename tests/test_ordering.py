"""Tests for key assignment, ordering and SCD2 history across many partitions."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from martwright.model.table import OPEN_END_TIMESTAMP
from martwright.operators.history import as_of_join, build_scd2_history
from martwright.operators.keys import assign_consecutive_keys, assign_surrogate_keys
from martwright.operators.ordering import (
    PARTITION_ID_COLUMN,
    running_totals,
    range_partition_groups,
    with_next,
    with_previous,
)
from martwright.session import settings
from tests.support.spark import MANY_PARTITIONS_CONF, create_df, collect_sorted_tuples

CODES = [str(number) for number in range(3000)] + ["", "é", "😀", "～"]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        yield


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    codes_df = create_df(spark, "code string", [(code,) for code in CODES])
    keyed_rows = collect_sorted_tuples(
        assign_surrogate_keys(codes_df.repartition(3), "id", ["code"], after=100)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert (
            collect_sorted_tuples(
                assign_surrogate_keys(
                    codes_df.repartition(7), "id", ["code"], after=100
                )
            )
            == keyed_rows
        )
    ids = {key for _, key in keyed_rows}
    assert len(ids) == len(CODES) and min(ids) > 100


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_consecutive_keys_follow_code_point_order(spark, partitions):
    codes_df = create_df(spark, "code string", [(code,) for code in CODES]).repartition(
        5
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        keyed_rows = collect_sorted_tuples(
            assign_consecutive_keys(codes_df, "id", ["code"], after=2**40), "id", "code"
        )
    assert keyed_rows == list(enumerate(sorted(CODES), 2**40 + 1))


def test_running_totals_are_exact_across_partitions(spark):
    cents = [random.Random(n).randrange(-(10**32), 10**32) for n in range(300)]
    rows = [(n, Decimal(f"{value}E-2")) for n, value in enumerate(cents)]
    values_df = create_df(spark, "n int, value decimal(38,2)", rows)
    totals_df = running_totals(values_df, [desc("n")], {"value": col("value")})
    expected_totals = [Decimal(f"{value}E-2") for value in accumulate(reversed(cents))]
    assert collect_sorted_tuples(totals_df, "n", "running_value", "total_value") == [
        (n, running_total, expected_totals[-1])
        for n, running_total in enumerate(reversed(expected_totals))
    ]


def test_lag_and_lead_cross_partition_boundaries_for_skewed_key(spark):
    group_sizes = {"a": 1, "hot": 400, "z": 3}
    df = create_df(
        spark,
        "key string, n int",
        [(k, n) for k in group_sizes for n in range(group_sizes[k])],
    )
    partitioned_df = range_partition_groups(df, ["key"], ["n"])
    lag_lead_df = with_next(
        with_previous(partitioned_df, ["key"], ["n"], ["n"]), ["key"], ["n"], ["n"]
    )

    assert (
        partitioned_df.groupBy(PARTITION_ID_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )
    assert collect_sorted_tuples(lag_lead_df, "key", "n", "previous.n", "next.n") == [
        (key, n, n - 1 if n else None, n + 1 if n + 1 < size else None)
        for key, size in group_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize("slices", ["1", "13"])
def test_scd2_history_keeps_only_changes(spark, slices):
    rng = random.Random(1)
    prices = [rng.choice([1, 2, None]) for _ in range(60)] + [7] * 200 + [8, 8, 7]
    observations = [
        (datetime(2024, 1, 1) + timedelta(hours=n), p) for n, p in enumerate(prices)
    ]
    rows = [("hot", *observation) for observation in observations]
    observations_df = create_df(
        spark, "code string, insert_dt timestamp_ntz, price int", rows
    )

    version_starts = [
        next(run) for _, run in groupby(observations, key=lambda row: row[1])
    ]
    version_ends = [("N", start_time) for start_time, _ in version_starts[1:]] + [
        ("Y", OPEN_END_TIMESTAMP)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        history_df = build_scd2_history(observations_df, ["code"], ["price"])
    assert collect_sorted_tuples(
        history_df, "insert_dt", "price", "is_active", "end_dt"
    ) == [
        (*start, *end) for start, end in zip(version_starts, version_ends, strict=True)
    ]


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(2)
    days = [date(1969, 1, 1) + timedelta(days=50 * step) for step in range(20)]
    versions = [
        (key, day, rng.randrange(99)) for key in "ab" for day in rng.sample(days[3:], 5)
    ]
    rows = [(n, rng.choice("aaabc"), rng.choice(days)) for n in range(200)]

    def get_price_as_of(key, day):
        candidates = [
            (valid_from, price)
            for code, valid_from, price in versions
            if code == key and valid_from <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_df(spark, "n int, key string, day date", rows),
        create_df(spark, "key string, day date, price int", versions),
        ["key"],
        "day",
        last_day=days[-1],
    )
    assert collect_sorted_tuples(joined_df, "n", "price") == [
        (n, get_price_as_of(key, day)) for n, key, day in rows
    ]
