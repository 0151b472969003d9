"""Tests for the deduplication, ranking, join, upsert and SCD operators."""

from datetime import datetime

from pyspark.sql.functions import desc

from martwright.model.table import OPEN_END_TIMESTAMP
from martwright.operators.changes import (
    insert_if_absent,
    match_source_rows,
    update_version_reference,
    scd1,
    scd2,
    upsert,
)
from martwright.operators.joins import anti_join, lookup, present_in
from martwright.operators.picking import first_per_key, top_per_key
from tests.support.spark import create_df, collect_sorted_tuples

THEN, BETWEEN, NOW = (datetime(2025, month, 1) for month in (1, 2, 3))
MEMBER_SCHEMA = "code string, name string, update_dt timestamp_ntz"


def test_first_per_key_puts_nulls_last_and_compares_by_code_point(spark):
    rows = [
        ("a", None),
        ("a", "😀"),
        ("a", "～"),
        ("b", None),
        (None, "b"),
        (None, "B"),
    ]
    result_df = first_per_key(
        create_df(spark, "key string, value string", rows), ["key"], ["value"]
    )
    assert collect_sorted_tuples(result_df) == [("a", "～"), ("b", None), (None, "B")]


def test_top_per_key_returns_top_n_rows_with_rank(spark):
    df = create_df(
        spark, "key string, value int", [("a", 1), ("a", 3), ("a", 2), ("b", 9)]
    )
    ranked_df = top_per_key(df, ["key"], [desc("value")], 2)
    assert collect_sorted_tuples(ranked_df) == [("a", 2, 2), ("a", 3, 1), ("b", 9, 1)]


def test_lookup_preserves_all_rows_and_uses_defaults_when_unmatched(spark):
    df = create_df(spark, "code string", [("a",), ("a",), ("A",), (None,)])
    lookup_df = create_df(spark, "code string, id long", [("a", 1), (None, 2)])
    joined_df = lookup(df, lookup_df, ["code"], defaults={"id": -1})
    assert collect_sorted_tuples(joined_df) == [
        ("A", -1),
        ("a", 1),
        ("a", 1),
        (None, -1),
    ]


def test_semi_and_anti_joins_do_not_duplicate_rows(spark):
    left_df = create_df(
        spark, "code string, value int", [("a", None), ("b", 1), ("c", 1), (None, 1)]
    )
    right_df = create_df(
        spark, "code string, value int", [("a", None), ("b", 2), (None, 1)] * 2
    )
    assert collect_sorted_tuples(present_in(left_df, right_df, ["code"]), "code") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_tuples(anti_join(left_df, right_df, ["code"]), "code") == [
        ("c",),
        (None,),
    ]
    unmatched_df = anti_join(left_df, right_df, ["code"], ["value"])
    assert collect_sorted_tuples(unmatched_df, "code") == [("b",), ("c",), (None,)]


def test_insert_if_absent_inserts_only_new_keys_with_audit_timestamps(spark):
    target_df = create_df(spark, MEMBER_SCHEMA, [("a", "old", THEN)])
    source_df = create_df(
        spark, "code string, name string", [("a", "new"), ("b", "new")]
    )
    changes = insert_if_absent(target_df, source_df, ["code"], NOW)
    assert collect_sorted_tuples(changes.inserts) == [("b", "new", NOW, NOW)]
    assert changes.updates is None


def test_scd1_is_null_safe_and_checks_each_duplicate_target_row(spark):
    target_rows = [
        ("a", "x"),
        ("a", "y"),
        ("b", None),
        ("c", "x"),
        ("d", None),
        ("e", "x"),
    ]
    target_df = create_df(spark, MEMBER_SCHEMA, [(*row, THEN) for row in target_rows])
    source_rows = [("a", "y"), ("b", "y"), ("c", None), ("d", None)]
    source_df = create_df(spark, "code string, name string", source_rows)
    changes = scd1(target_df, source_df, ["code"], ["name"], NOW)
    assert collect_sorted_tuples(changes.updates) == [
        ("a", "y", NOW),
        ("b", "y", NOW),
        ("c", None, NOW),
    ]


def test_upsert_inserts_new_rows_and_updates_changed_rows(spark):
    target_df = create_df(
        spark, MEMBER_SCHEMA, [("a", "old", THEN), ("b", "same", THEN)]
    )
    source_df = create_df(
        spark, "code string, name string", [("a", "new"), ("b", "same"), ("c", "new")]
    )
    changes = upsert(target_df, source_df, ["code"], ["name"], NOW)
    assert collect_sorted_tuples(changes.inserts, "code") == [("c",)]
    assert collect_sorted_tuples(changes.updates) == [("a", "new", NOW)]
    assert changes.assigned == ("name", "update_dt")


def test_scd2_expires_changed_versions_and_inserts_when_none_remain_active(spark):
    history = [
        ("changed", 1, "N", BETWEEN),
        ("changed", 2, "Y", OPEN_END_TIMESTAMP),
        ("doubled", 1, "Y", OPEN_END_TIMESTAMP),
        ("doubled", 2, "Y", OPEN_END_TIMESTAMP),
        ("lapsed", 1, "N", BETWEEN),
        ("steady", None, "Y", OPEN_END_TIMESTAMP),
        ("unseen", 1, "Y", OPEN_END_TIMESTAMP),
    ]
    target_df = create_df(
        spark, "code string, price int, is_active string, end_dt timestamp_ntz", history
    )
    source_rows = [
        ("changed", 1),
        ("doubled", 1),
        ("lapsed", 1),
        ("new", 1),
        ("steady", None),
    ]
    source_df = create_df(spark, "code string, price int", source_rows)
    changes = scd2(target_df, source_df, ["code"], ["price"], NOW)
    assert collect_sorted_tuples(changes.updates) == [
        ("changed", 2, "N", NOW),
        ("doubled", 2, "N", NOW),
    ]
    assert collect_sorted_tuples(changes.inserts, *target_df.columns) == [
        (code, 1, "Y", OPEN_END_TIMESTAMP) for code in ("changed", "lapsed", "new")
    ]


def test_update_version_reference_respects_only_newer(spark):
    schema = "code string, version int, update_dt timestamp_ntz"
    target_df = create_df(
        spark, schema, [("a", 1, THEN), ("b", 1, BETWEEN), ("c", 2, THEN)]
    )
    current_df = create_df(spark, schema, [(code, 2, BETWEEN) for code in "abc"])

    def collect_updates(**options):
        matched_df = match_source_rows(target_df, current_df, ["code"])
        return collect_sorted_tuples(
            update_version_reference(matched_df, "version", NOW, **options).updates
        )

    assert collect_updates() == [("a", 2, NOW), ("b", 2, NOW)]
    assert collect_updates(only_newer=True) == [("a", 2, NOW)]
