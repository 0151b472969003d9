"""Tests for warehouse invariants after an initial build and an incremental load."""

import shutil
from datetime import date, datetime

import pytest

from martwright import Export, Warehouse
from martwright.functions.dates import CALENDAR
from martwright.model.entities import ENTITY_TABLES, PRODUCTS
from martwright.model.star import FCT_ORDERS, STAR_TABLES
from martwright.operators.changes import Changes
from martwright.quality.registry import (
    Check,
    register_checks,
    run_registered_checks,
)
from martwright.reports.jobs import star_sales_cube
from martwright.star.layer import load_star
from tests.support.spark import create_table_df, collect_sorted_tuples

FIRST = datetime(2025, 1, 1)
SECOND = datetime(2026, 1, 2)
THIRD = datetime(2026, 1, 3)
ALL_TABLES = ENTITY_TABLES + STAR_TABLES


def build_invalid_facts(warehouse, *overrides):
    """Copies of a stored fact with faults that are made up for the test."""
    fact = warehouse[FCT_ORDERS].first().asDict()
    return Changes(
        create_table_df(
            warehouse.spark, FCT_ORDERS, [fact | override for override in overrides]
        )
    )


def test_sales_cube_from_persisted_star_matches_preview(spark, odd_export, tmp_path):
    # Give the most frequent product the unknown member's code, putting it in that member's category.
    folder = str(tmp_path / "export")
    products_df = Export(spark, odd_export)[PRODUCTS]
    shutil.copytree(
        odd_export, folder, ignore=shutil.ignore_patterns(f"{PRODUCTS.name}*")
    )
    export = Export(spark, folder)
    products_df.replace("P0", "n.a.", "products_src_id").write.parquet(
        export.path(PRODUCTS)
    )
    warehouse = Warehouse.temporary(spark).adopt(export, ENTITY_TABLES)
    load_star(warehouse, SECOND, calendar=CALENDAR)
    cube_df = star_sales_cube(spark, warehouse.root.location)
    assert any(FCT_ORDERS.name in file for file in cube_df.inputFiles())
    assert collect_sorted_tuples(cube_df) == collect_sorted_tuples(
        star_sales_cube(spark, folder)
    )


def test_registry_runs_registered_checks_and_completes_only_passing_ones(warehouse):
    def make_check(check_id, violation_count):
        report_df = warehouse.spark.sql(f"SELECT {violation_count} AS faults")
        return Check(
            check_id, check_id, "Made up for the test.", lambda _: report_df, "faults"
        )

    checks = [make_check("DIRTY", 3), make_check("CLEAN", 0), make_check("UNLISTED", 1)]
    register_checks(warehouse, FIRST, checks[:1])
    register_checks(warehouse, FIRST, checks[:2])
    for _ in range(2):
        registry_df = run_registered_checks(warehouse, SECOND, checks)

    assert collect_sorted_tuples(
        registry_df, "check_id", "discrepancies", "run_status", "last_executed"
    ) == [
        ("CLEAN", 0, "Completed", SECOND),
        ("DIRTY", 3, "Pending", FIRST),
    ]
