"""Tests for layer setup and load orchestration."""

from dataclasses import replace
from datetime import datetime

import pytest

from martwright import Export
from martwright.model.entities import ENTITY_TABLES
from martwright.model.feeds import STAGED_ROWS
from martwright.operators.changes import Changes
from martwright.plans.layers import set_up_tables
from tests.support.spark import create_table_df, collect_sorted_tuples

NOW = datetime(2025, 3, 1)
SALE = {"feed": "company", "feed_rank": 0, "refresh_dt": NOW}
MEMBER_ATTRIBUTES = {"country": "Land", "city": "Town", "product_group": "Toys"}


def inputs(warehouse, *rows):
    staged_df = create_table_df(
        warehouse.spark, STAGED_ROWS, [SALE | row for row in rows]
    )
    return {table: warehouse[table] for table in ENTITY_TABLES} | {
        STAGED_ROWS: staged_df
    }


def make_failing_load(load):
    """Return a copy of the load that raises an error on the executors."""

    def build_failing_plan(tables, load_time):
        inserts_df = load.plan(tables, load_time).inserts
        return Changes(inserts_df.filter("raise_error('Made up for the test') IS NULL"))

    return replace(load, plan=build_failing_plan)


def test_default_rows_match_sample_entity_tables(warehouse, data_dir):
    export = Export(warehouse.spark, str(data_dir / "sf0.001"))
    set_up_tables(warehouse, ENTITY_TABLES)
    for table in ENTITY_TABLES:
        assert collect_sorted_tuples(warehouse[table]) == collect_sorted_tuples(
            export[table].filter(f"{table.id_column} = -1")
        )
