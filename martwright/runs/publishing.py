"""Validate a star schema and publish each table that passes its constraint checks."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.model.star import DIMENSIONS, FCT_ORDERS, STAR_TABLES
from martwright.model.table import BIGINT, TEXT, Table
from martwright.operators.frames import create_literal_df
from martwright.plans.audit import failure_logged
from martwright.plans.layers import (
    create_missing_tables,
    describe_tables,
    get_non_default_rows,
)
from martwright.quality.gate import ConstraintViolations, find_constraint_violations
from martwright.session import run_concurrently
from martwright.sources.load_log import SUCCESS, Draft
from martwright.sources.warehouse import Warehouse

_COUNT_COLUMNS = dict.fromkeys(["offered_rows", "oversize_rows", "orphan_rows"], BIGINT)
_REPORT_COLUMNS = {"table_name": TEXT, **_COUNT_COLUMNS, "outcome": TEXT}


def publish_star(
    candidate: Warehouse, published: Warehouse, load_time: datetime
) -> DataFrame:
    """Replace each ``published`` star schema table with its ``candidate``, preserving keys.

    Any constraint violation rejects the whole table and leaves its published version unchanged;
    the remaining tables are still attempted. Facts are validated against the dimensions published
    at that point. Every attempt is logged.

    Returns each table's counts, its ``outcome`` and its published row count, ``rows_after``.
    """
    create_missing_tables(published, STAR_TABLES)

    def validate_table(table: Table) -> ConstraintViolations:
        return find_constraint_violations(
            table, get_non_default_rows(candidate, table), candidate[table], published
        )

    def publish_table(table: Table, violations: ConstraintViolations) -> str:
        proc_name = f"{table.name}_publish"
        with failure_logged(published, proc_name, table, load_time, reraise=False):
            violations.refuse()
            draft = replace(
                _write_table_copy(candidate, published, table), inserted=violations.rows
            )
            published.commit(proc_name, [draft], load_time)
            return SUCCESS
        return "ERROR"

    report_rows = []
    for tables in (DIMENSIONS, [FCT_ORDERS]):
        validation_results = run_concurrently(
            published.spark, *(partial(validate_table, table) for table in tables)
        )
        report_rows += [
            (
                table.name,
                result.rows,
                result.oversize_rows,
                result.orphan_rows,
                publish_table(table, result),
            )
            for table, result in zip(tables, validation_results, strict=True)
        ]
    row_counts = describe_tables(published, STAR_TABLES).selectExpr(
        "table_name", "row_count rows_after"
    )
    return create_literal_df(published.spark, _REPORT_COLUMNS, report_rows).join(
        row_counts, "table_name"
    )


def _write_table_copy(
    candidate: Warehouse, published: Warehouse, table: Table
) -> Draft:
    """Copy the candidate table into a replacement draft, preserving its surrogate keys.

    ``id_column`` is cleared for the write so that no new keys are generated.
    """
    unkeyed_table = replace(table, id_column=None)
    draft = published.draft_replacement(unkeyed_table, candidate[table], balanced=True)
    new_state = replace(draft.after, last_id=candidate.state(table).last_id)
    return replace(draft, table=table, after=new_state)
