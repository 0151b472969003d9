"""Enforce database-style integrity constraints before rows become visible to readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.model.entities import ENTITY_FOREIGN_KEYS
from martwright.model.star import STAR_FOREIGN_KEYS
from martwright.model.table import AMOUNT, Table
from martwright.plans.audit import BadDataError
from martwright.quality.columns import length_limits
from martwright.quality.keys import duplicate_keys, primary_key
from martwright.session import run_concurrently
from martwright.sources.load_log import Draft
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse

# Amounts are stored with extra precision to avoid truncation, but the consumer contract is
# decimal(10,2).
MAX_AMOUNT = "99999999.99BD"

# SQLSTATE for an integrity constraint violation.
_SQLSTATE_CONSTRAINT_VIOLATION = "23000"


@dataclass(frozen=True)
class ConstraintViolations:
    """Counts of checked, oversized and orphan rows, and of violations per constraint."""

    rows: int
    oversize_rows: int
    orphan_rows: int
    by_constraint: dict[str, int]

    def refuse(self) -> None:
        """Raise ``BadDataError`` listing the violated constraints, if there are any."""
        violations = [
            f"{name} ({count} rows)"
            for name, count in self.by_constraint.items()
            if count
        ]
        if violations:
            raise BadDataError(
                _SQLSTATE_CONSTRAINT_VIOLATION,
                "A constraint is broken",
                ", ".join(violations),
            )


def find_constraint_violations(
    table: Table, df: DataFrame, full_df: DataFrame, parents: Tables
) -> ConstraintViolations:
    """Count constraint violations for a table.

    Nulls, lengths, precision and foreign keys are checked in ``df``. Primary key uniqueness is
    checked in ``full_df``.
    """
    null_checks = {f"{name} is not null": f"{name} IS NULL" for name in table.columns}
    size_checks = {
        f"length of {name}": f"length({name}) > {limit}"
        for name, limit in length_limits(table).items()
    }
    amount_columns = (
        name for name, data_type in table.columns.items() if data_type == AMOUNT
    )
    size_checks |= {
        f"precision of {name}": f"abs({name}) > {MAX_AMOUNT}" for name in amount_columns
    }
    foreign_keys = {
        parent.key_column: parent
        for child, parent in ENTITY_FOREIGN_KEYS + STAR_FOREIGN_KEYS
        if child is table
    }
    fk_checks = {f"foreign key {key}": f"_has_{key} IS NULL" for key in foreign_keys}
    column_checks = null_checks | size_checks
    if foreign_keys:
        # Reduce each column check to a one-digit flag first, so the joins shuffle little more
        # than the keys.
        flags_sql = ", ".join(
            f"if({predicate}, '1', '0')" for predicate in column_checks.values()
        )
        df = df.selectExpr(*foreign_keys, f"concat({flags_sql}) AS _broken")
        column_checks = {
            name: f"substr(_broken, {position}, 1) = '1'"
            for position, name in enumerate(column_checks, 1)
        }
    for key, parent in reversed(foreign_keys.items()):
        df = df.join(
            parents[parent].selectExpr(key, f"true AS _has_{key}"), key, "left"
        )

    constraints = column_checks | fk_checks
    combined_predicates = (
        " OR ".join(["false", *map(constraints.get, names)])
        for names in (size_checks, fk_checks)
    )
    counts_df = df.selectExpr(
        *(
            f"count_if({p})"
            for p in ("true", *combined_predicates, *constraints.values())
        )
    )
    duplicates_df = duplicate_keys({table: full_df}, [table], primary_key)
    counts, duplicate_counts = run_concurrently(
        df.sparkSession, counts_df.first, duplicates_df.first
    )
    by_constraint = dict(zip(constraints, counts[3:], strict=True))
    return ConstraintViolations(
        *counts[:3], by_constraint | {"primary key": duplicate_counts.surplus_rows}
    )


def enforce_constraints(warehouse: Warehouse, draft: Draft, sources: Tables) -> None:
    """Raise ``BadDataError`` if a draft violates a constraint.

    Intended as the ``gate`` argument of ``run_loads``. Except for the primary key, only changed
    rows are validated, so existing violations in an imported table do not block its loads.
    """
    changed_df = warehouse.changed_rows(draft)
    full_df = warehouse.preview(draft)
    find_constraint_violations(draft.table, changed_df, full_df, sources).refuse()
