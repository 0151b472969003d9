"""Compute changes to a target table: inserts, updates and slowly changing dimensions.

Every operator returns only the changed rows and expects a source with one row per key.
Operators are idempotent: rerunning one after applying its result produces no further changes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from martwright.functions.dates import time_literal
from martwright.model.table import OPEN_END_TIMESTAMP
from martwright.operators.joins import anti_join, lookup


@dataclass(frozen=True)
class Changes:
    """The inserts and updates that a load applies to one table.

    Attributes:
        inserts: New rows, without their surrogate key.
        updates: Existing rows with their updated values, including all unchanged columns.
        assigned: Columns set by the updates. Only these are read when the updates are applied.
        balanced: Whether the rows are already evenly distributed across tasks. If so, the write
            skips the extra shuffle that compacts each table partition into fewer files.
    """

    inserts: DataFrame | None = None
    updates: DataFrame | None = None
    assigned: tuple[str, ...] = ()
    balanced: bool = False

    def with_updates(self, other: Self) -> Self:
        """Combine these inserts with the updates from ``other``."""
        return replace(other, inserts=self.inserts, balanced=self.balanced)

    def recomputing(self, derived_columns: Mapping[str, Column]) -> Self:
        """Return a copy with the derived columns recomputed on the updated rows."""
        updates_df = self.updates.withColumns(dict(derived_columns))
        return replace(
            self, updates=updates_df, assigned=(*self.assigned, *derived_columns)
        )


def with_audit_timestamps(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``insert_dt`` and ``update_dt`` to ``load_time``."""
    load_ts = time_literal(load_time)
    return df.withColumns({"insert_dt": load_ts, "update_dt": load_ts})


def any_column_changed(columns: Sequence[str]) -> Column:
    """Build a null-safe ``update_where`` condition that is true if any of the columns changed."""
    return expr(" OR ".join(f"{name} IS DISTINCT FROM new.{name}" for name in columns))


def source_assignments(columns: Sequence[str]) -> dict[str, Column]:
    """Build ``update_where`` assignments that copy the columns from the source row."""
    return {name: expr(f"new.{name}") for name in columns}


def match_source_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], hot_keys: bool = False
) -> DataFrame:
    """Inner join the target to the source, adding the source row as the struct ``new``.

    The join reuses the shuffle that deduplicated the source. Set ``hot_keys`` when many target
    rows can share a key; Spark can then split skewed partitions, but cannot reuse that shuffle.
    """
    packed_df = source.selectExpr(*keys, "struct(*) AS new")
    return (
        lookup(target, packed_df, keys, "inner")
        if hot_keys
        else target.join(packed_df, list(keys))
    )


def update_where(
    matched_df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> Changes:
    """Update the rows from ``match_source_rows`` that satisfy ``condition``.

    The condition and assignments reference target columns by name and the source row as
    ``new``. Target rows that share a key are evaluated independently.
    """
    updates_df = matched_df.filter(condition).withColumns(dict(assignments)).drop("new")
    return Changes(updates=updates_df, assigned=tuple(assignments))


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], load_time: datetime
) -> Changes:
    """Insert the source rows whose key is not in the target."""
    return Changes(
        inserts=with_audit_timestamps(anti_join(source, target, keys), load_time)
    )


def scd1(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    load_time: datetime,
) -> Changes:
    """Overwrite the tracked columns where any of them changed, keeping no history (SCD Type 1)."""
    assignments = {
        **source_assignments(tracked_columns),
        "update_dt": time_literal(load_time),
    }
    return update_where(
        match_source_rows(target, source, keys),
        assignments,
        any_column_changed(tracked_columns),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    load_time: datetime,
) -> Changes:
    """Insert rows with new keys and overwrite the tracked columns of existing ones."""
    scd1_changes = scd1(target, source, keys, tracked_columns, load_time)
    return insert_if_absent(target, source, keys, load_time).with_updates(scd1_changes)


def scd2(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    load_time: datetime,
) -> Changes:
    """Expire active versions whose tracked columns changed and insert new ones (SCD Type 2).

    A version is inserted for every source key left without an active one. Expiring a version
    sets only ``is_active`` and ``end_dt``. Keys missing from the source are left unchanged.
    """
    active_df = target.filter("is_active = 'Y'")
    expired_values = {"is_active": lit("N"), "end_dt": time_literal(load_time)}
    active_values = {"is_active": lit("Y"), "end_dt": time_literal(OPEN_END_TIMESTAMP)}
    inserts_df = with_audit_timestamps(
        anti_join(source, active_df, keys, tracked_columns), load_time
    ).withColumns(active_values)
    expirations = update_where(
        match_source_rows(active_df, source, keys),
        expired_values,
        any_column_changed(tracked_columns),
    )
    return Changes(inserts_df).with_updates(expirations)


def update_version_reference(
    matched_df: DataFrame,
    foreign_key: str,
    load_time: datetime,
    carried: Sequence[str] = (),
    only_newer: bool = False,
) -> Changes:
    """Update ``foreign_key`` and the denormalised ``carried`` columns from the new version.

    ``matched_df`` is the output of ``match_source_rows``. ``update_dt`` records when the foreign
    key last changed. With ``only_newer``, a row is updated only if the current version's
    ``update_dt`` is later than its own.
    """
    is_stale = any_column_changed([foreign_key, *carried])
    if only_newer:
        is_stale &= expr("update_dt < new.update_dt")
    update_dt = when(
        any_column_changed([foreign_key]), time_literal(load_time)
    ).otherwise(col("update_dt"))
    assignments = {
        **source_assignments([foreign_key, *carried]),
        "update_dt": update_dt,
    }
    return update_where(matched_df, assignments, is_stale)
