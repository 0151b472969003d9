"""Commit streaming micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.dates import time_sql, utc_now
from martwright.model.table import Table
from martwright.operators.changes import Changes, match_source_rows, update_where
from martwright.operators.joins import anti_join
from martwright.plans.audit import failure_logged
from martwright.plans.upkeep import compact
from martwright.sources.load_log import Draft
from martwright.sources.warehouse import Warehouse

# Each batch adds directories and every log entry lists them all. Compaction limits both the
# directory count and the log entry size.
BATCHES_BETWEEN_COMPACTIONS = 16


@dataclass(frozen=True)
class StreamLoad:
    """A table load with a streaming source.

    Attributes:
        target: The table that the load maintains.
        columns: The required input columns; no others are read.
        draft_batch: Writes one micro-batch's changes and returns the drafts, the target's first.
        condition: SQL predicate that filters the input stream.
        prepare: Optional transformation applied to the stream itself. May be stateful.
    """

    target: Table
    columns: tuple[str, ...]
    draft_batch: Callable[[Warehouse, DataFrame], list[Draft]]
    condition: str = "true"
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The name used for the load's log entries and checkpoint directory."""
        return f"{self.target.name}_stream"

    def writer(self, warehouse: Warehouse, stream: DataFrame) -> DataStreamWriter:
        """Build a stream writer that resumes from its checkpoint in the warehouse.

        The caller sets a trigger and starts it.
        """
        checkpoint = warehouse.root.path(f"_checkpoints/{self.name}")
        rows = stream.filter(self.condition).select(*self.columns)
        rows = self.prepare(rows) if self.prepare else rows
        writer = rows.writeStream.option("checkpointLocation", checkpoint)
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply(warehouse, batch, batch_id)
        )

    def apply(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently.

        Spark replays the last batch after a crash. The batch ID is committed atomically with its
        rows, so a replayed batch is either skipped or was never visible.
        """
        snapshot = warehouse.snapshot()
        if batch_id <= warehouse.log.stream_batches.get(self.name, -1):
            if self.prepare:
                # Spark commits a batch's state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
            return
        now = utc_now()
        with failure_logged(warehouse, self.name, self.target, now):
            drafts = self.draft_batch(snapshot, batch)
            warehouse.commit(self.name, drafts, now, batch_id)
        if (batch_id + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
            for draft in drafts:
                compact(warehouse, draft.table, now)


def upsert_aggregates(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_exprs: Mapping[str, str],
) -> Changes:
    """Return the changes that upsert ``source_df`` (one row per key) into an aggregate table.

    ``update_exprs`` maps each column to the SQL that updates it for a matched key. Expressions
    reference target columns by name and source columns through the ``new`` struct.
    """
    assignments = {name: F.expr(expr) for name, expr in update_exprs.items()}
    is_changed_sql = " OR ".join(
        f"({expr}) IS DISTINCT FROM {name}" for name, expr in update_exprs.items()
    )
    updates = update_where(
        match_source_rows(target_df, source_df, keys),
        assignments,
        F.expr(is_changed_sql),
    )
    return Changes(anti_join(source_df, target_df, keys)).with_updates(updates)


def record_seen_rows(
    warehouse: Warehouse, state_table: Table, rows: DataFrame, margin_hours: int = 0
) -> tuple[Draft, DataFrame, DataFrame]:
    """Append a batch's distinct rows to the state table that tracks the rows a stream has seen.

    Returns the draft, the new rows, and the previously seen rows within ``margin_hours`` of the
    batch's ``refresh_dt`` range. The bounds are literals, so Parquet predicate pushdown skips the
    files of all other deliveries and a batch's cost does not grow with the history.
    """
    columns = list(state_table.columns)
    draft = warehouse.draft(state_table, Changes(rows.select(*columns).distinct()))
    incoming_df = warehouse.changed_rows(draft).drop("action")
    history_df = warehouse[state_table].limit(0)
    if draft.inserted and draft.before.rows:
        bounds = incoming_df.selectExpr("min(refresh_dt)", "max(refresh_dt)").first()
        min_time, max_time = map(time_sql, bounds)
        margin = f"INTERVAL {margin_hours} HOURS"
        range_filter = f"refresh_dt >= {min_time} - {margin} AND refresh_dt <= {max_time} + {margin}"
        history_df = warehouse[state_table].filter(range_filter)
    return (
        draft,
        incoming_df.join(history_df, columns, "left_anti"),
        history_df.distinct(),
    )
