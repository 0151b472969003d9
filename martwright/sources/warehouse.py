"""Parquet tables with atomic commits.

A load writes new files (a draft) and then commits them through the load log. Uncommitted files
are not visible to readers.
"""

from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martwright.functions.dates import utc_now
from martwright.model.feeds import STAGED_ROWS
from martwright.model.table import Table
from martwright.operators.changes import Changes
from martwright.operators.frames import union_all
from martwright.sources.folders import Folder
from martwright.sources.load_log import (
    LOAD_LOG,
    SUCCESS,
    Draft,
    LoadLog,
    LogEntry,
    TableState,
)
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.table_files import TableFiles
from martwright.sources.tables import Export, Tables, file_log, staged_rows


class Warehouse:
    """The tables and the load log under one root folder. ``warehouse[table]`` reads a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.log = LoadLog(self.root)
        self._files = TableFiles(spark, self.root)
        self._pinned: Mapping[str, TableState] | None = None
        self._listed: dict[Table, tuple[TableState, DataFrame]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(spark, ScratchDirectory(spark).location)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.log.tables

    def __getitem__(self, table: Table) -> DataFrame:
        if table is STAGED_ROWS:
            return staged_rows(self)
        if table is LOAD_LOG and self.root.exists(table.name):
            return self._log_rows()
        return self._read(table, self.state(table))

    def state(self, table: Table) -> TableState:
        """Return the table's committed state, or an empty state if it was never written."""
        states = self.log.tables if self._pinned is None else self._pinned
        return states.get(table.name, TableState())

    def snapshot(self) -> Self:
        """Return a view pinned to the current table states, isolated from later commits.

        Loads use a snapshot so that concurrent writes to their target are detected at commit time.
        """
        self.log.refresh()
        view = copy(self)
        view._pinned = self.log.tables
        return view

    def for_update(self, table: Table) -> DataFrame:
        """Read the table with each row's storage location. Updates must be derived from this."""
        return self._files.scan(table, self.state(table), with_place=True).drop("_path")

    def preview(self, draft: Draft) -> DataFrame:
        """Read the table as it will be once the draft is committed."""
        return self._read(draft.table, draft.after)

    def changed_rows(self, draft: Draft) -> DataFrame:
        """Return the rows written by a draft, with ``action`` set to 'insert' or 'update'."""
        return self._files.changed_rows(draft)

    def draft(self, table: Table, changes: Changes) -> Draft:
        """Write changes to a draft of the table, assigning surrogate keys to inserted rows."""
        return self._files.with_changes(self.unchanged(table), changes)

    def draft_replacement(
        self, table: Table, df: DataFrame, balanced: bool = False
    ) -> Draft:
        """Write a draft that overwrites the table. See ``Changes`` for ``balanced``."""
        return self._files.with_changes(
            self.emptied(table), Changes(df, balanced=balanced)
        )

    def draft_selection(
        self, table: Table, df: DataFrame, label_column: str
    ) -> tuple[Draft, DataFrame]:
        """Draft an overwrite of an unpartitioned table without ids, and read the rows back.

        The returned rows retain ``label_column``, a low-cardinality column that is neither in the
        table schema nor stored in the data files.
        """
        return self._files.with_filed_rows(self.emptied(table), df, label_column)

    def draft_rewrite(self, table: Table, folders: set[str]) -> Draft:
        """Compact the given table folders into evenly sized files without changing their rows."""
        current_state = self.state(table)
        return Draft(
            table, current_state, self._files.rewritten(table, current_state, folders)
        )

    def with_fixed_rows(
        self, draft: Draft, rows: Sequence[Mapping[str, object]]
    ) -> Draft:
        """Add a few literal rows, such as a default row, to a draft without a Spark job."""
        return self._files.with_fixed_rows(draft, rows)

    def unchanged(self, table: Table) -> Draft:
        """Return a no-op draft of the table."""
        return Draft(table, self.state(table), self.state(table))

    def emptied(self, table: Table) -> Draft:
        """Return a draft that truncates the table."""
        return Draft(table, self.state(table), TableState())

    def commit(
        self,
        proc_name: str,
        drafts: Sequence[Draft],
        load_time: datetime,
        batch_id: int | None = None,
    ) -> LogEntry:
        """Commit drafts atomically. The log entry describes the first draft, the load's target.

        Streaming loads pass their ``batch_id``, which is recorded in the same commit.
        """
        target = drafts[0]
        counts = target.inserted, target.updated, target.after.rows
        entry = LogEntry(proc_name, target.table.name, *counts, SUCCESS, load_time)
        self.log.append(
            entry, drafts, {} if batch_id is None else {proc_name: batch_id}
        )
        return entry

    def commit_layer(self, proc_name: str, drafts: Sequence[Draft]) -> None:
        """Commit drafts atomically, under one log entry with no target table."""
        inserted_count = sum(draft.inserted for draft in drafts)
        entry = LogEntry(proc_name, None, inserted_count, 0, None, SUCCESS, utc_now())
        self.log.append(entry, drafts, {})

    def adopt(
        self, export: Export, tables: Iterable[Table], discard: bool = False
    ) -> Self:
        """Register unpartitioned tables in place. Their files must not change afterwards.

        Raises ``FileExistsError`` if a target table already has rows, unless ``discard`` is set.
        """
        tables_by_name = {table.name: table for table in tables}
        snapshot = self.snapshot()
        non_empty = [
            name for name, table in tables_by_name.items() if snapshot.state(table).rows
        ]
        if non_empty and not discard:
            raise FileExistsError(
                f"Adopting would discard the rows of {', '.join(non_empty)}."
            )
        ids = union_all(
            export[table].selectExpr(
                f"'{name}' AS name", f"bigint({table.id_column or 0}) AS id"
            )
            for name, table in tables_by_name.items()
        )
        stats = ids.groupBy("name").agg(expr("count(*)"), expr("greatest(max(id), 0)"))
        stats_by_name = {
            name: (row_count, max_id) for name, row_count, max_id in stats.collect()
        }
        drafts = []
        for name, table in tables_by_name.items():
            path = Folder(self.spark, export.path(table)).location
            state = TableState([], path, *stats_by_name.get(name, (0, 0)))
            drafts.append(Draft(table, snapshot.state(table), state))
        self.commit_layer("adopt_tables", drafts)
        return self

    def paths(self, state: TableState) -> list[str]:
        """Return a table's Parquet data paths, so that other tools can read its columns."""
        return self._files.paths(state)

    def _log_rows(self) -> DataFrame:
        reader = self.spark.read.schema(LOAD_LOG.schema).option(
            "pathGlobFilter", "[0-9]*.json"
        )
        latest = Warehouse(self.spark, self.root.location)
        file_entries = file_log(latest).withColumn("id", -col("id")).drop("outcome")
        return union_all([reader.json(self.root.path(LOAD_LOG.name)), file_entries])

    def _read(self, table: Table, state: TableState) -> DataFrame:
        """Return a scan, reusing it until the table state changes to avoid relisting files."""
        cached_state, df = self._listed.get(table, (None, None))
        if cached_state != state:
            df = self._files.scan(table, state)
            self._listed[table] = state, df
        return df


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder for reading, whether it is a warehouse root or an export."""
    is_warehouse = Folder(spark, folder).exists(LOAD_LOG.name)
    return Warehouse(spark, folder) if is_warehouse else Export(spark, folder)
