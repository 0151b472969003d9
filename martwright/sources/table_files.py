"""Copy-on-write Parquet storage for warehouse tables.

Plain Parquet has no MERGE, and overwriting a directory while reading it loses data, so every
change is written to a new directory. Inserts only append a directory. Updates are detected using
just the columns needed, and only files containing an updated row are read in full and rewritten.
A table's files contain only its declared columns. Nothing is overwritten or deleted.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from secrets import token_hex
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from martwright.model.table import TEXT, Table
from martwright.operators.changes import Changes
from martwright.operators.frames import create_arrow_table, create_literal_df
from martwright.sources.folders import Folder
from martwright.sources.load_log import ConcurrentLoadError, Draft, Patches, TableState
from martwright.sources.patching import (
    ROW_POSITION_COLUMNS,
    build_change_rows,
    apply_patches,
    with_row_positions,
)

# Directory holding the patches applied by loads, organized by table.
PATCHES_FOLDER = "_patches"


class TableFiles:
    """Reads the files of a table state and writes those of the next state, without committing."""

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self.root = root

    def paths(self, state: TableState) -> list[str]:
        """Return the Parquet directories and files that hold a table's rows."""
        return [path for part in state.parts for path in self._live_paths(state, part)]

    def scan(
        self, table: Table, state: TableState, with_place: bool = False
    ) -> DataFrame:
        """Read a table's rows, adding row position columns if ``with_place`` is set."""
        paths = self.paths(state)
        if not paths:
            position_columns = (
                {**ROW_POSITION_COLUMNS, "_path": TEXT} if with_place else {}
            )
            return create_literal_df(self.spark, {**table.columns, **position_columns})
        schema = table.schema
        for name, default in state.added_columns.items():
            schema[name].metadata["EXISTS_DEFAULT"] = default
        reader = self.spark.read.schema(schema)
        if table.partition_column:
            reader = reader.option("basePath", self.root.path(table.name))
        df = reader.parquet(*paths)
        if with_place:
            df = with_row_positions(df)
        return df.drop("batch") if table.partition_column else df

    def changed_rows(self, draft: Draft) -> DataFrame:
        """Return the rows that a draft inserts and updates, tagged by ``action``."""
        columns = draft.table.columns
        inserted_df = self.scan(draft.table, TableState(draft.inserted_folders))
        changes_df = inserted_df.selectExpr(*columns, "'insert' AS action")
        if draft.patches is None:
            return changes_df
        updated_df = self._patched(draft.table, draft.before, draft.patches).filter(
            "_is_patched"
        )
        return changes_df.unionByName(
            updated_df.selectExpr(*columns, "'update' AS action")
        )

    def with_changes(self, draft: Draft, changes: Changes) -> Draft:
        """Write inserts and updates to a draft that has no changes yet."""
        if changes.inserts is None and changes.updates is None:
            return draft
        table = draft.table
        state = draft.after
        folder = _new_batch_folder(draft.table)
        has_updates = changes.updates is not None
        output_folder = f"{PATCHES_FOLDER}/{folder}" if has_updates else folder
        changes_df = build_change_rows(table, changes, state.last_id)
        metrics = self._write(
            table,
            (
                changes_df
                if changes.balanced
                else _repartition_for_write(table, changes_df)
            ),
            output_folder,
            ["_action"] if has_updates else [],
            inserted="count_if(_action = 'insert')",
            updated="count_if(_action = 'update')",
            last_id=f"greatest(max({table.id_column or 0}), {state.last_id})",
            touched="collect_set(_file)",
        )
        patches, inserted_folders = None, []
        if metrics["updated"]:
            patches = Patches(
                f"{output_folder}/_action=update", changes.assigned, metrics["touched"]
            )
            state = self._with_patches(table, state, patches, metrics["updated"])
        if metrics["inserted"]:
            if has_updates and not self.root.publish(
                f"{output_folder}/_action=insert", folder
            ):
                raise OSError(f"Could not move new rows to {self.root.path(folder)}")
            inserted_folders = self._leaves(table, folder)
        new_state = replace(
            state.with_folders(inserted_folders, metrics["inserted"]),
            last_id=metrics["last_id"],
        )
        counts = metrics["inserted"], metrics["updated"]
        return Draft(table, draft.before, new_state, *counts, inserted_folders, patches)

    def with_fixed_rows(
        self, draft: Draft, rows: Sequence[Mapping[str, object]]
    ) -> Draft:
        """Append a few literal rows to a draft without running a Spark job."""
        columns = draft.table.columns
        buffer = pa.BufferOutputStream()
        pq.write_table(
            create_arrow_table(columns, ([row[c] for c in columns] for row in rows)),
            buffer,
        )
        folder = _new_batch_folder(draft.table)
        self.root.create(f"{folder}/part-0.parquet", buffer.getvalue().to_pybytes())
        new_state = draft.after.with_folders([folder], len(rows))
        return replace(draft, after=new_state, inserted=draft.inserted + len(rows))

    def with_filed_rows(
        self, draft: Draft, df: DataFrame, partition_column: str
    ) -> tuple[Draft, DataFrame]:
        """Append rows to a draft, partitioned by a column that is not in the table schema.

        Also returns the written rows, with ``partition_column`` read from the directory names.
        """
        folder = _new_batch_folder(draft.table)
        row_count = self._write(
            draft.table, df, folder, [partition_column], size="count(*)"
        )["size"]
        new_state = draft.after.with_folders(self.root.subfolders(folder), row_count)
        reader = self.spark.read.schema(
            draft.table.schema.add(df.schema[partition_column])
        )
        return replace(draft, after=new_state), reader.parquet(self.root.path(folder))

    def rewritten(
        self, table: Table, state: TableState, folders: set[str]
    ) -> TableState:
        """Compact the given directories into evenly sized files without changing their rows."""
        df = self.scan(table, state.without(set(state.parts) - folders))
        folder = _new_batch_folder(table)
        self._write(
            table,
            _repartition_for_write(table, df.hint("rebalance")),
            folder,
            size="count(*)",
        )
        return state.without(folders).with_folders(self._leaves(table, folder))

    def _location(self, state: TableState, part: str) -> str:
        return part if part == state.adopted else self.root.path(part)

    def _live_paths(self, state: TableState, part: str) -> list[str]:
        """Return the part's location, or its remaining files if updates have superseded any."""
        location = self._location(state, part)
        if part not in state.replaced:
            return [location]
        superseded = {location + file for file in state.replaced[part]}
        files = Folder(self.spark, location).files()
        return sorted(
            f.path for f in files if not f.is_hidden and f.path not in superseded
        )

    def _patched(self, table: Table, state: TableState, patches: Patches) -> DataFrame:
        """Return the affected files' rows with patches applied. Spark skips all other files."""
        file_filter = (
            f"_file IN ({', '.join(f'{file_hash}L' for file_hash in patches.files)})"
        )
        target_df = self.scan(table, state, with_place=True).filter(file_filter)
        patches_df = self.spark.read.schema(table.schema).parquet(
            self.root.path(patches.folder)
        )
        return apply_patches(table, target_df, patches_df, patches.assigned)

    def _with_patches(
        self, table: Table, state: TableState, patches: Patches, expected_updates: int
    ) -> TableState:
        """Rewrite the affected files and return a state that references their replacements."""
        folder = _new_batch_folder(table)
        metrics = self._write(
            table,
            self._patched(table, state, patches),
            folder,
            updated="count(_is_patched)",
            uris="collect_set(if(_is_patched, _path, NULL))",
        )
        if metrics["updated"] != expected_updates:
            raise ConcurrentLoadError(
                f"The updates do not stem from {table.name} as it is now"
            )
        return self._superseding(state, metrics["uris"]).with_folders(
            self._leaves(table, folder)
        )

    def _superseding(self, state: TableState, uris: Iterable[str]) -> TableState:
        """Return the state without the given files, dropping parts left with no live files."""
        parts_by_location = {self._location(state, part): part for part in state.parts}
        replaced = {}
        for uri in sorted(uris):
            location = path = Folder(self.spark, unquote(uri)).location
            while location not in parts_by_location:
                location = location[: location.rindex("/")]
            part = parts_by_location[location]
            replaced.setdefault(part, [*state.replaced.get(part, ())])
            replaced[part].append(path.removeprefix(location))
        state = replace(state, replaced=state.replaced | replaced)
        return state.without(
            {part for part in replaced if not self._live_paths(state, part)}
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        **metric_exprs: str,
    ) -> dict:
        """Write the table's columns to a new directory and return the observed metrics.

        Output is partitioned by ``partition_by``, then by any table partition or folder column.
        """
        if table.partition_column:
            partition_by = [*partition_by, table.partition_column]
        elif table.folder_column:
            df = df.withColumn("_kind", col(table.folder_column))
            partition_by = [*partition_by, "_kind"]
        observation = Observation()
        # Observe in the write stage, where Spark counts each task only once even if it is retried.
        df = df.observe(
            observation,
            *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        )
        output_df = df.selectExpr(*dict.fromkeys([*table.columns, *partition_by]))
        output_df.write.parquet(
            self.root.path(folder), partitionBy=partition_by or None
        )
        return observation.get

    def _leaves(self, table: Table, folder: str) -> list[str]:
        return self.root.subfolders(folder) if table.folder_column else [folder]


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the table's partition column, if any, to avoid writing many small files."""
    return (
        df.hint("rebalance", table.partition_column) if table.partition_column else df
    )


def _new_batch_folder(table: Table) -> str:
    return f"{table.name}/batch=b{token_hex(8)}"
