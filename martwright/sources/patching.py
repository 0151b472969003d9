"""Copy-on-write Parquet updates: a join on few columns finds rows, a full-row join rewrites files.

A stored row is identified by its position: its file and its row index in that file. Positions
exist even in tables without a key, and they are unique, so the full-row join has no key skew.

A single Spark job writes a load's inserts and patches so that they share shuffles. The job has
one output schema, and inserts must match the table schema exactly. Each patch therefore encodes
its row position in a text column that it does not update.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, isnotnull, lead, when

from martwright.model.table import BIGINT, TEXT, Table
from martwright.operators.changes import Changes
from martwright.operators.frames import union_all
from martwright.operators.keys import assign_surrogate_keys

ROW_POSITION_COLUMNS = {"_row": BIGINT, "_file": BIGINT}

_STRETCH_ROWS = 2**18


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` and ``_path`` to a file scan. ``_file`` is the path's hash."""
    path_column = "_metadata.file_path"
    return scan_df.selectExpr(
        "*",
        "_metadata.row_index AS _row",
        f"xxhash64({path_column}) AS _file",
        f"{path_column} AS _path",
    )


def build_change_rows(table: Table, changes: Changes, last_id: int) -> DataFrame:
    """Union inserts (with new keys) and patches (with their ``_file``), tagged by ``_action``."""

    def conform_to_schema(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
        columns = {**table.columns, "_action": TEXT, "_file": BIGINT}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type.simpleString()}) AS {name}"
                for name, data_type in columns.items()
            )
        )

    change_dfs = []
    if (inserts := changes.inserts) is not None:
        if table.id_column:
            inserts = assign_surrogate_keys(
                inserts, table.id_column, table.natural_key, last_id
            )
        insert_exprs = {name: name for name in table.columns}
        change_dfs.append(
            conform_to_schema(inserts, insert_exprs | {"_action": "'insert'"})
        )
    if changes.updates is not None:
        patch_exprs = {name: name for name in (*changes.assigned, "_file")}
        patch_exprs[_choose_position_column(table, changes.assigned)] = (
            "concat_ws(':', _file, _row)"
        )
        change_dfs.append(
            conform_to_schema(changes.updates, patch_exprs | {"_action": "'update'"})
        )
    return union_all(change_dfs)


def apply_patches(
    table: Table,
    target_df: DataFrame,
    patches: DataFrame,
    update_columns: Sequence[str],
) -> DataFrame:
    """Apply written patches to target rows by position, flagging updates with ``_is_patched``."""
    position_column = _choose_position_column(table, update_columns)
    patches_by_position = patches.selectExpr(
        f"bigint(substring_index({position_column}, ':', 1)) AS _file",
        f"bigint(substring_index({position_column}, ':', -1)) AS _row",
        f"struct({', '.join(update_columns)}) AS _new",
        "true AS _is_patched",
    )
    update_exprs = {
        name: expr(f"if(_is_patched, _new.{name}, {name})") for name in update_columns
    }
    if table.partition_column:
        return _join_by_row_range(target_df, patches_by_position).withColumns(
            update_exprs
        )
    return target_df.join(
        patches_by_position, list(ROW_POSITION_COLUMNS), "left"
    ).withColumns(update_exprs)


def _join_by_row_range(
    target_df: DataFrame, patches_by_position: DataFrame
) -> DataFrame:
    """Left join on row position, keeping large row ranges of each file colocated and ordered.

    A regular join would scatter the rows, requiring a second shuffle to regroup each partition.
    """
    row_range = expr(f"_row div {_STRETCH_ROWS}")
    # Nulls sort first, so each patch immediately follows its target row.
    range_window = Window.partitionBy("_file", row_range).orderBy("_row", "_is_patched")
    combined_df = union_all([target_df, patches_by_position]).withColumn(
        "_new", lead("_new").over(range_window)
    )
    joined_df = combined_df.filter("_is_patched IS NULL")
    return joined_df.withColumn("_is_patched", when(isnotnull("_new"), True))


def _choose_position_column(table: Table, update_columns: Sequence[str]) -> str:
    for name, data_type in table.columns.items():
        if data_type == TEXT and name not in (*update_columns, table.folder_column):
            return name
    raise ValueError(
        f"An update must leave some text column of {table.name} unassigned."
    )
