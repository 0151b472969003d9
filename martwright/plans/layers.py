"""Create and initialise the tables of a warehouse layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from martwright.model.table import TEXT, Table
from martwright.operators.frames import create_literal_df, union_all
from martwright.sources.load_log import Draft
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse


def create_missing_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Create the tables that do not exist yet, each containing only its default row."""
    missing_tables = [table for table in tables if table not in warehouse]
    if missing_tables:
        set_up_tables(warehouse, missing_tables)


def set_up_tables(
    warehouse: Warehouse, tables: Sequence[Table], with_drop: bool = False
) -> None:
    """Ensure that each table exists and contains its default row exactly once.

    With ``with_drop``, every table is truncated and its surrogate keys restart at 1; its old
    files are no longer referenced but are not deleted. Otherwise existing rows are preserved,
    including any existing default row.
    """
    preserved_tables = (
        [] if with_drop else [table for table in tables if table in warehouse]
    )
    drafts = [
        warehouse.emptied(table) for table in tables if table not in preserved_tables
    ]
    drafts += [
        warehouse.unchanged(table)
        for table in _find_tables_missing_default_row(warehouse, preserved_tables)
    ]
    if drafts:
        warehouse.commit_layer(
            "set_up_tables", [with_default_row(warehouse, d) for d in drafts]
        )


def with_default_row(warehouse: Warehouse, draft: Draft) -> Draft:
    """Add the table's default row to a draft, if the table defines one."""
    default_row = draft.table.default_row
    return warehouse.with_fixed_rows(draft, [default_row]) if default_row else draft


def describe_tables(tables: Tables, table_definitions: Sequence[Table]) -> DataFrame:
    """Return each table's row count, default row count and next available surrogate key."""
    combined_df = union_all(
        tables[table].select(
            expr(f"'{table.name}' AS table_name"),
            expr(f"bigint({table.id_column or 0}) AS id"),
            _is_default_row(table).alias("is_default"),
        )
        for table in table_definitions
    )
    names_df = create_literal_df(
        combined_df.sparkSession,
        {"table_name": TEXT},
        [[t.name] for t in table_definitions],
    )
    return (
        union_all([combined_df, names_df])
        .groupBy("table_name")
        .agg(
            expr("count(id) AS row_count"),
            expr("count_if(is_default) AS default_rows"),
            expr("greatest(max(id) + 1, 1) AS next_id"),
        )
    )


def get_non_default_rows(tables: Tables, table: Table) -> DataFrame:
    """Return a table's rows, excluding its default row."""
    return tables[table].filter(~_is_default_row(table))


def _is_default_row(table: Table) -> Column:
    key = table.key_column
    if table.default_row is None:
        return lit(False)
    return expr(
        f"{key} = {table.columns[key].simpleString()}('{table.default_row[key]}')"
    )


def _find_tables_missing_default_row(
    warehouse: Warehouse, tables: Sequence[Table]
) -> list[Table]:
    tables_to_check = [table for table in tables if table.default_row]
    if not tables_to_check:
        return []
    default_rows_df = union_all(
        warehouse[table]
        .filter(_is_default_row(table))
        .selectExpr(f"'{table.name}' AS name")
        for table in tables_to_check
    )
    seeded_table_names = {row.name for row in default_rows_df.distinct().collect()}
    return [table for table in tables_to_check if table.name not in seeded_table_names]
