"""Integrity checks for SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.dates import time_sql
from martwright.model.table import OPEN_END_TIMESTAMP, SCD2_COLUMNS
from martwright.operators.ordering import range_partition_groups, with_previous


def find_scd2_violations(
    versions_df: DataFrame, key: str, id_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the keys with an invalid SCD2 history, with counts for each violation type.

    A valid history has exactly one active version, and only that version is open-ended. Each
    version starts exactly where the previous one ends and differs from it in a tracked column.
    """
    order_by = ["insert_dt", id_column]
    history_df = range_partition_groups(
        versions_df.select(key, *order_by, *SCD2_COLUMNS, *tracked_columns),
        [key],
        order_by,
    )
    is_unchanged = " AND ".join(f"{name} = previous.{name}" for name in tracked_columns)
    return (
        with_previous(history_df, [key], order_by, ["end_dt", *tracked_columns])
        .groupBy(key)
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_active = 'Y') AS active_versions"),
            expr("count_if(previous.end_dt < insert_dt) AS gap_pairs"),
            expr("count_if(previous.end_dt > insert_dt) AS overlap_pairs"),
            expr(f"count_if({is_unchanged}) AS idle_pairs"),
            expr(
                f"count_if((is_active = 'Y') != (end_dt = {time_sql(OPEN_END_TIMESTAMP)})) flag_errors"
            ),
        )
        .filter(
            "active_versions != 1 OR gap_pairs + overlap_pairs + idle_pairs + flag_errors > 0"
        )
    )
