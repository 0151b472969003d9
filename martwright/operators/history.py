"""Build SCD Type 2 history from observations and run point-in-time joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lead

from martwright.functions.dates import time_literal
from martwright.model.table import OPEN_END_TIMESTAMP
from martwright.operators.ordering import (
    PARTITION_ID_COLUMN,
    range_partition_groups,
    with_next,
    with_previous,
)
from martwright.sources.scratch import ScratchDirectory

_BUCKET_DAYS = 128


def build_scd2_history(
    observations_df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Build a full SCD Type 2 history from one observation per key and ``insert_dt``.

    An observation starts a version if it is the first for its key or a tracked column differs
    from the previous one. Each version ends when the next begins, and the latest is active.
    """
    order_by = ["insert_dt"]
    partitioned_df = range_partition_groups(observations_df, keys, order_by, scratch)
    changed_sql = " OR ".join(
        f"{name} IS DISTINCT FROM previous.{name}" for name in tracked_columns
    )
    version_starts_df = with_previous(
        partitioned_df, keys, order_by, tracked_columns
    ).filter(f"previous IS NULL OR {changed_sql}")
    validity_columns = {
        "is_active": expr("if(next IS NULL, 'Y', 'N')"),
        "end_dt": coalesce("next.insert_dt", time_literal(OPEN_END_TIMESTAMP)),
    }
    versions_df = with_next(
        version_starts_df, keys, order_by, ["insert_dt"]
    ).withColumns(validity_columns)
    return versions_df.drop("previous", "next", PARTITION_ID_COLUMN)


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    last_day: date,
) -> DataFrame:
    """Left join each row to the latest version of its key on or before the row's date.

    Both sides must have ``date_column``, with no dates after ``last_day``, and ``versions_df``
    must have one row per key and date. Each version is exploded into the date buckets that its
    validity interval overlaps. This gives an equi-join that compares each row with few versions,
    however many its key has.
    """
    next_start = lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    buckets_sql = (
        f"explode(sequence({_date_bucket_sql('_from')}, {_date_bucket_sql('_until')}))"
    )
    intervals_df = (
        versions_df.withColumn(
            "_until", coalesce(next_start - 1, expr(f"DATE '{last_day}'"))
        )
        .withColumnsRenamed({date_column: "_from", **{key: f"_{key}" for key in keys}})
        .withColumn("_stretch", expr(buckets_sql))
    )
    join_conditions = [f"{key} = _{key}" for key in keys]
    join_conditions += [
        f"{_date_bucket_sql(date_column)} = _stretch",
        f"_from <= {date_column}",
        f"{date_column} <= _until",
    ]
    joined_df = df.join(intervals_df, expr(" AND ".join(join_conditions)), "left")
    return joined_df.drop("_from", "_until", "_stretch", *(f"_{key}" for key in keys))


def _date_bucket_sql(date_column: str) -> str:
    return f"unix_date({date_column}) div {_BUCKET_DAYS}"
