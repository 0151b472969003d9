"""Distributed row numbers, running totals and lag/lead.

An unpartitioned window, or one over a hot key, sorts all its rows in a single task. These
operators range-partition the data instead. Each partition is processed independently, and one
summary row per partition propagates results across boundaries. The partitions are materialized
first, because Spark samples the range bounds and would pick different ones on recomputation.
"""

from collections.abc import Mapping, Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from martwright.operators.frames import create_literal_df
from martwright.operators.picking import SortOrder, sort_keys
from martwright.sources.scratch import ScratchDirectory, materialize

PARTITION_ID_COLUMN = "_slice"


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*sort_keys(order_by)).withColumn(
        PARTITION_ID_COLUMN, spark_partition_id()
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, sums: Mapping[str, Column]
) -> DataFrame:
    """For each sum, add ``_before_<name>`` over preceding partitions and ``total_<name>`` over all.

    Only one row per shuffle partition is collected and broadcast, regardless of data size.
    """
    subtotals_df = partitioned_df.groupBy(PARTITION_ID_COLUMN).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    summaries = sorted(subtotals_df.collect())
    columns = {PARTITION_ID_COLUMN: subtotals_df.schema[PARTITION_ID_COLUMN].dataType}
    values = [[summary[PARTITION_ID_COLUMN] for summary in summaries]]
    for name in sums:
        with localcontext(prec=MAX_PREC):
            *offsets, total = accumulate(
                (summary[name] for summary in summaries), initial=0
            )
        data_type = subtotals_df.schema[name].dataType
        columns |= {f"_before_{name}": data_type, f"total_{name}": data_type}
        values += [offsets, [total] * len(offsets)]
    offsets_df = create_literal_df(
        partitioned_df.sparkSession, columns, zip(*values, strict=True)
    )
    return partitioned_df.join(broadcast(offsets_df), PARTITION_ID_COLUMN)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order, with a single shuffle."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(
        *sort_keys(order_by)
    )
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    partitioned_df = materialize(sorted_df.withColumn("_index", row_index))
    with_offsets_df = _with_partition_offsets(partitioned_df, {"rows": count("*")})
    return with_offsets_df.selectExpr(
        *df.columns, f"_before_rows + _index + {start} AS {output_column}"
    )


def running_totals(
    df: DataFrame, order_by: SortOrder, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative sums of non-null measures. The sort order must have no ties.

    For each name in ``measures``, adds ``running_<name>``, the sum up to and including the row,
    and ``total_<name>``, the sum over all rows.
    """
    partitioned_df = materialize(_range_partition(df, order_by))
    cumulative_window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(*sort_keys(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_columns = [
        (col(f"_before_{name}") + F.sum(measure).over(cumulative_window)).alias(
            f"running_{name}"
        )
        for name, measure in measures.items()
    ]
    with_offsets_df = _with_partition_offsets(
        partitioned_df, {name: F.sum(measure) for name, measure in measures.items()}
    )
    return with_offsets_df.select(
        *df.columns, *running_columns, *(f"total_{name}" for name in measures)
    )


def range_partition_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Range-partition rows for ``with_previous`` and ``with_next``, splitting large groups.

    Adds ``PARTITION_ID_COLUMN``, which stays valid after filtering and must be dropped by the
    caller. The result is materialized in ``scratch`` if given, or else kept until the
    application ends.
    """
    return (scratch or ScratchDirectory(df.sparkSession)).keep(
        _range_partition(df, [*keys, *order_by])
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the preceding row's ``columns`` as the struct ``previous``; null on a key's first row."""
    return _with_neighbour(df, keys, order_by, columns, "previous", 1)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the following row's ``columns`` as the struct ``next``; null on a key's last row."""
    return _with_neighbour(df, keys, order_by, columns, "next", -1)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_column: str,
    lag_offset: int,
) -> DataFrame:
    value = struct(*columns)
    lagged_value = lag(value, lag_offset)
    boundary_agg = max_by if lag_offset > 0 else min_by
    boundaries_df = df.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        boundary_agg(value, struct(*order_by)).alias("_edge")
    )
    cross_partition_lag = lag("_edge", lag_offset).over(
        Window.partitionBy(*keys).orderBy(PARTITION_ID_COLUMN)
    )
    in_partition_lag = lagged_value.over(
        Window.partitionBy(*keys, PARTITION_ID_COLUMN).orderBy(*order_by)
    )
    joined_df = df.join(
        boundaries_df.withColumn("_edge", cross_partition_lag),
        [*keys, PARTITION_ID_COLUMN],
        "left",
    )
    return joined_df.withColumn(
        output_column, coalesce(in_partition_lag, "_edge")
    ).drop("_edge")
