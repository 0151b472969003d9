"""Lookup, semi and anti joins that avoid row fan-out and tolerate skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

BROADCAST_KEY_BYTES = 64 * 2**20


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with order volume is not broadcast.

    Spark estimates a projection's size from its share of the table's compressed files. Millions
    of keys can therefore look small enough to collect on the driver, although their hash table
    is a hundred times larger.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members``, filling nulls from ``defaults``.

    ``members`` must be unique on ``keys``. Spark broadcasts it if it is small enough. Otherwise
    both sides are shuffled, and adaptive query execution splits the skewed partitions of
    ``rows``. This only applies to a join that shares no shuffle with an aggregation before or
    after it, so the join key is ``greatest(k, k)``: equal to ``k``, but distinct to the planner.
    """
    key_aliases = {key: f"_member_{key}" for key in keys}
    join_condition = " AND ".join(
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_aliases.items()
    )
    joined_df = rows.join(
        members.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    joined_df = joined_df.drop(*key_aliases.values())
    if not defaults:
        return joined_df
    return joined_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def present_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``other`` (semi join). Keys may repeat on both sides."""
    return lookup(rows, other.select(*keys).distinct(), keys, "inner")


def filter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi join like ``present_in``, but first run an extra job to estimate the size of the keys.

    If they fit in ``BROADCAST_KEY_BYTES``, they are broadcast to avoid shuffling ``rows``.
    """
    keys_df = filter_df.select(key)
    estimated_bytes = keys_df.selectExpr(
        f"coalesce(sum(32 + octet_length(string({key}))), 0)"
    ).first()[0]
    if estimated_bytes > BROADCAST_KEY_BYTES:
        return present_in(rows, keys_df, [key])
    return rows.join(broadcast(keys_df), key, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that have no match in ``other`` on ``keys`` and ``values``.

    Null keys never match; ``values`` use null-safe equality. ``rows`` should have few rows per
    key. This uses an outer join because Catalyst would push an anti join below the upstream
    deduplication of ``rows``, where the keys are still skewed.
    """
    existing_df = other.selectExpr(
        *(f"{name} AS _known_{name}" for name in [*keys, *values])
    )
    join_conditions = [f"{name} = _known_{name}" for name in keys]
    join_conditions += [f"{name} <=> _known_{name}" for name in values]
    joined_df = rows.join(
        existing_df.distinct(), expr(" AND ".join(join_conditions)), "left"
    )
    return joined_df.filter(f"_known_{keys[0]} IS NULL").drop(*existing_df.columns)
