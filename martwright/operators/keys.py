"""Generate surrogate keys without a central counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.ordering import number_rows

_NUM_HASH_BUCKETS = 2**16


def assign_surrogate_keys(
    df: DataFrame, id_column: str, natural_key: Sequence[str], after: int
) -> DataFrame:
    """Assign each row a unique key greater than ``after``, in one shuffle and with few gaps.

    Rows are hashed into buckets by their natural key, which must be unique. Each bucket is
    numbered independently, and the sequences are interleaved. The keys depend only on the set of
    natural keys, so they are deterministic across task retries.
    """
    key_sql = ", ".join(natural_key)
    row_index_sql = (
        f"bigint(row_number() OVER (PARTITION BY _lane ORDER BY {key_sql})) - 1"
    )
    return (
        df.withColumn("_lane", expr(f"pmod(xxhash64({key_sql}), {_NUM_HASH_BUCKETS})"))
        .withColumn(
            id_column,
            expr(f"({row_index_sql}) * {_NUM_HASH_BUCKETS} + _lane + {after + 1}"),
        )
        .drop("_lane")
    )


def assign_consecutive_keys(
    df: DataFrame, id_column: str, natural_key: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``, in natural key order.

    This requires a sort and a second pass; prefer ``assign_surrogate_keys`` if gaps are acceptable.
    """
    return number_rows(df, natural_key, id_column, start=after + 1)
