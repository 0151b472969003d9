"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(column, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Catalyst does not eliminate common subexpressions across a lambda and may inline a projected
    column into one, which would recompute a whole array for each of its elements.
    """
    return transform(array(value), lambda x: body(x))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_passthrough_columns(
    df: DataFrame, columns: Iterable[str] | None = None
) -> Column:
    """Pack ``columns`` (all by default) into the ``carried`` struct to avoid name collisions."""
    return struct(*map(named, df.columns if columns is None else columns)).alias(
        "carried"
    )


def unpack_passthrough_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the ``carried`` fields, then ``result_cols``, which replace same-named fields."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in names), *result_cols
    )
