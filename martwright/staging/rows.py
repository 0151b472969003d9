"""Transformations of staged rows: source lineage, type casting, validation and deduplication."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    greatest,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from martwright.functions.reading import (
    LOADED_TYPED_FIELDS,
    parse_field,
    has_parse_error,
)
from martwright.model.feeds import FEEDS, STAGED_ROWS, Feed
from martwright.model.table import MISSING, TEXT, Table, build_schema
from martwright.operators.frames import filter_sparse_rows

_REQUIRED_FIELDS = ("ordernumber", "productcode")
_ROW_ERROR_SCHEMA = build_schema(
    {"column_name": TEXT, "problem": TEXT, "raw_value": TEXT}
)

ACCEPTED_ROWS = Table("staged_rows_accepted", STAGED_ROWS.columns)
QUARANTINED_ROWS = Table(
    "staged_rows_quarantined",
    {**STAGED_ROWS.columns, "faults": ArrayType(_ROW_ERROR_SCHEMA)},
)


def feed_label_column(get_label: Callable[[Feed], str]) -> Column:
    """Return a column that maps each row's ``feed_rank`` to its feed's label."""
    labels = ", ".join(f"'{get_label(feed)}'" for feed in FEEDS)
    return F.expr(f"elt(feed_rank + 1, {labels})")


def with_source_columns(df: DataFrame) -> DataFrame:
    """Add source lineage columns. Loads add them last, so shuffles carry only ``feed_rank``."""
    return df.withColumns(
        {
            "source_system": feed_label_column(lambda feed: feed.source_system),
            "source_entity": feed_label_column(lambda feed: feed.source_entity),
        }
    )


def conform_staged_rows(staged: DataFrame) -> DataFrame:
    """Conform both feeds to one schema with source lineage, typed values and shared name columns."""
    return with_source_columns(staged).select(
        "source_system",
        "source_entity",
        "ordernumber",
        "productcode",
        "customercode",
        F.expr(f"coalesce(customer_name, '{MISSING}') AS cust_first_name"),
        F.expr(f"coalesce(customer_surname, '{MISSING}') AS cust_last_name"),
        F.expr(f"coalesce(customername, '{MISSING}') AS cust_company_name"),
        parse_field("quantityordered").alias("quantity"),
        parse_field("price_each").alias("price_each"),
        parse_field("cogs_each").alias("cost_each"),
        parse_field("orderdate").alias("order_dt"),
        "discount_code",
        parse_field("discount_rate").alias("discount_rate"),
        "refresh_dt",
    )


def split_valid_invalid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with their errors in a ``faults`` array.

    A row is invalid if its order number or product code is null, or a loaded field fails to parse.
    """
    checks = [(name, "missing", isnull(name)) for name in _REQUIRED_FIELDS]
    checks += [
        (name, "unreadable", has_parse_error(name)) for name in LOADED_TYPED_FIELDS
    ]
    is_invalid = greatest(*(failed for _, _, failed in checks))
    errors = [
        when(failed, struct(lit(name), lit(error_type), name).cast(_ROW_ERROR_SCHEMA))
        for name, error_type, failed in checks
    ]
    rejected = filter_sparse_rows(staged, is_invalid).withColumn(
        "faults", array_compact(array(*errors))
    )
    return staged.filter(~is_invalid), rejected


def deduplicate_orders(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest staged row per order number, with a duplicate count in ``removed_rows``.

    Ties go to the row whose fields sort first, so the result is deterministic. A single
    aggregation selects and counts, and partially aggregates hot keys before the shuffle.
    """
    age_sql = "timestampdiff(MICROSECOND, refresh_dt, TIMESTAMP_NTZ '1970-01-01')"
    non_key_fields = [name for name in feed.fields if name != "ordernumber"]
    nulls_last_sql = ", ".join(
        f"{expr} IS NULL, {expr}" for expr in (age_sql, *non_key_fields)
    )
    latest_columns = [f"kept.{name}" for name in (*non_key_fields, "refresh_dt")]
    return (
        df.filter("ordernumber IS NOT NULL")
        .groupBy("ordernumber")
        .agg(
            F.expr(f"min(struct({nulls_last_sql}, refresh_dt)) AS kept"),
            F.expr("count(*) AS n"),
        )
        .selectExpr("ordernumber", *latest_columns, "n - 1 AS removed_rows")
    )
