"""Data quality checks on staged rows before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.reading import parse_field
from martwright.functions.text import row_digest
from martwright.model.feeds import ALL_FIELDS, FEEDS
from martwright.operators.frames import union_all
from martwright.sources.tables import Tables

# Maps each business key to the attribute that the loads assume it uniquely determines.
FUNCTIONAL_DEPENDENCIES = {
    "city": "country",
    "postalcode": "city",
    "product_group": "product_group_code",
    "productcode": "product_group",
    "customercode": "postalcode",
}


def find_duplicate_order_numbers(staged_df: DataFrame) -> DataFrame:
    """Return duplicate order numbers, classified as 'copy', 'conflict' or 'cross_feed'.

    ``variants`` is the number of distinct rows, comparing the feed and all fields.
    """
    duplicate_kind_sql = """CASE WHEN min(feed_rank) != max(feed_rank) THEN 'cross_feed'
        WHEN count(*) > 1 THEN 'conflict' ELSE 'copy' END AS kind"""
    return (
        staged_df.filter("ordernumber IS NOT NULL")
        .groupBy("ordernumber", "feed_rank", row_digest(ALL_FIELDS).alias("digest"))
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(refresh_dt) AS first_dt"),
            F.expr("max(refresh_dt) AS last_dt"),
        )
        .groupBy("ordernumber")
        .agg(
            *(
                F.expr(f"sum(if(feed_rank = {f.rank}, copies, 0)) AS {f.name}_rows")
                for f in FEEDS
            ),
            F.expr("count(*) AS variants"),
            F.expr(duplicate_kind_sql),
            F.expr("min(first_dt) AS first_refresh_dt"),
            F.expr("max(last_dt) AS last_refresh_dt"),
        )
        .filter(" + ".join(f"{feed.name}_rows" for feed in FEEDS) + " > 1")
    )


def count_derived_field_errors(tables: Tables) -> DataFrame:
    """Count mismatches between derived fields and their source columns, per feed.

    Checks ``total_sales``, ``qtr``, ``month`` and ``year``. A row is skipped for a field if that
    field or any of its source columns is null or unparseable. ``total_gap`` is the sum of
    ``total_sales`` minus price times quantity.
    """
    diff_exprs = {
        "total_sales": "total_sales - price_each * quantityordered",
        "qtr": "bigint(qtr) - quarter(orderdate)",
        "month": "bigint(month) - month(orderdate)",
        "year": "bigint(year) - year(orderdate)",
    }
    fields = [*diff_exprs, "price_each", "quantityordered", "orderdate"]

    def build_summary_sql(name: str) -> str:
        total_gap = f"coalesce(sum({name}), 0)" if name == "total_sales" else "NULL"
        return f"""struct('{name}' AS column_name, count({name}) AS checked_rows,
            count_if({name} IS NULL) AS skipped_rows, count_if({name} != 0) AS wrong_rows,
            CAST({total_gap} AS decimal(38,2)) AS total_gap)"""

    return union_all(
        tables[feed.table]
        .select(*(parse_field(name).alias(name) for name in fields))
        .selectExpr(*(f"{expr} AS {name}" for name, expr in diff_exprs.items()))
        .selectExpr(
            f"array({', '.join(map(build_summary_sql, diff_exprs))}) AS summaries"
        )
        .selectExpr(f"'{feed.name}' AS feed", "inline(summaries)")
        for feed in FEEDS
    )


def find_attribute_conflicts(
    staged_df: DataFrame, dependencies: Mapping[str, str] = FUNCTIONAL_DEPENDENCIES
) -> DataFrame:
    """Return the keys with conflicting attribute values, and the most frequent value for each.

    The loads deduplicate by key, which would hide these conflicts.
    """
    stack_args = ", ".join(
        f"'{key}', {key}, {attribute}" for key, attribute in dependencies.items()
    )
    return (
        staged_df.selectExpr(
            f"stack({len(dependencies)}, {stack_args}) AS (key_column, key_value, value)"
        )
        .dropna()
        .groupBy("key_column", "key_value", "value")
        .count()
        .groupBy("key_column", "key_value")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(count) AS staged_rows"),
            F.expr("min_by(value, struct(-count, value)) AS top_value"),
            F.expr("max(count) AS top_rows"),
        )
        .filter("variants > 1")
    )
