"""Approximate distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc
from pyspark.sql.types import BinaryType

from martwright.estimates.merging import group_for_partial_merge
from martwright.functions.reading import parse_field
from martwright.model.feeds import COMPANY, INDIVIDUAL
from martwright.model.table import BIGINT, DATE, TEXT, UNKNOWN, Table

# Sketches of 2**14 slots have a standard error of about 0.8%, and count small sets exactly.
_LOG2_SKETCH_SIZE = 14

BUSINESS_KEYS = (
    "ordernumber",
    "payment_code",
    "customercode",
    "productcode",
    "postalcode",
    "city",
    "country",
    "discount_code",
)

MONTHLY_BUYERS = Table(
    "monthly_buyer_sketches",
    {
        "country": TEXT,
        "order_month": DATE,
        "staged_rows": BIGINT,
        "buyers": BinaryType(),
    },
)


def build_monthly_buyer_sketches(staged_df: DataFrame) -> DataFrame:
    """Build ``MONTHLY_BUYERS`` rows: one HyperLogLog sketch of buyers per country and month."""
    purchases_df = (
        staged_df.withColumn("order_month", trunc(parse_field("orderdate"), "month"))
        .dropna(subset=["customercode", "order_month"])
        .fillna({"country": UNKNOWN})
    )
    return (
        group_for_partial_merge(purchases_df, "country", "order_month")
        .agg(
            expr("count(*) AS staged_rows"),
            expr(
                f"hll_sketch_agg({_hash_sql('customercode')}, {_LOG2_SKETCH_SIZE}) AS buyers"
            ),
        )
        .groupBy("country", "order_month")
        .agg(
            expr("sum(staged_rows) AS staged_rows"),
            expr("hll_union_agg(buyers) AS buyers"),
        )
    )


def estimate_buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per country by month, year and 'ALL'."""
    periods_sql = (
        "array(left(string(order_month), 7), string(year(order_month)), 'ALL')"
    )
    return (
        sketches_df.withColumn("period", expr(f"explode({periods_sql})"))
        .groupBy("country", "period")
        .agg(
            expr("sum(staged_rows) AS staged_rows"),
            expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customers"),
        )
    )


def estimate_feed_overlap(
    staged_df: DataFrame, fields: Sequence[str] = BUSINESS_KEYS
) -> DataFrame:
    """Estimate each field's distinct count per feed, union and intersection with Theta sketches."""
    feeds = (COMPANY, INDIVIDUAL)
    partial_aggs = [
        expr(f"""theta_sketch_agg({_hash_sql(field)}, {_LOG2_SKETCH_SIZE})
            FILTER (WHERE feed_rank = {feed.rank}) AS {feed.name}_{field}""")
        for field in fields
        for feed in feeds
    ]

    def build_merge_sql(field: str) -> str:
        unions = (
            f"theta_union_agg({f.name}_{field}, {_LOG2_SKETCH_SIZE}) AS {f.name}"
            for f in feeds
        )
        return f"struct('{field}' AS column_name, {', '.join(unions)})"

    return (
        group_for_partial_merge(staged_df)
        .agg(*partial_aggs)
        .selectExpr(f"array({', '.join(map(build_merge_sql, fields))}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "column_name",
            "theta_sketch_estimate(company) AS company_keys",
            "theta_sketch_estimate(individual) AS individual_keys",
            f"theta_sketch_estimate(theta_union(company, individual, {_LOG2_SKETCH_SIZE})) AS all_keys",
            "theta_sketch_estimate(theta_intersection(company, individual)) AS shared_keys",
        )
    )


def _hash_sql(field: str) -> str:
    """Return SQL to hash non-null values, as sketches skip empty strings, which are valid keys."""
    return f"if({field} IS NULL, NULL, xxhash64({field}))"
