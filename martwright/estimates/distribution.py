"""Approximate quantiles and frequent items."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from martwright.entities.members import with_category_name
from martwright.entities.sales import get_orders_in_period, with_product
from martwright.estimates.merging import group_for_partial_merge
from martwright.functions.dates import CALENDAR, Calendar
from martwright.sources.tables import Tables

MEMBER_FIELDS = ("productcode", "customercode", "postalcode", "city", "discount_code")

# At this size, the rank error is within 0.1% of the group's row count with high probability.
_KLL_SIZE = 4096
_BAND_CENTS = 2**63 - 1
_RANK_STEPS = 1000


def estimate_order_value_quantiles(
    tables: Tables,
    percentiles: Sequence[int] = (50, 90, 99),
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Estimate gross order amount quantiles per feed and category, as ``p<percentile>`` columns.

    The KLL sketches store integer cents, so each quantile is the exact amount of an actual order.
    Amounts can overflow 64 bits, so each group is bucketed into 64-bit bands, with one sketch per
    non-empty band. Exact band counts determine which band contains a quantile, and at what rank.
    """
    group_columns = ["source_system", "prod_category"]
    orders_df = with_category_name(
        with_product(get_orders_in_period(tables, calendar), tables), tables
    )
    cents_sql = "CAST(gross_amount * 100 AS decimal(30,0))"
    ranks_sql = ", ".join(f"{step / _RANK_STEPS}D" for step in range(_RANK_STEPS + 1))
    partition_sql = f"PARTITION BY {', '.join(group_columns)}"
    bands_df = (
        group_for_partial_merge(
            orders_df, *group_columns, expr(f"{cents_sql} div {_BAND_CENTS} AS band")
        )
        .agg(
            expr(
                f"kll_sketch_agg_bigint(bigint({cents_sql} % {_BAND_CENTS}), {_KLL_SIZE}) AS kll"
            )
        )
        .groupBy(*group_columns, "band")
        .agg(expr(f"kll_merge_agg_bigint(kll, {_KLL_SIZE}) AS kll"))
        .selectExpr(
            *group_columns,
            "band",
            "kll_sketch_get_n_bigint(kll) AS orders",
            f"kll_sketch_get_quantile_bigint(kll, array({ranks_sql})) AS ladder",
        )
        .selectExpr(
            "*",
            f"sum(orders) OVER ({partition_sql} ORDER BY band) - orders AS below",
            f"sum(orders) OVER ({partition_sql}) AS total",
        )
    )

    def build_quantile_agg(percentile: int) -> Column:
        rank_sql = f"(total * {percentile} / 100 - below) / orders"
        band_offset_sql = (
            f"get(ladder, int(round(greatest({rank_sql}, 0) * {_RANK_STEPS})))"
        )
        amount_sql = f"CAST((int(band) * {_BAND_CENTS}BD + {band_offset_sql}) * 0.01BD AS decimal(28,2))"
        return expr(
            f"min({amount_sql}) FILTER (WHERE {rank_sql} <= 1) AS p{percentile}"
        )

    return bands_df.groupBy(*group_columns).agg(
        expr("sum(orders) AS order_count"), *map(build_quantile_agg, percentiles)
    )


def find_hot_keys(
    staged_df: DataFrame, fields: Sequence[str] = MEMBER_FIELDS, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: values that account for about ``min_share`` or more of a feed's rows.

    A frequent-items sketch has an error of at most 3.5 / size of the row count, here under a
    tenth of ``min_share``. A threshold of 75% of ``min_share`` therefore includes every value
    that reaches ``min_share``, and none below half of it.
    """
    threshold = 0.75 * min_share
    sketch_size = ceil(40 / min_share)
    partial_aggs = [
        expr(f"approx_top_k_accumulate({name}, {sketch_size}) AS {name}")
        for name in fields
    ]
    top_k_sql = ", ".join(
        f"""struct('{name}' AS column_name,
        approx_top_k_estimate(approx_top_k_combine({name}, {sketch_size}), {ceil(2 / min_share)}) AS top)"""
        for name in fields
    )
    return (
        group_for_partial_merge(staged_df, "feed")
        .agg(expr("count(*) AS feed_rows"), *partial_aggs)
        .groupBy("feed")
        .agg(
            expr("sum(feed_rows) AS feed_rows"), expr(f"array({top_k_sql}) AS leaders")
        )
        .selectExpr("feed", "feed_rows", "inline(leaders)")
        .selectExpr("*", "inline(top) AS (value, estimated_rows)")
        .filter(f"value IS NOT NULL AND estimated_rows >= feed_rows * {threshold}")
        .select("feed", "column_name", "value", "feed_rows", "estimated_rows")
    )
