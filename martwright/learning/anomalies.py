"""Flag staged values that parse correctly but are outliers for their product or customer.

Baselines are computed from the staged rows themselves, as the median and spread of each product's
or customer's values within a feed. Both are derived from quartiles, so they are robust to
outliers. A group with too few rows falls back to the feed-level baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martwright.functions.reading import parse_field
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

MIN_ROWS = 8
THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class Scale:
    """SQL templates for the transform applied to a value before scoring, and for its inverse."""

    to_level: str
    to_value: str


LINEAR_SCALE = Scale("{0}", "{0}")
SIGNED_LOG_SCALE = Scale(
    "signum({0}) * log1p(abs({0}))", "signum({0}) * expm1(abs({0}))"
)
ABS_LOG_SCALE = Scale("log1p(abs({0}))", "expm1({0})")


@dataclass(frozen=True)
class AnomalyRule:
    """Anomaly detection settings for a staged field.

    Attributes:
        field: The field to score.
        members: The columns to group by, each of which provides a separate baseline.
        scale: The transform applied to values before scoring.
        min_spread: Lower bound on the spread, so that low-variance groups tolerate small changes.
    """

    field: str
    members: tuple[str, ...]
    scale: Scale
    min_spread: float


# Returns have negative quantities and are scored by absolute value.
ANOMALY_RULES = (
    AnomalyRule("price_each", ("productcode",), SIGNED_LOG_SCALE, 0.2),
    AnomalyRule("cogs_each", ("productcode",), SIGNED_LOG_SCALE, 0.2),
    AnomalyRule("quantityordered", ("productcode", "customercode"), ABS_LOG_SCALE, 0.6),
    AnomalyRule("discount_rate", ("productcode", "customercode"), LINEAR_SCALE, 10.0),
)


def detect_anomalies(
    staged_df: DataFrame,
    rules: Sequence[AnomalyRule] = ANOMALY_RULES,
    threshold: float = THRESHOLD,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Return a row for each staged value whose absolute robust z-score exceeds ``threshold``.

    Each row contains the order, the field and its ``value``, the median as ``usual_value``, the
    signed ``score``, and the baseline it was ``compared_with``: a grouping column, or 'feed'.
    Duplicate staged rows are reported once.
    """
    group_cols = list(
        dict.fromkeys(group_col for rule in rules for group_col in rule.members)
    )
    order_cols = ["feed", "ordernumber", "refresh_dt", *group_cols]
    parsed_df = staged_df.select(
        *order_cols,
        *(parse_field(r.field).cast("double").alias(r.field) for r in rules),
    )
    scaled_df = materialize(
        parsed_df.withColumns(
            {r.field: expr(r.scale.to_level.format(r.field)) for r in rules}
        )
    )
    # One row per feed, so this is small enough to broadcast.
    feed_baselines_df = broadcast(
        materialize(_compute_baselines(scaled_df, ["feed"], rules, min_rows, "feed"))
    )

    def find_group_outliers(group_col: str) -> DataFrame:
        key_cols = ["feed", group_col]
        group_rules = [rule for rule in rules if group_col in rule.members]
        group_baselines_df = _compute_baselines(
            scaled_df, key_cols, group_rules, min_rows, "own"
        )
        structs_sql = ", ".join(
            _anomaly_struct_sql(rule, group_col) for rule in group_rules
        )
        return (
            lookup(scaled_df, group_baselines_df, key_cols)
            .join(feed_baselines_df, "feed")
            .filter(
                " OR ".join(
                    f"abs({_robust_z_score_sql(rule)}) > {threshold}D"
                    for rule in group_rules
                )
            )
            .selectExpr(*order_cols, f"inline(array({structs_sql}))")
            .filter(f"abs(score) > {threshold}D")
        )

    return union_all(map(find_group_outliers, group_cols)).distinct()


def _compute_baselines(
    scaled_df: DataFrame,
    key_cols: list[str],
    rules: Sequence[AnomalyRule],
    min_rows: int,
    prefix: str,
) -> DataFrame:
    """Compute each field's median and spread per key; null below ``min_rows`` non-null values."""
    agg_exprs = {}
    for rule in rules:
        quartiles = f"percentile_approx({rule.field}, array(0.25, 0.5, 0.75), 200)"
        spread = f"({quartiles}[2] - {quartiles}[0]) / {_IQR_PER_STDDEV}D"
        stats = {
            "median": f"{quartiles}[1]",
            "spread": f"greatest({spread}, {rule.min_spread}D)",
        }
        agg_exprs |= {
            f"{prefix}_{name}_{rule.field}": f"if(count({rule.field}) < {min_rows}, NULL, {sql})"
            for name, sql in stats.items()
        }
    baselines_df = scaled_df.groupBy(*key_cols).agg(
        *(expr(f"{sql} AS {alias}") for alias, sql in agg_exprs.items())
    )
    return baselines_df.dropna(how="all", subset=list(agg_exprs))


def _baseline_sql(statistic: str, rule: AnomalyRule) -> str:
    return f"coalesce(own_{statistic}_{rule.field}, feed_{statistic}_{rule.field})"


def _robust_z_score_sql(rule: AnomalyRule) -> str:
    return f"({rule.field} - {_baseline_sql('median', rule)}) / {_baseline_sql('spread', rule)}"


def _anomaly_struct_sql(rule: AnomalyRule, group_col: str) -> str:
    return f"""struct(
        '{rule.field}' AS column_name,
        round({rule.scale.to_value.format(rule.field)}, 2) AS value,
        round({rule.scale.to_value.format(_baseline_sql('median', rule))}, 2) AS usual_value,
        {_robust_z_score_sql(rule)} AS score,
        if(own_median_{rule.field} IS NULL, 'feed', '{group_col}') AS compared_with)"""
