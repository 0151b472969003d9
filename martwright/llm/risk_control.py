"""Select cutoffs with a statistical bound on the false rejection rate in every stratum.

Implements "Learn then Test" (Angelopoulos et al., 2021). Each rule has a grid of cutoffs from
lenient to strict, and a level applies all rules at the same grid index. For each stratum and
level, an exact binomial test checks the null hypothesis that the level rejects too many good
documents. Levels are tested in a fixed sequence up to the first failure, and a Bonferroni
correction splits the error probability across the strata.

More lenient cutoffs reject a subset of what the last certified level rejects. Each rule can
therefore use its own best level up to that one without weakening the guarantee.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_remove,
    col,
    collect_list,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.llm.expressions import let
from martwright.sources.scratch import materialize

CutoffGrids = Sequence[Sequence[float]]


@dataclass(frozen=True)
class RiskLimit:
    """Caps each stratum's false rejection rate at ``false_rejection``, with the given ``confidence``.

    Strata with fewer than ``min_labels`` good examples are too small to certify a cutoff. They are
    pooled with the null stratum, and the guarantee applies to the pool as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_labels: int = 200

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)."
            )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= ``successes``) by summing the terms in log space."""

    def build_state(log_term: Column, log_total: Column) -> Column:
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        log_term = (
            acc.term
            + log((trials - count + 1) / count)
            + math.log(probability / (1 - probability))
        )
        return build_state(
            log_term,
            greatest(log_term, acc.total) + log1p(exp(-F.abs(log_term - acc.total))),
        )

    log_prob_zero = trials * math.log1p(-probability)
    counts = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(counts, build_state(log_prob_zero, log_prob_zero), add_term).total
    )


def select_cutoffs(
    examples_df: DataFrame, grids: CutoffGrids, limit: RiskLimit
) -> DataFrame:
    """Select each stratum's cutoffs from held-out examples with columns ``stratum, good, signals``.

    ``signals`` has one value per grid, and a value above its cutoff rejects the example. The grids
    must be descending, of equal length, and chosen independently of the examples.

    Returns ``stratum`` (null for the pool), ``good_labels``, ``certified_rungs`` and ``cutoffs``.
    A cutoff is null if no level is certified or none rejects more bad examples than good ones.
    """
    rejections_df = materialize(
        _count_rejections(
            _pool_small_strata(_build_rejection_histogram(examples_df, grids), limit),
            grids,
        )
    )
    significance = (1 - limit.confidence) / max(rejections_df.count(), 1)

    def passes_binomial_test(false_rejections: Column) -> Column:
        trials = col("good_labels")
        max_rate = limit.false_rejection
        is_significant = (
            binomial_cdf(false_rejections, trials, max_rate) <= significance
        )
        return when(false_rejections < trials * max_rate, is_significant).otherwise(
            False
        )

    test_results = transform(col("by_rule")[len(grids)].lost, passes_binomial_test)
    num_certified = (
        array_position(array_append(test_results, False), False).cast("int") - 1
    )
    cutoffs = [
        _best_cutoff(
            F.slice(col("by_rule")[rule_index].gain, 1, col("certified_rungs")), grid
        )
        for rule_index, grid in enumerate(grids)
    ]
    return rejections_df.withColumn("certified_rungs", num_certified).select(
        "stratum", "good_labels", "certified_rungs", array(*cutoffs).alias("cutoffs")
    )


def _build_rejection_histogram(examples_df: DataFrame, grids: CutoffGrids) -> DataFrame:
    """Count examples by the first level that rejects them; an extra last rule means "any rule"."""

    def find_first_rejecting_level(rule_index: int) -> Column:
        signal = col("signals")[rule_index]
        return size(
            F.filter(lit(list(grids[rule_index])), lambda cutoff: signal <= cutoff)
        )

    rule_levels = array(*map(find_first_rejecting_level, range(len(grids))))
    all_levels = let(
        rule_levels, lambda levels: array_append(levels, array_min(levels))
    )
    by_rule_df = examples_df.select(
        "stratum", "good", posexplode(all_levels).alias("rule", "rung")
    )
    return materialize(
        by_rule_df.groupBy(by_rule_df.columns).agg(F.count("*").alias("examples"))
    )


def _pool_small_strata(histogram_df: DataFrame, limit: RiskLimit) -> DataFrame:
    sizes_df = (
        histogram_df.filter("good AND rule = 0")
        .groupBy("stratum")
        .agg(F.sum("examples").alias("n"))
    )
    effective_stratum = when(col("n") >= limit.min_labels, col("stratum"))
    return histogram_df.join(sizes_df, "stratum", "left").withColumn(
        "stratum", effective_stratum
    )


def _count_rejections(histogram_df: DataFrame, grids: CutoffGrids) -> DataFrame:
    """Count cumulative rejections per stratum, rule and level.

    ``lost`` counts rejected good examples; ``gain`` is rejected bad minus rejected good examples.
    """

    def cumulative_sum_by_level(value_expr: str) -> Column:
        levels = range(len(grids[0]))
        return array(
            *(expr(f"sum(if(rung <= {level}, {value_expr}, 0))") for level in levels)
        )

    by_rule_df = histogram_df.groupBy("stratum", "rule").agg(
        expr("sum(if(good, examples, 0)) AS good_labels"),
        cumulative_sum_by_level("if(good, examples, 0)").alias("lost"),
        cumulative_sum_by_level("if(good, -examples, examples)").alias("gain"),
    )
    return by_rule_df.groupBy("stratum").agg(
        F.max("good_labels").alias("good_labels"),
        sort_array(collect_list(struct("rule", "lost", "gain"))).alias("by_rule"),
    )


def _best_cutoff(gains: Column, grid: Sequence[float]) -> Column:
    """Return the middle cutoff of those with the highest positive gain, for margin on both sides."""
    is_best = transform(gains, lambda gain: (gain == array_max(gains)) & (gain > 0))
    best_cutoffs = F.filter(lit(list(grid)), lambda _, level: get(is_best, level))
    return let(best_cutoffs, lambda cutoffs: get(cutoffs, shiftright(size(cutoffs), 1)))
