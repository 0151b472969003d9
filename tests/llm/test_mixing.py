"""Test mix targets against a brute-force reference and check systematic sampling guarantees."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from martwright.llm.mixing import plan_mix, take_copies
from martwright.llm.prefix_sums import with_prefix_sum
from martwright.session import settings
from tests.llm.corpus import create_documents_df, with_colliding_columns
from tests.support.spark import MANY_PARTITIONS_CONF, create_df, collect_sorted_tuples

SOURCE_SIZES = {
    "": 3,
    "A": 700,
    "a": 200,
    "b": 8,
    "empty": 5,
    "～": 100,
    "😀": 40,
    None: 60,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    texts = [
        None if s == "empty" else "w " * int(rng.paretovariate(1.5) * 10)
        for s in sources
    ]
    ids = [n if n % 50 else None for n in range(len(texts))]
    return create_documents_df(spark, texts, ids, sources=sources)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, (5, 2, 1)).collect()


def reference_targets(sizes, weights):
    targets, excess, uncapped = (
        dict.fromkeys(sizes, 0.0),
        sum(sizes.values()),
        set(sizes),
    )
    while excess > 1e-9:
        share = excess / sum(weights[source] for source in uncapped)
        targets |= {
            source: targets[source] + share * weights[source] for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        excess = sum(targets[source] - 3 * sizes[source] for source in over_cap)
        targets |= {source: 3.0 * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def test_caps_targets_and_redistributes_excess_by_weight(plan):
    sizes = {row.source: row.source_size for row in plan}
    expected = reference_targets(
        sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3, strict=False))
    )
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert expected["b"] == 3 * sizes["b"] and expected["A"] < sizes["A"]


def test_copies_match_sampling_rate_per_source_and_document(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        rate = rows[0].target / max(rows[0].source_size, 1)
        assert all(abs(row.copies - rate) < 1 and row.copies <= 3 for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.001
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            r.size for r in rows
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, docs, plan):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert Counter(plan_mix(docs.repartition(7), (5, 2, 1)).collect()) == Counter(
            plan
        )
    assert Counter(plan_mix(docs, (5, 2, 1), seed=1).collect()) != Counter(plan)


def test_applies_named_weights_and_budget_to_duplicate_rows(spark):
    docs = create_documents_df(
        spark, ["a b"] * 30, [7] * 30, None, ["x", None, "unnamed"] * 10
    )
    mixed_df = take_copies(
        plan_mix(with_colliding_columns(docs), {"x": 2, None: 1}, budget=0.5)
    )
    assert Counter(collect_sorted_tuples(mixed_df, "source", "draw")) == {
        ("x", "mine"): 10,
        (None, "mine"): 5,
    }


def test_prefix_sums_accumulate_across_blocks(spark):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aab"), *rng.choices(range(5), k=2), n, n % 7) for n in range(300)
    )
    input_df = create_df(
        spark, "key string, coarse int, fine int, n int, value int", rows
    )
    result_df = with_prefix_sum(
        input_df, "value", "before", ["key"], ["coarse", "fine"], ["n"]
    )
    expected = [
        prefix_sum
        for key in "ab"
        for prefix_sum in [0, *accumulate(row[-1] for row in rows if row[0] == key)][
            :-1
        ]
    ]
    assert [
        row[-1] for row in collect_sorted_tuples(result_df, *input_df.columns, "before")
    ] == expected
