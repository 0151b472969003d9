"""Tests for edit-distance matching and connected components against brute-force results."""

import random
from itertools import pairwise

import pytest

from martwright.operators.components import connected_components
from martwright.operators.fuzzy import fuzzy_join_names
from tests.support.expected import find_components, edit_distance
from tests.support.spark import create_df, collect_sorted_tuples


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    probes, names = (
        {"".join(rng.choices("abж😀", k=rng.randrange(10))) for _ in range(120)}
        for _ in range(2)
    )
    matches_df = fuzzy_join_names(
        create_df(spark, "probe string", [(probe,) for probe in probes]),
        create_df(spark, "name string", [(name,) for name in names]),
        max_distance,
    )
    pairs = (
        (probe, name, edit_distance(probe, name)) for probe in probes for name in names
    )
    assert set(collect_sorted_tuples(matches_df)) == {
        pair for pair in pairs if pair[2] <= max_distance
    }


def test_fuzzy_join_compares_long_names_without_truncation(spark):
    name = "x" * 3000
    probes_df = create_df(
        spark, "probe string", [(name[:-2] + "yy",), (name[:-3] + "yyy",)]
    )
    matches_df = fuzzy_join_names(
        probes_df, create_df(spark, "name string", [(name,)]), 2
    )
    assert set(collect_sorted_tuples(matches_df, "distance")) == {(2,)}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(399, node) for node in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    components = find_components([set(edge) for edge in edges])
    assert collect_sorted_tuples(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
