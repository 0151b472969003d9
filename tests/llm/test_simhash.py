"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martwright.llm.bit_slices import (
    to_bit_planes,
    find_component_roots,
    find_within_radius,
)
from martwright.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from martwright.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import (
    MANY_PARTITIONS_CONF,
    get_final_plan,
    create_df,
    collect_sorted_tuples,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles if shingle]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        if roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def find_near_pairs(fingerprints, radius):
    pairs = ((a, b) for a in range(len(fingerprints)) for b in range(a))
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints by flipping a few bits of earlier ones.

    This produces chains of near duplicates and pairs just outside the Hamming radius.
    """
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        candidate = rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 128)
    unsigned = np.array(fingerprints, np.uint64)
    queries, blocks = np.divmod(np.arange(256), 2)
    lane_masks = np.full(256, 2**64 - 1, np.uint64)
    hit_indices, hit_lanes = find_within_radius(
        to_bit_planes(unsigned), unsigned[queries], blocks, lane_masks, radius
    )
    pairs = zip(
        queries[hit_indices].tolist(),
        (blocks[hit_indices] * 64 + hit_lanes).tolist(),
        strict=True,
    )
    assert [(a, b) for a, b in pairs if b < a] == find_near_pairs(fingerprints, radius)


def test_edges_do_not_cross_buckets():
    fingerprints = generate_clustered_fingerprints(1, 1300)
    bucket_ends = np.repeat([1, 64, 65, 200, 1300], [1, 63, 1, 135, 1100])
    edges = [
        (a, b)
        for a, b in find_near_pairs(fingerprints, 3)
        if bucket_ends[a] == bucket_ends[b]
    ]
    assert find_component_roots(
        np.array(fingerprints, np.uint64), bucket_ends, 3
    ).tolist() == reference_roots(1300, edges)


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(3, 4096), (3, 40), (1, 2), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_limit
):
    fingerprints = generate_clustered_fingerprints(2, 600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in signed * 2]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = collect_sorted_tuples(
            find_near_duplicate_edges(fingerprints_df, radius, bucket_limit).distinct()
        )
    index_pairs = [(signed.index(a), signed.index(b)) for a, b in edges]
    assert reference_roots(600, index_pairs) == reference_roots(
        600, find_near_pairs(fingerprints, radius)
    )


def test_groups_match_all_pairs_reference(spark):
    texts = [generate_prose(n % 3, 400) + generate_prose(n, n % 25) for n in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "two words",
        "école",
        "ÉCOLE",
        generate_prose(9, 20_000),
        *[texts[0]] * 50,
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_roots(len(texts), find_near_pairs(fingerprints, 3))
    assert len(set(roots)) < len(set(fingerprints))

    groups_df = near_duplicate_groups(
        with_colliding_columns(create_documents_df(spark, texts))
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "fingerprint", "component_id", "group"
    ) == [
        (n, f"{value:016x}", roots[n], "mine") for n, value in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (9, None),
        (7, ""),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_colliding_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (4, "a"),
        (4, "b"),
        (7, ""),
        (None, "c"),
    ]


def test_texts_are_shuffled_once(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        plan = get_final_plan(
            drop_near_duplicates(create_documents_df(spark, ["a", "a", "b"]))
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(no_id", plan)) == 2
    ), "texts, and kept ids"
