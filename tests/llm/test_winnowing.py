"""Test winnowing fingerprints against the textbook algorithm and check its detection guarantees."""

import random

import pytest
from xxhash import xxh64_intdigest

from martwright.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    resemblance,
    shared_positions,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support.spark import get_final_plan, create_df, collect_sorted_tuples


def rotate_left(value, shift):
    return (value << shift | value >> (64 - shift)) % 2**64


def reference_fingerprints(text, gram, window):
    """Compute a rolling hash over the tokens and select the rightmost minimum of each window."""
    token_hashes = [xxh64_intdigest(token.encode(), 42) for token in text.split()]
    rolling_hash, hashes = 0, []
    for i, token_hash in enumerate(token_hashes):
        outgoing_hash = rotate_left(token_hashes[i - gram], gram) if i >= gram else 0
        rolling_hash = rotate_left(rolling_hash, 1) ^ token_hash ^ outgoing_hash
        if i + 1 >= min(gram, len(token_hashes)):
            hashes.append(((rolling_hash + 2**63) % 2**64 - 2**63) & -256)
    starts = range(max(len(hashes) - window + 1, 1) if hashes else 0)
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(selected_positions)]


def compare_pairs(spark, pairs, compare_fn):
    fingerprints = (Winnowing().fingerprint(name) for name in "ab")
    pairs_df = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    return [
        value
        for _, value in collect_sorted_tuples(
            pairs_df.select("n", compare_fn(*fingerprints).alias("value"))
        )
    ]


@pytest.mark.parametrize(("gram", "window"), [(5, 4), (1, 1), (2, 9)])
def test_fingerprints_match_rolling_hash_reference_with_rightmost_tie_break(
    spark, gram, window
):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    texts += ["tie " * 30, generate_prose(1, 20_000)]
    fingerprint_col = Winnowing(gram, window).fingerprint("text").alias("marks")
    actual = collect_sorted_tuples(
        create_documents_df(spark, texts).select("doc_id", fingerprint_col)
    )
    expected = [reference_fingerprints(text, gram, window) for text in texts]
    assert [list(map(tuple, fingerprints)) for _, fingerprints in actual] == expected


def test_locates_shared_passages_of_guaranteed_length_and_ignores_those_below_ngram_size(
    spark,
):
    def make_pair(number, shared_length):
        def make_tokens(letter, length):
            return [f"{letter}{number}.{i}" for i in range(length)]

        texts = (
            [
                *make_tokens(prefix, offset),
                *make_tokens("s", shared_length),
                *make_tokens(prefix * 2, 9),
            ]
            for prefix, offset in text_specs
        )
        return tuple(map(" ".join, texts))

    text_specs = [("a", 11), ("b", 4)]
    winnowing = Winnowing()
    matches = compare_pairs(
        spark, [make_pair(n, winnowing.guarantee) for n in range(60)], shared_positions
    )
    assert all(
        positions and set(positions) <= set(range(11, 11 + winnowing.window))
        for positions in matches
    )
    assert not any(
        compare_pairs(
            spark,
            [make_pair(n, winnowing.gram - 1) for n in range(60)],
            shared_positions,
        )
    )


def test_resemblance_approximates_text_overlap(spark):
    text_a = generate_prose(1, 2000)
    text_b = generate_prose(2, 2000)
    cjk_text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=900)))
    pairs = [
        (text_a, text_a + text_b),
        (cjk_text, cjk_text[450:]),
        (text_a, text_b),
        (text_a, None),
        (None, " "),
    ]
    assert compare_pairs(spark, pairs, resemblance) == pytest.approx(
        [0.5, 0.5, 0, 0, 1], abs=0.06
    )
    assert set(
        compare_pairs(
            spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, strict=True), resemblance
        )
    ) == {1.0}


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark):
    texts_df = spark.range(3).selectExpr("repeat('word ', int(id)) AS text")
    formatted_df = texts_df.select(
        format_fingerprint(Winnowing().fingerprint("text")).alias("marks")
    )
    assert not any(
        node in get_final_plan(formatted_df) for node in ("Python", "Exchange")
    )
    assert [
        fingerprint.count(":") for fingerprint, in collect_sorted_tuples(formatted_df)
    ] == [0, 1, 1]
