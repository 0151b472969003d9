"""Test that incremental token counts match a full re-encoding of the edited text."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from martwright.llm import tokenizing
from martwright.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from martwright.llm.token_counts import EDITS_TYPE, TREE_TYPE, apply_edits, count_tokens
from martwright.llm.tokenizing import WordEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import create_df, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t'.é😀1\x85\xa0\x1c",
    "  ",
    "s",
    "the",
    "ll",
    "\N{EM SPACE}",
    "\N{COMBINING TILDE}",
]


def generate_random_text(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def reference_token_counts(texts):
    return list(map(len, reference_token_ids(COUNTING_TOKENIZER, texts)))


def collect_edited_rows(spark, rows, **options):
    ddl = f"doc_id int, text string, edits {EDITS_TYPE}, token_tree {TREE_TYPE}"
    docs = create_df(spark, ddl, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    result_df = apply_edits(
        docs, tokenizer_path(COUNTING_TOKENIZER), tree="token_tree", **options
    )
    return sorted(result_df.collect(), key=lambda row: row.doc_id)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_word_encoder_matches_tokenizer_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 60_000)
    encoder = WordEncoder(Path(tokenizer_path(name)).read_text())
    rng = random.Random(1)
    for _ in range(8):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *(generate_random_text(rng, 40) for _ in range(200)),
        ]
        encoded = encoder.encode(pa.array(["cut off", *texts])[1:])
        assert [ids.tolist() for ids in encoded.ids_by_text()] == reference_token_ids(
            name, texts
        )


def test_rejects_tokenizer_that_depends_on_context_across_whitespace():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer.to_str())


def test_counts_tokens_in_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000)]
    docs = with_colliding_columns(create_documents_df(spark, texts))
    counts = collect_sorted_tuples(
        count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)), "doc_id", "n_tokens"
    )
    expected_ids = reference_token_ids(
        COUNTING_TOKENIZER, [text or "" for text in texts]
    )
    assert counts == list(enumerate(map(len, expected_ids)))


@pytest.mark.parametrize("leaf_words", [1, 4])
def test_stored_trees_stay_consistent_across_successive_edits(spark, leaf_words):
    rng = random.Random(leaf_words)
    texts, trees = [generate_random_text(rng, 150) for _ in range(200)], [None] * 200
    for _ in range(4):
        rows, expected = [], []
        for text, tree in zip(texts, trees, strict=True):
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(2 * rng.randrange(4))
            )
            edits = [
                (
                    start,
                    min(end, start + rng.choice([0, 2, 99])),
                    generate_random_text(rng, rng.choice([2, 80])),
                )
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            ]
            rows.append((text, edits, tree))
            for start, end, replacement in reversed(edits):
                text = text[:start] + replacement + text[end:]
            expected.append(text)
        result = collect_edited_rows(spark, rows, leaf_words=leaf_words)
        texts, trees = [row.text for row in result], [
            row.token_tree.asDict() for row in result
        ]
        assert texts == expected
        assert [row.n_tokens for row in result] == reference_token_counts(texts)
        assert [tree["chars"][1] for tree in trees] == list(map(len, texts))


def test_small_edit_reencodes_few_characters_and_reuses_stored_tree(spark):
    [first] = collect_edited_rows(
        spark, [(generate_prose(1, 50_000), [(1000, 1005, "new")], None)]
    )
    assert 0 < first.reencoded_chars < 300

    # Corrupt a count far from the next edit to verify that the rest of the text is not re-encoded.
    tree = first.token_tree.asDict()
    tree["tokens"][3] += 1000
    [second] = collect_edited_rows(spark, [(first.text, [(1000, 1003, "new")], tree)])
    assert second.n_tokens == first.n_tokens + 1000


def test_handles_null_invalid_and_overlapping_edits(spark):
    cases = {
        "abcdef": [None, [], [None], [(None, 3, "x")]],
        "abxcdef": [[(2, None, "x")], [(2, 1, "x")]],
        "xcdy": [[(4, 99, "y"), (-5, 2, "x")]],
        "axyf": [[(1, 4, "x"), (2, 5, "y")]],
        "": [[(0, 6, None)]],
    }
    stale_tree = {"chars": [0, 3], "tokens": [0, 9]}
    rows = [
        ("abcdef", edits, stale_tree)
        for edit_lists in cases.values()
        for edits in edit_lists
    ]
    result = collect_edited_rows(spark, [*rows, (None, [(5, 9, "new")], None)])
    expected_texts = [
        *(text for text, edit_lists in cases.items() for _ in edit_lists),
        "new",
    ]
    assert [row.text for row in result] == expected_texts
    assert [row.n_tokens for row in result] == reference_token_counts(expected_texts)
