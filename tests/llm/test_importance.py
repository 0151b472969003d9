"""Test importance weights against a reference implementation, and the resampling distribution."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from martwright.llm.importance import (
    BUCKETS,
    fit_log_ratios,
    hash_ngrams,
    resample,
    add_importance_weights,
)
from martwright.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import MANY_PARTITIONS_CONF, create_df, collect_sorted_tuples


def reference_ngrams(text):
    tokens = re.findall(r"\w+|\S", (text or "").lower())
    return [*tokens, *pairwise(tokens)]


def test_weights_match_unigram_and_bigram_likelihood_ratios(spark):
    texts = [
        "The cat sat.",
        "the CAT ran, the cat",
        "Buy now!!! buy",
        None,
        "été " * 50_000,
    ]
    docs = create_documents_df(spark, texts)
    targets = create_df(spark, "doc_id long", [(0,), (1,), (1,), (None,)])
    raw_counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    target_counts = Counter(
        ngram for text in texts[:2] for ngram in reference_ngrams(text)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in reference_ngrams(text)
        )
        for text in texts
    ]
    weighted_df = add_importance_weights(
        docs, fit_log_ratios(docs, targets, smoothing=2)
    )
    assert [
        row[1] for row in collect_sorted_tuples(weighted_df, "doc_id", "log_weight")
    ] == pytest.approx(expected)


def test_selects_unlabelled_documents_similar_to_target(spark):
    texts = [
        generate_prose(n, 60, "ka ri to" if n % 2 else "ka ri zu") for n in range(300)
    ]
    docs = create_documents_df(spark, texts)
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id % 2 = 1"), max_targets=40)
    selected_df = resample(with_colliding_columns(docs), log_ratios, 0.5).filter(
        "selected"
    )
    assert collect_sorted_tuples(selected_df, "doc_id", "draw") == [
        (n, "mine") for n in range(1, 300, 2)
    ]


def test_sample_follows_weights_and_is_independent_of_partitioning(spark):
    log_ratios = np.zeros(BUCKETS)
    log_ratios[hash_ngrams(["heavy"])[1]] = math.log(3)
    docs = create_documents_df(spark, ["heavy", "light"] * 10_000)
    sample = collect_sorted_tuples(
        resample(docs, log_ratios, 0.05).filter("selected"), "doc_id", "text"
    )
    assert (
        len(sample) == 1000 and 700 < sum(text == "heavy" for _, text in sample) < 790
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        repartitioned_sample = resample(docs.repartition(3), log_ratios, 0.05).filter(
            "selected"
        )
        assert collect_sorted_tuples(repartitioned_sample, "doc_id", "text") == sample


def test_sample_size_is_exact_with_ties_and_blank_texts_are_excluded(spark):
    tied_df = resample(
        create_documents_df(spark, ["same"] * 10, [1] * 10), np.zeros(BUCKETS), 0.3
    )
    assert tied_df.filter("selected").count() == 3

    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    full_sample = resample(docs, fit_log_ratios(docs, docs.limit(0)), 1)
    assert collect_sorted_tuples(full_sample, "doc_id", "log_weight", "selected") == [
        (n, 0.0, bool((text or "").strip())) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
