"""Test text counts against a brute-force reference and check the learned cutoffs' risk bound."""

import math
import random
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from martwright.llm.quality_rules import apply_quality_rules, text_counts
from martwright.llm.risk_control import RiskLimit, binomial_cdf, select_cutoffs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import create_df, collect_sorted_tuples

QUANTILE_LEVELS = [0.99, 0.97, 0.95, 0.93, 0.91, 0.89, 0.8, 0.5]


def reference_counts(text):
    words = [word.decode() for word in text.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in text.split("\n") if line.encode().split()]
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    categories = list(map(unicodedata.category, "".join(words)))
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    num_non_letters = sum(category[0] not in "LM" for category in categories)
    return (
        len(words),
        len(categories),
        num_symbols,
        *repeat_counts,
        num_non_letters,
        categories.count("Lu"),
    )


def create_examples_df(spark, rows):
    return create_df(spark, "stratum string, good boolean, signals array<double>", rows)


def test_counts_match_brute_force_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#é  \n\t", k=rng.randrange(120))) for _ in range(150)
    ]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(250_000)))]
    counts_df = create_documents_df(spark, texts).select(
        "doc_id", text_counts(col("text")).alias("counts")
    )
    assert [tuple(row[1]) for row in collect_sorted_tuples(counts_df)] == [
        reference_counts(t or "") for t in texts
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 1), (3, 200), (70, 2000), (100, 2000)]
    tails_df = create_df(spark, "k long, n long", cases).withColumn(
        "tail", binomial_cdf(col("k"), col("n"), 0.05)
    )
    for k, n, tail in collect_sorted_tuples(tails_df):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_strata_respect_risk_limit_even_when_stricter_cutoffs_score_better(spark):
    # Signals are uniform, so cutoff c has a false rejection rate of exactly 1 - c. Most examples are bad.
    rng = random.Random(2)
    rows = [(f"s{n % 20}", rng.random() < 0.3, [rng.random()]) for n in range(40_000)]
    cutoff_rows = select_cutoffs(
        create_examples_df(spark, rows), [QUANTILE_LEVELS], RiskLimit(0.1)
    ).collect()
    assert len(cutoff_rows) == 20 and all(
        0.9 < row.cutoffs[0] <= 0.97 for row in cutoff_rows
    )


def test_more_strata_require_more_labels_and_small_strata_are_pooled(spark):
    def fit_cutoffs(*sizes):
        rows = [(name, True, [0.0]) for name, size in sizes for _ in range(size)]
        rows += [(name, False, [1.0]) for name, _ in sizes]
        cutoffs_df = select_cutoffs(
            create_examples_df(spark, rows), [[0.5]], RiskLimit(min_labels=50)
        )
        return {row.stratum: row.cutoffs[0] for row in cutoffs_df.collect()}

    # With no false rejections, 59 examples bound risk at 5% with 95% confidence; two strata need 72 each.
    assert fit_cutoffs(("a", 59)) == {"a": 0.5}
    assert fit_cutoffs(("a", 71), ("b", 30), ("c", 30), (None, 12)) == {
        "a": None,
        None: 0.5,
    }


def test_fits_cutoffs_per_stratum_and_preserves_other_columns(spark):
    def generate_text_with_symbols(seed, symbols):
        return generate_prose(seed, 60).replace(" ", f"{symbols} ")

    templates = [
        ("prose", "", 1),
        ("prose", "#", 0),
        ("code", "#", 1),
        ("code", "###", 0),
    ]
    cases = [
        template for template in templates for _ in range(100 if template[2] else 10)
    ]
    texts = [
        generate_text_with_symbols(seed, symbols)
        for seed, (_, symbols, _) in enumerate(cases)
    ]
    docs = with_colliding_columns(
        create_documents_df(spark, texts, sources=[case[0] for case in cases])
    )
    labels_df = create_df(
        spark, "doc_id long, quality int", enumerate(case[2] for case in cases)
    )

    result_df = apply_quality_rules(
        docs, labels_df, "source", limit=RiskLimit(min_labels=80)
    )
    assert [kept for _, kept in collect_sorted_tuples(result_df, "doc_id", "kept")] == [
        case[2] for case in cases
    ]
    assert set(collect_sorted_tuples(result_df, "stratum", "carried", "`a.b`")) == {
        ("mine",) * 3
    }
    assert "symbols" in result_df.filter("NOT kept").first().broken_rules


def test_each_defect_violates_only_its_corresponding_rule(spark):
    corruptions = {
        "shouting": str.upper,
        "few_letters": lambda text: text.translate(
            str.maketrans("kaitomusel", "0123456789")
        ),
        "long_words": lambda text: " ".join(word * 9 for word in text.split()),
    }
    texts = [corrupt(generate_prose(1, 60)) for corrupt in corruptions.values()] + [
        generate_prose(n, 60) for n in range(80)
    ]
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, int(n > 2)) for n in range(len(texts))]
    )
    rejected_df = apply_quality_rules(
        create_documents_df(spark, texts), labels_df
    ).filter("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc_id", "broken_rules") == [
        (n, [rule]) for n, rule in enumerate(corruptions)
    ]
