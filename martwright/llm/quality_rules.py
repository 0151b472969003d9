"""Filter low-quality documents by word, symbol and repetition counts, entirely in the JVM."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martwright.llm.expressions import (
    WORD,
    pack_passthrough_columns,
    let,
    text_or_empty,
    unpack_passthrough_columns,
    words,
)
from martwright.llm.risk_control import RiskLimit, select_cutoffs
from martwright.operators.joins import filter_by_keys
from martwright.sources.scratch import materialize

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNTS = ("n_non_letters", "n_capitals")
COUNTS = _BASE_COUNTS + _EXTRA_COUNTS
SYMBOL = "[#*$%&|<>]"
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
NUM_CANDIDATE_CUTOFFS = 16


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``signal``, a SQL expression over ``COUNTS``, exceeds a learned cutoff."""

    name: str
    signal: str
    laxest: float
    strictest: float

    @property
    def ladder(self) -> list[float]:
        """The grid of candidate cutoffs, geometrically spaced from ``laxest`` to ``strictest``."""
        ratio = self.strictest / self.laxest
        return [
            self.laxest * ratio ** (level / (NUM_CANDIDATE_CUTOFFS - 1))
            for level in range(NUM_CANDIDATE_CUTOFFS)
        ]


RULES = (
    Rule("symbols", "n_symbols / n_words", 2.0, 0.02),
    Rule("repeated_lines", "n_dup_lines / n_words", 1.0, 0.04),
    Rule("repeated_words", "n_repeat_words / n_words", 0.5, 0.3),
    Rule("long_words", "word_chars / n_words", 40.0, 10.0),
    Rule("short_words", "n_words / word_chars", 0.9, 1 / 3),
    Rule("few_letters", "n_non_letters / word_chars", 0.95, 0.3),
    Rule("shouting", "n_capitals / word_chars", 0.95, 0.3),
)


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNTS`` for the full text; all zero for null or blank text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated word
    trigram. ``n_non_letters`` excludes whitespace and treats combining marks as letters.
    Runs in O(n log n) in the number of words.
    """
    text = text_or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def build_counts(word_array: Column) -> Column:
        values = (
            size(word_array),
            length(concat_ws("", word_array)),
            count_chars(SYMBOL),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            _count_repeated_words(word_array),
            count_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            count_chars(r"\p{Lu}"),
        )
        return struct(
            *(v.cast("long").alias(n) for n, v in zip(COUNTS, values, strict=True))
        )

    return let(words(text), build_counts)


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by sorting (hash, position) pairs packed into longs, then compared by
    their text to rule out hash collisions.
    """

    def pack_key(word: Column, pos: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, word_array[pos + 1], word_array[pos + 2]).cast("long"), 32
            )
            + pos
        )

    def resolve_trigram(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(word_array, pos + 1, 3)).alias("run"),
            pos.alias("at"),
        )

    keys = transform(
        F.slice(word_array, 1, greatest(size(word_array) - 2, lit(0))), pack_key
    )
    candidates = _filter_duplicate_prefixes(keys, lambda packed: shiftright(packed, 32))
    duplicates = _filter_duplicate_prefixes(
        transform(candidates, resolve_trigram), lambda trigram: trigram.run
    )
    covered_positions = transform(
        duplicates, lambda trigram: array(trigram.at, trigram.at + 1, trigram.at + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep items that share a prefix; ``get_prefix`` must return the leading part of the sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (get_prefix(item) == get_prefix(get(sorted_items, i - 1)))
            | (get_prefix(item) == get_prefix(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def apply_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    limit: RiskLimit = RiskLimit(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate every document against fixed base rules and risk-controlled cutoffs.

    Returns the ``keep`` columns (all by default), the ``COUNTS``, ``base_failed``, the failed rule
    names in ``broken_rules``, and ``kept``. Among good documents that pass the base rules, each
    stratum's false rejection rate stays within ``limit``, provided that ``labels_df`` (``doc_id``
    and ``quality``, where 1 is good) is a random sample.

    Null or empty text fails the base rules. Null labels are ignored, labels are deduplicated by ID,
    and conflicting labels count as bad. Null and sparsely labelled strata share pooled cutoffs.
    If the labels certify no cutoff, only the base rules apply. A signal equal to its cutoff
    passes.

    Duplicate rows get the same result, and empty input returns no rows. Texts are never truncated
    or materialized, and labelled texts are read twice.
    """
    cutoffs_df = learn_cutoffs(docs_df, labels_df, stratum_col, rules, limit)
    pooled_row = cutoffs_df.filter("stratum IS NULL").first()
    cutoffs = coalesce(
        "cutoffs", lit(pooled_row and pooled_row.cutoffs).cast("array<double>")
    )
    broken_rules = F.filter(
        lit([rule.name for rule in rules]), lambda _, i: col("signals")[i] > cutoffs[i]
    )
    evaluated_df = (
        _compute_signals(
            docs_df, stratum_col, rules, pack_passthrough_columns(docs_df, keep)
        )
        .join(cutoffs_df.select("stratum", "cutoffs"), "stratum", "left")
        .withColumn("broken_rules", broken_rules)
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )
    result_cols = ("base_failed", "kept", "broken_rules")
    return unpack_passthrough_columns(
        evaluated_df, *_BASE_COUNTS, *result_cols, *_EXTRA_COUNTS
    )


def learn_cutoffs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str,
    rules: Sequence[Rule],
    limit: RiskLimit,
) -> DataFrame:
    """Run ``select_cutoffs`` on the deduplicated labelled documents that pass the base rules."""
    doc_labels_df = (
        labels_df.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    signals_df = _compute_signals(
        filter_by_keys(docs_df, labels_df, "doc_id"), stratum_col, rules, col("doc_id")
    )
    passed_by_doc = signals_df.filter("NOT base_failed").groupBy("doc_id")
    deduplicated_df = passed_by_doc.agg(
        F.min(struct("stratum", "signals")).alias("example")
    )
    examples_df = deduplicated_df.join(doc_labels_df, "doc_id").select(
        "example.*", "good"
    )
    return materialize(
        select_cutoffs(examples_df, [rule.ladder for rule in rules], limit)
    )


def _compute_signals(
    docs_df: DataFrame, stratum_col: str, rules: Sequence[Rule], passthrough: Column
) -> DataFrame:
    """Compute counts and rule signals, using a generator so later filters don't recompute counts."""
    counts = inline(array(text_counts(col("text"))))
    signals = array(*(expr(rule.signal).cast("double") for rule in rules))
    return (
        docs_df.select(
            passthrough, col(stratum_col).cast("string").alias("stratum"), "text"
        )
        .select("*", counts)
        .withColumn("base_failed", expr(BASE_FAILED))
        .withColumn("signals", when(~col("base_failed"), signals))
    )
