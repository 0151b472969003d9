"""Select documents that resemble a target by importance resampling (Xie et al., NeurIPS 2023).

The target and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's importance weight is its likelihood ratio under the two generative models.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, try_divide

from martwright.llm import characters as chars
from martwright.llm.expressions import (
    pack_passthrough_columns,
    text_or_empty,
    uniform,
    unpack_passthrough_columns,
)
from martwright.llm.sampling import bounded_sample
from martwright.llm.workers import count_occurrences, with_computed_columns
from martwright.operators.ordering import number_rows
from martwright.sources.scratch import materialize

BUCKET_BITS = 18
BUCKETS = 2**BUCKET_BITS


@cache
def _word_char_mask() -> np.ndarray:
    return np.isin(chars.general_categories(), [b"L", b"M", b"N"])


def hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every lowercased unigram and bigram."""
    batch = chars.CodePointBatch(texts)
    codes = chars.folded().take(batch.codes)
    starts, ends = chars.token_spans(
        _word_char_mask().take(codes), codes == chars.SPACE
    )
    text_indices = batch.text_numbers()[starts]
    token_hashes = chars.span_hashes(codes, starts, ends)
    unigrams = chars.extend_hash(token_hashes, np.uint64(0))
    in_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = chars.extend_hash(unigrams[:-1], token_hashes[1:])[in_same_text]
    buckets = chars.top_bits(np.concatenate([unigrams, bigrams]), BUCKET_BITS)
    return np.concatenate([text_indices, text_indices[1:][in_same_text]]), buckets


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    max_targets: int = 500_000,
    smoothing: float = 2.0,
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model.

    The raw model counts every ``text`` in full. The target model counts the documents whose
    ``doc_id`` is in ``targets``, sampled down to at most ``max_targets``. That limit lets the ids
    be broadcast, so both models are fitted in one pass without shuffling any text. ``smoothing``
    pseudo-counts per bucket, scaled up for the larger corpus, shrink rare buckets towards a ratio
    of 1. If there is no target text, all ratios are 1.
    """
    target_ids = bounded_sample(
        targets.select("doc_id").dropna().distinct(), max_targets, "doc_id"
    )
    flagged = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(target_ids.withColumn("is_target", lit(True))), "doc_id", "left"
    )

    def hash_with_target_offset(batch: pa.RecordBatch) -> np.ndarray:
        text_indices, buckets = hash_ngrams(batch["text"].to_pylist())
        offsets = batch["is_target"].is_valid().to_numpy(zero_copy_only=False) * BUCKETS
        return buckets + offsets[text_indices]

    counts = count_occurrences(
        flagged.drop("doc_id"), hash_with_target_offset, 2 * BUCKETS
    )
    target_counts = counts[BUCKETS:]
    raw_counts = counts[BUCKETS:] + counts[:BUCKETS]
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_grams`` and ``log_weight`` over the full text; both are 0 if it is null or blank."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, buckets = hash_ngrams(texts.to_pylist())
        log_weights = np.bincount(
            text_indices, broadcast_ratios.value[buckets], len(texts)
        )
        return np.bincount(text_indices, minlength=len(texts)), log_weights

    return with_computed_columns(
        docs, compute_weights, [text_or_empty()], "n_grams long, log_weight double"
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    share: float,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample a fraction ``share`` of the documents without replacement, weighted by importance.

    Uses Gumbel top-k sampling: noise is added to each log weight and the highest sums are
    selected. The noise is derived from ``doc_id``, ``text`` and ``seed``, so reruns are
    deterministic. Duplicate rows at the cutoff are selected only up to the sample size. Null and
    blank texts rank last and are never selected. Empty input returns no rows.

    Returns the ``keep`` columns (all by default), ``n_grams``, ``log_weight``, its mean per
    n-gram as the quality ``score``, the noisy ``sampling_key``, its ``rank`` and ``selected``.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1.")
    weighted = add_importance_weights(
        docs.select(pack_passthrough_columns(docs, keep), "doc_id", "text"), log_ratios
    )
    gumbel_noise = -log(-log(uniform("doc_id", "text", lit(seed))))
    keyed = weighted.withColumn("sampling_key", col("log_weight") + gumbel_noise).drop(
        "text"
    )
    keyed = materialize(keyed)
    sort_keys = [col("n_grams") == 0, desc("sampling_key"), "doc_id"]
    ranked = number_rows(keyed, sort_keys, "rank").withColumns(
        {
            "score": coalesce(try_divide("log_weight", "n_grams"), lit(0.0)),
            "selected": (col("rank") <= round(share * keyed.count()))
            & (col("n_grams") > 0),
        }
    )
    output_columns = (
        "n_grams",
        "log_weight",
        "score",
        "sampling_key",
        "rank",
        "selected",
    )
    return unpack_passthrough_columns(ranked, *output_columns)
