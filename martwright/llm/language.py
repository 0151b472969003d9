"""Identify languages by logistic regression on TF-IDF character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from martwright.llm import characters as chars
from martwright.llm.expressions import text_or_empty, uniform
from martwright.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from martwright.llm.sampling import compute_sampling_threshold, sample_passage
from martwright.llm.workers import count_occurrences, with_computed_columns
from martwright.operators.picking import top_per_key

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 18
MAX_LANGUAGES = 256

_MIN_PASSAGE_CHARS = 12
_CALIBRATION_SHARE = 0.2


@cache
def _build_letter_lookup() -> np.ndarray:
    is_letter = np.isin(chars.general_categories(), [b"L", b"M"])
    return np.where(is_letter, chars.folded(), chars.SPACE)


def count_ngrams(texts: Sequence[str]) -> SparseRows:
    """Count hashed n-grams per text, after lowercasing and replacing non-letters with spaces."""
    batch = chars.CodePointBatch(texts)
    codes = _build_letter_lookup().take(batch.codes).astype(np.uint64)
    key_type = np.uint32 if len(texts) <= 2 ** (32 - FEATURE_BITS) else np.int64
    row_prefixes = batch.text_numbers().astype(key_type) << FEATURE_BITS
    hashes = np.ones(len(codes) + 1, np.uint64)
    keys = []
    for offset in range(MAX_NGRAM_SIZE):
        hashes = chars.extend_hash(hashes[:-1], codes[offset:])
        in_same_text = row_prefixes[offset:] == row_prefixes[: len(hashes)]
        keys.append(
            (row_prefixes[offset:] | chars.top_bits(hashes, FEATURE_BITS))[in_same_text]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    features = unique_keys & (2**FEATURE_BITS - 1)
    return SparseRows(
        len(texts), rows.astype(np.intp), features.astype(np.intp), counts
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    ngrams = count_ngrams(texts)
    values = (1 + np.log(ngrams.values.astype(np.float32))) * idf[ngrams.features]
    norms = np.sqrt(np.bincount(ngrams.rows, values**2, ngrams.height)).astype(
        np.float32
    )
    return ngrams._replace(values=values / norms[ngrams.rows])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier of at most 1 MiB per language, regardless of corpus size.

    Only features with a non-zero weight have a row in ``weights``; ``weight_rows`` maps all others
    to row 0, which is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its calibrated probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vectors = tf_idf(texts, self.idf)
        logits = vectors._replace(features=self.weight_rows[vectors.features]).dot(
            self.weights
        )
        probs = softmax(logits / self.temperature)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.where(
            has_letter, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        return labels.tolist(), probs.max(axis=1) * has_letter


def fit_language_model(
    docs: DataFrame,
    max_passages: int = 8000,
    max_passage_chars: int = 400,
    learner: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageModel:
    """Train on the documents (``doc_id``, ``text``, ``lang``) with a non-null text and language.

    Document frequencies are computed over the full text of all of them. The weights are fitted on
    at most ``max_passages`` passages of up to ``max_passage_chars`` characters, with an equal
    quota per language. Short passages are included to improve accuracy on short texts. A fifth of
    the sample is held out for temperature calibration. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    languages = list(doc_counts)

    def get_distinct_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return count_ngrams(batch["text"].to_pylist()).features

    doc_freqs = count_occurrences(
        labelled.select("text"), get_distinct_ngrams, 2**FEATURE_BITS
    )
    idf = (1 + np.log((1 + sum(doc_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )
    weights = np.zeros((len(idf), 0), np.float32)
    temperature = 1.0
    if languages:
        sample = _sample_passages(
            labelled, doc_counts, max_passages, max_passage_chars, seed
        ).collect()

        def build_examples(held_out: bool) -> tuple[SparseRows, np.ndarray]:
            split_rows = sorted(row for row in sample if row.held_back == held_out)
            labels = np.array([languages.index(row.lang) for row in split_rows], int)
            return tf_idf([row.text for row in split_rows], idf), labels

        weights = learner.fit(*build_examples(False), (len(idf), len(languages)), seed)
        vectors, labels = build_examples(True)
        temperature = fit_temperature(vectors.dot(weights), labels)
    is_active = weights.any(axis=1)
    compact_weights = np.pad(weights[is_active], [(1, 0), (0, 0)])
    return LanguageModel(
        languages, idf, np.cumsum(is_active) * is_active, compact_weights, temperature
    )


def _sample_passages(
    labelled: DataFrame,
    doc_counts: dict[str, int],
    max_passages: int,
    max_passage_chars: int,
    seed: int,
) -> DataFrame:
    quota = max(max_passages // len(doc_counts), 1)
    thresholds = lit(
        [compute_sampling_threshold(quota, count) for count in doc_counts.values()]
    )
    threshold = map_from_arrays(lit(list(doc_counts)), thresholds)[col("lang")]
    candidates = labelled.withColumn("draw", uniform("doc_id", "text", lit(seed)))
    length_scale = F.pow(
        lit(max_passage_chars / _MIN_PASSAGE_CHARS), uniform("draw", lit("length"))
    )
    length = (length_scale * _MIN_PASSAGE_CHARS).cast("int")
    passages = candidates.filter(col("draw") < threshold).withColumn(
        "text", sample_passage(col("text"), length, uniform("draw", lit("place")))
    )
    held_out = col("place") % round(1 / _CALIBRATION_SHARE) == 0
    sample = top_per_key(passages, ["lang"], ["draw"], quota)
    return sample.select("lang", "text", held_out.alias("held_back"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only the full ``text`` as input.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties are broken alphabetically. Duplicate rows get the same prediction, and empty
    input returns no rows. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts.to_pylist()),
        [text_or_empty()],
        "lang_pred string, score double",
    )
