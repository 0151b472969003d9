"""Detect and mask credentials using three regex patterns, plus a CRF tagger for what they miss."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from martwright.llm.expressions import text_or_empty, uniform
from martwright.llm.sampling import bounded_sample, sample_passage
from martwright.llm.secret_examples import (
    generate_benign_line,
    generate_public_id_line,
    generate_secret_line,
)
from martwright.llm.secret_features import Tokens
from martwright.llm.workers import with_computed_columns

# Secret kind -> (regex, capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TAGGER_KIND = "crf"
SECRET_KINDS = (*PATTERNS, TAGGER_KIND)
MASK = "[REDACTED]"

_CHAIN_TOKENS = 16
_VOCABULARY_SIZE = 512


class Secret(NamedTuple):
    """A detected secret: the detector that found it and its span in code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_secrets(text: str, whole_matches: bool = False) -> list[Secret]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum length.

    Each span covers only the secret, or the full regex match if ``whole_matches`` is set.
    """
    return [
        Secret(kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def covered_stretches(secrets: Iterable[Secret]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint [start, end] intervals."""
    merged = []
    for start, end in sorted(secret[1:] for secret in secrets):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


@dataclass(frozen=True)
class SecretTagger:
    """A token-level conditional random field (CRF) and its vocabulary; under 1 MiB in total."""

    vocabulary: np.ndarray
    model: ChainModel

    @classmethod
    def fit(
        cls, texts: Sequence[str], secrets: Sequence[Sequence[Secret]], seed: int = 0
    ) -> Self:
        """Train on texts and their labelled secret spans. At least one text must be non-blank."""
        tokens = Tokens(texts)
        tags = np.full(len(tokens.starts), OUTSIDE)
        for text_start, text_secrets in zip(tokens.text_starts, secrets, strict=True):
            for start, end in covered_stretches(text_secrets):
                first_token = np.searchsorted(
                    tokens.ends, text_start + start, side="right"
                )
                tags[first_token : np.searchsorted(tokens.starts, text_start + end)] = (
                    INSIDE
                )
                tags[first_token] = BEGIN
        word_hashes, counts = np.unique(tokens.words, return_counts=True)
        vocabulary = np.sort(
            word_hashes[np.argsort(-counts, kind="stable")[:_VOCABULARY_SIZE]]
        )
        chains = np.resize(
            np.arange(len(tags)), (len(tags) // _CHAIN_TOKENS + 1, _CHAIN_TOKENS)
        )
        chain_tags = tags[chains]
        chain_tags[chain_tags[:, 0] == INSIDE, 0] = BEGIN
        features = np.stack(
            [template[chains] for template in tokens.features(vocabulary)]
        )
        model = ChainModel.fit(
            features, chain_tags, tokens.feature_count(vocabulary), seed=seed
        )
        return cls(vocabulary, model)

    def tag(self, texts: Sequence[str]) -> Iterator[tuple[int, Secret]]:
        """Yield (text index, secret) per tagged span, trimming trailing punctuation except ``=``."""
        tokens = Tokens(texts)
        scores = self.model.scores(tokens.features(self.vocabulary))
        tags = self.model.decode(scores, tokens.is_first)
        tagged = np.flatnonzero(tags != OUTSIDE)
        after_gap = tokens.starts[tagged[1:]] > tokens.ends[tagged[:-1]]
        for span in np.split(tagged, np.flatnonzero(after_gap) + 1):
            punct_codes = tokens.signs[span]
            word_tokens = span[punct_codes == 0]
            end_candidates = span[(punct_codes == 0) | (punct_codes == ord("="))]
            if len(word_tokens):
                text_index = int(tokens.owners[word_tokens[0]])
                bounds = np.array(
                    [tokens.starts[word_tokens[0]], tokens.ends[end_candidates[-1]]]
                )
                yield text_index, Secret(
                    TAGGER_KIND, *(bounds - tokens.text_starts[text_index]).tolist()
                )

    def scan(
        self, texts: Sequence[str], whole_matches: bool = False
    ) -> list[list[Secret]]:
        """Return each text's regex matches and any tagged spans they don't fully cover, in order."""
        detections = [find_pattern_secrets(text, whole_matches) for text in texts]
        pattern_spans = list(map(covered_stretches, detections))
        for text_index, secret in self.tag(texts):
            insert_pos = bisect_right(
                pattern_spans[text_index], secret.start, key=lambda span: span[0]
            )
            if (
                not insert_pos
                or pattern_spans[text_index][insert_pos - 1][1] < secret.end
            ):
                detections[text_index].append(secret)
        return [
            sorted(text_secrets, key=lambda s: (s.start, SECRET_KINDS.index(s.kind)))
            for text_secrets in detections
        ]


def fit_secret_tagger(
    docs_df: DataFrame,
    max_passages: int = 2000,
    passage_chars: int = 300,
    seed: int = 0,
) -> SecretTagger:
    """Train the tagger without manual labels, on a bounded sample of ``doc_id`` and ``text``.

    Samples up to ``max_passages`` passages of at most ``passage_chars`` characters and labels them
    with the regex patterns. Synthetic credentials and hard negatives are injected into them and
    into ``max_passages`` small generated config files. The tagger therefore learns the corpus's
    ordinary text, but still works if the corpus is empty.
    """
    sample_df = bounded_sample(docs_df, max_passages, "doc_id", "text", lit(seed))
    excerpt = sample_passage(
        text_or_empty(), lit(passage_chars), uniform("doc_id", lit(seed))
    )
    passages = sorted(row[0] for row in sample_df.select(excerpt).collect())
    random = Random(seed)
    examples = [
        _inject_synthetic_lines(text, random)
        for text in [*passages, *[""] * max_passages]
    ]
    return SecretTagger.fit(*zip(*examples, strict=True), seed)


def _inject_synthetic_lines(text: str, random: Random) -> tuple[str, list[Secret]]:
    insert_pos = text.find(" ", random.randint(0, len(text))) + 1
    head, injected_secrets = text[:insert_pos], []
    for _ in range(random.randint(0, 2) if text else random.randint(1, 8)):
        if random.random() < 0.4:
            prefix, value, suffix = generate_secret_line(random)
            injected_secrets.append(
                Secret(TAGGER_KIND, len(head + prefix), len(head + prefix + value))
            )
            head += prefix + value + suffix
        else:
            head += (
                generate_public_id_line(random)
                if random.random() < 0.2
                else generate_benign_line(random)
            )
        head += random.choice(" \n")
    text = head + text[insert_pos:]
    return text, injected_secrets + find_pattern_secrets(text)


def scan_secrets(
    docs_df: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of every credential in the full ``text``.

    Spans are sorted by start, then in ``SECRET_KINDS`` order; different kinds may overlap. An
    ``assign`` span covers the assigned value, or starts at the keyword if ``whole_matches`` is set.
    Null or empty text has no secrets. Duplicate rows are scanned separately, and empty input
    returns no rows. Requires no shuffle.
    """
    return with_computed_columns(
        docs_df,
        lambda texts: [tagger.scan(texts.to_pylist(), whole_matches)],
        [text_or_empty()],
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def mask_secrets(
    docs_df: DataFrame, tagger: SecretTagger, mask: str = MASK
) -> DataFrame:
    """Mask the spans that ``scan_secrets`` detects in ``text``, and count the masks in ``n_masked``.

    Overlapping secrets share one mask. Null texts and texts without secrets are left unchanged.
    """

    def mask_text(text: str | None, spans: list[list[int]]) -> str | None:
        boundaries = [0, *(boundary for span in spans for boundary in span), None]
        unmasked_slices = map(slice, boundaries[::2], boundaries[1::2])
        return text and mask.join(text[part] for part in unmasked_slices)

    def mask_batch(texts: pa.Array) -> tuple[list, list]:
        originals = texts.to_pylist()
        spans_by_text = list(
            map(covered_stretches, tagger.scan([text or "" for text in originals]))
        )
        return list(map(mask_text, originals, spans_by_text)), list(
            map(len, spans_by_text)
        )

    return with_computed_columns(
        docs_df, mask_batch, ["text"], "text string, n_masked long"
    )
