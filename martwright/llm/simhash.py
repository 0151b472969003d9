"""Group near-duplicates by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints
within Hamming distance r match on at least two of r + 2 bit blocks, so bucketing by every pair of
blocks gives them a common bucket. Oversized buckets are split on their remaining bits by the same
pigeonhole argument. Comparisons are bit-sliced and limited to each bucket, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martwright.llm.bit_slices import find_component_roots
from martwright.llm.expressions import (
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
)
from martwright.llm.workers import ship_library, with_computed_columns
from martwright.operators.components import connected_components
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup
from martwright.operators.picking import first_per_key
from martwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 4096

_HASH_SEED = 42
_BUCKET = ["mask", "masked"]
_SINGLE_BITS = (np.int64(1) << np.arange(64)).tolist()


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer, or 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. ASCII letters are
    lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``fingerprint`` and ``component_id``.

    Fingerprints are formatted as 16 hex digits and are connected if their Hamming distance is at
    most ``max_distance``. ``component_id`` is the minimum ``doc_id`` in the connected component,
    and is null only if all of its ids are null. Null and blank texts have fingerprint zero and are
    matched like any other. Long texts are not truncated, tied bits are 0, duplicate rows are
    preserved, and empty input returns no rows.
    """
    packed_df = docs.select(pack_passthrough_columns(docs, keep), "doc_id", "text")
    grouped_df = _with_groups(packed_df, shingle_words, max_distance, bucket_limit)
    min_ids_df = grouped_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    hex_digits = lower(lpad(F.hex("fingerprint"), 16, "0"))
    labeled_df = lookup(grouped_df, min_ids_df, ["group"]).withColumn(
        "fingerprint", hex_digits
    )
    return unpack_passthrough_columns(labeled_df, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the lowest ``doc_id``.

    Null ids sort last, and ties are broken by a hash of the text. The texts are shuffled once,
    and heavily duplicated rows are reduced before that shuffle.
    """
    row_key = {
        "no_id": isnull("doc_id"),
        "id": coalesce("doc_id", lit(0)),
        "wording": xxhash64("text"),
    }
    keyed_df = docs.select(
        pack_passthrough_columns(docs), "doc_id", "text"
    ).withColumns(row_key)
    grouped_df = _with_groups(
        keyed_df.drop("carried"), shingle_words, max_distance, bucket_limit
    )
    min_keys_df = grouped_df.groupBy("group").agg(
        F.min(struct(*row_key)).alias("least")
    )
    deduped_df = first_per_key(
        keyed_df.select("carried", *row_key), list(row_key), ["wording"]
    )
    return unpack_passthrough_columns(
        deduped_df.join(min_keys_df.select("least.*"), list(row_key))
    )


def _with_groups(
    df: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group``, its component's minimum fingerprint."""

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    hashed_df = with_computed_columns(
        df, hash_texts, [text_or_empty()], "fingerprint long"
    )
    hashed_df = materialize(hashed_df.drop("text"))
    edges_df = find_near_duplicate_edges(hashed_df, max_distance, bucket_limit)
    components_df = connected_components(edges_df).toDF("fingerprint", "group")
    grouped_df = lookup(hashed_df, components_df, ["fingerprint"])
    return grouped_df.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) that span each near-duplicate component.

    Pairwise comparison is limited to ``bucket_limit`` fingerprints at a time, and each bucket
    yields fewer edges than it has fingerprints.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and bucket_limit 2 to that power."
        )
    ship_library(df.sparkSession)
    blocks = [
        sum(_SINGLE_BITS[offset :: max_distance + 2])
        for offset in range(max_distance + 2)
    ]
    masks = array(*(lit(a + b).cast("long") for a, b in combinations(blocks, 2)))
    pending_df = _assign_buckets(
        materialize(df.select("fingerprint").distinct()), masks
    )
    final_dfs = []
    while True:
        sizes_df = pending_df.groupBy(*_BUCKET).count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > bucket_limit).hint("rebalance")
        )
        if oversized_df.isEmpty():
            break
        final_dfs.append(pending_df.join(oversized_df, _BUCKET, "left_anti"))
        split_df = _assign_buckets(
            pending_df.join(oversized_df, _BUCKET), _refine_masks(max_distance + 1)
        )
        pending_df = materialize(split_df.distinct())
    partitioned_df = union_all([*final_dfs, pending_df]).repartition(*_BUCKET)
    sorted_df = partitioned_df.sortWithinPartitions(*_BUCKET, "fingerprint")
    return sorted_df.mapInArrow(
        partial(_find_bucket_edges, radius=max_distance), "a long, b long"
    )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    masked = col("fingerprint").bitwiseAND(col("mask"))
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "masked", masked
    )


def _refine_masks(num_parts: int) -> Column:
    """Extend ``mask`` with each round-robin split of its unset bits; near-duplicates share one."""
    unset = "filter(transform(sequence(0, 63), at -> shiftleft(1L, at)), bit -> (mask & bit) = 0)"
    part_bits = f"filter({unset}, (bit, turn) -> turn % {num_parts} = part)"
    refined_mask = f"aggregate({part_bits}, mask, (bits, bit) -> bits | bit)"
    return expr(f"transform(sequence(0, {num_parts - 1}), part -> {refined_mask})")


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_ends in _rebatch_by_bucket(batches):
        roots = fingerprints[
            find_component_roots(fingerprints.view(np.uint64), bucket_ends, radius)
        ]
        has_edge = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[has_edge], "b": roots[has_edge]})


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input at bucket boundaries, yielding fingerprints and bucket end offsets."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET)]
        pending = np.concatenate([pending, columns], axis=1)
        ends = np.flatnonzero((pending[1:, 1:] != pending[1:, :-1]).any(axis=0)) + 1
        if len(ends):
            yield pending[0, : ends[-1]], np.repeat(ends, np.diff(ends, prepend=0))
            pending = pending[:, ends[-1] :]
    if count := pending.shape[1]:
        yield pending[0], np.full(count, count)
