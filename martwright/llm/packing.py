"""Pack documents into training sequences by harmonic bin packing (Lee and Lee, JACM 1985).

A chunk longer than 1/(k+1) of the capacity and no longer than 1/k belongs to size class k, and a
sequence of that class holds exactly k chunks. Placement is therefore independent of other chunks'
lengths: workers rank their chunks locally, exchange only counts, and map ranks to sequence IDs.
"""

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.expressions import text_or_empty
from martwright.llm.prefix_sums import (
    BUCKET_COLUMNS,
    hash_bucket_columns,
    with_prefix_sum,
)
from martwright.llm.tokenizing import ENCODING_SLICE_BYTES, broadcast_tokenizer
from martwright.llm.workers import ship_library, with_computed_columns
from martwright.sources.scratch import materialize

CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")

# Minimum tail left by a split, as a fraction of capacity, unless the chunk split off is even shorter.
_MIN_TAIL_FRACTION = 1 / 64


def compute_chunk_lengths(
    num_tokens: int, capacity: int, max_slack: float
) -> Iterator[int]:
    """Yield chunk lengths that each leave at most ``max_slack`` of their size class's slot unused.

    If the remainder would waste more, split off a chunk that fills a smaller slot exactly. Among
    the slots that do not leave a tiny tail, prefer the largest that needs no further split, and
    fall back to the largest overall.
    """
    min_tail = capacity * _MIN_TAIL_FRACTION

    def fits_slot(length: int) -> bool:
        return length <= capacity and length >= (1 - max_slack) * (
            capacity // (capacity // length)
        )

    while not fits_slot(num_tokens):
        if num_tokens >= capacity + min_tail:
            chunk_length = capacity
        else:
            candidates = [
                slot
                for slot in _get_slot_sizes(capacity)
                if num_tokens - slot >= min(slot, min_tail)
            ]
            final_splits = (
                slot
                for slot in candidates
                if slot >= min_tail and fits_slot(num_tokens - slot)
            )
            chunk_length = next(final_splits, candidates[0])
        yield chunk_length
        num_tokens -= chunk_length
    yield num_tokens


@cache
def _get_slot_sizes(capacity: int) -> list[int]:
    """Return the maximum chunk length of each size class, in descending order."""
    return sorted(
        {capacity // num_chunks for num_chunks in range(1, capacity + 1)}, reverse=True
    )


def split_into_chunks(
    docs_df: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int,
    max_slack: float = 0.05,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into chunks for ``pack_chunks``.

    Returns ``CHUNK_COLUMNS``, plus ``ids`` if ``with_ids`` is set. The checksum covers the token
    IDs as little-endian 32-bit integers. Each token belongs to exactly one chunk. Null or empty
    text yields only ``eos_id``, and duplicate rows are chunked separately. ``max_slack`` trades
    splits for padding: at 1, only documents longer than ``capacity`` are split.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def iter_chunks(text_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(text_ids, eos_id).astype("<i4")
        start = 0
        for length in compute_chunk_lengths(len(ids), capacity, max_slack):
            chunk_ids = ids[start : start + length]
            yield start, length, zlib.crc32(chunk_ids), len(ids), (
                chunk_ids if with_ids else None
            )
            start += length

    def chunk_batch(texts: pa.Array) -> list[list]:
        encoded = tokenizer_bc.value.encode(texts)
        return [[list(iter_chunks(ids)) for ids in encoded.ids_by_text()]]

    chunk_schema = "struct<start: long, length: long, ids_crc32: long, doc_tokens: long, ids: array<int>>"
    chunked_docs_df = with_computed_columns(
        docs_df,
        chunk_batch,
        [text_or_empty()],
        f"pieces array<{chunk_schema}>",
        ENCODING_SLICE_BYTES,
    )
    # With a non-outer generator, Catalyst would add a non-empty filter that re-tokenizes every text.
    chunks_df = chunked_docs_df.select("doc_id", inline_outer("pieces"))
    return chunks_df if with_ids else chunks_df.drop("ids")


def pack_chunks(chunks_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each size class is ranked in independent hash buckets and assigned to its sequences round-robin,
    which separates duplicate documents. Class k has fewer than k leftover chunks. All leftovers
    are packed together by first fit, and their number is bounded by ``capacity`` alone. The
    result is independent of input order and partitioning, because chunks of equal length are
    ordered by a content hash. Empty input produces no sequences.
    """
    ship_library(chunks_df.sparkSession)
    chunk_hash = xxhash64(*CHUNK_COLUMNS, lit(seed))
    classified_df = materialize(chunks_df).withColumns(
        {
            "class": expr(f"{capacity} DIV length"),
            "draw": chunk_hash,
            **hash_bucket_columns(chunk_hash),
            "one": lit(1),
        }
    )
    # Safe to collect: there are at most 2 * sqrt(capacity) size classes.
    sequence_counts = {
        k: count // k
        for k, count in sorted(classified_df.groupBy("class").count().collect())
    }
    *start_ids, next_id = np.cumsum([0, *sequence_counts.values()]).tolist()

    def lookup_by_class(values: list[int]) -> Column:
        entries = ", ".join(
            f"{k}L, {value}L" for k, value in zip(sequence_counts, values, strict=True)
        )
        return expr(f"CAST(map({entries}) AS map<long, long>)[class]")

    ranked_df = with_prefix_sum(
        classified_df, "one", "rank", ["class"], BUCKET_COLUMNS, ["draw"]
    )
    num_sequences = lookup_by_class(list(sequence_counts.values()))
    round_robin_id = lookup_by_class(start_ids) + col("rank") % num_sequences
    in_full_sequence = col("rank") < num_sequences * col("class")
    assigned_df = ranked_df.select(
        *chunks_df.columns,
        "draw",
        when(in_full_sequence, round_robin_id).alias("sequence_id"),
    )
    assigned_df = materialize(assigned_df)

    def pack_leftovers(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by([("length", "descending"), ("draw", "ascending")])
        sequence_ids = next_id + first_fit(leftovers["length"].to_pylist(), capacity)
        return leftovers.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )

    leftovers_df = (
        assigned_df.filter("sequence_id IS NULL")
        .groupBy()
        .applyInArrow(pack_leftovers, assigned_df.schema)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("draw")
    end_offset = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    packed_df = assigned_df.filter("sequence_id IS NOT NULL").unionByName(leftovers_df)
    return packed_df.withColumn("offset", end_offset - col("length")).drop("draw")


def first_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each length, in order, to the first bin with enough space and return the bin indices."""
    free_space = np.full(2 * sum(lengths) // capacity + 1, capacity)
    bins = np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        bins[i] = (free_space >= length).argmax()
        free_space[bins[i]] -= length
    return bins


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks, which must include ``ids``, into training sequences.

    Returns ``sequence_id``, ``input_ids``, and the chunks' ``doc_ids`` and ``lengths`` for
    attention masking. A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n")
    )
    padding = expr(
        f"array_repeat({pad_id}, int(if(bit_count(n) = 1, 0, {capacity} - n)))"
    )
    return sequences_df.select(
        "sequence_id",
        concat(flatten("parts.ids"), padding).alias("input_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
