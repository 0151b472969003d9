"""Test that packed sequences contain every token exactly once and follow harmonic bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.jobs import PACKING_TOKENIZER
from martwright.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    compute_chunk_lengths,
)
from martwright.llm.tokenizing import tokenizer_path
from martwright.session import settings
from martwright.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support.spark import MANY_PARTITIONS_CONF, collect_sorted_tuples

CAPACITY, END, PAD = 64, 2, -1
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(n, int(random.Random(n).expovariate(0.1))) for n in range(600)),
]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = with_colliding_columns(create_documents_df(spark, TEXTS))
    return materialize(
        split_into_chunks(docs, tokenizer_path(PACKING_TOKENIZER), END, CAPACITY)
    )


@pytest.fixture(scope="module")
def packed(pieces):
    return materialize(pack_chunks(pieces, CAPACITY))


def test_documents_round_trip_through_packed_sequences(packed):
    sequences = dict(
        collect_sorted_tuples(
            assemble_sequences(packed, CAPACITY, PAD), "sequence_id", "input_ids"
        )
    )
    restored = defaultdict(list)
    for chunk in packed.orderBy("doc_id", "start").collect():
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert chunk.start == len(restored[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        restored[chunk.doc_id] += ids

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for t in TEXTS
    ]
    assert list(restored.values()) == expected
    assert list(sequences) == list(range(len(sequences)))
    unpadded_lengths = [len(ids) - ids.count(PAD) for ids in sequences.values()]
    assert (
        sum(unpadded_lengths)
        == sum(map(len, expected))
        > 0.9 * CAPACITY * len(sequences)
    )
    padded_lengths = [
        length if length.bit_count() == 1 else CAPACITY for length in unpadded_lengths
    ]
    assert list(map(len, sequences.values())) == padded_lengths


def test_size_class_k_packs_k_chunks_per_sequence_with_fewer_than_k_left_over(packed):
    size_classes = defaultdict(list)
    for sequence_id, length in collect_sorted_tuples(packed, "sequence_id", "length"):
        size_classes[sequence_id].append(CAPACITY // length)
    leftovers = Counter(
        k
        for classes in size_classes.values()
        if classes != [len(classes)] * len(classes)
        for k in classes
    )
    assert all(count < k for k, count in leftovers.items())


def test_packing_is_independent_of_partitioning(spark, pieces, packed):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted_tuples(
            pack_chunks(pieces.repartition(5), CAPACITY)
        ) == collect_sorted_tuples(packed)


def test_packs_document_copies_into_different_sequences(pieces):
    half_size_df = pieces.filter(f"length = {CAPACITY // 2}")
    packed_df = pack_chunks(half_size_df.union(half_size_df), CAPACITY)
    assert (
        packed_df.select("sequence_id", "doc_id").distinct().count()
        == 2 * half_size_df.count()
        > 20
    )


@pytest.mark.parametrize(("max_slack", "most"), [(0, 5), (0.05, 3), (1, 1)])
def test_chunk_count_and_slack_are_bounded(max_slack, most):
    for num_tokens in range(1, 4097):
        lengths = list(compute_chunk_lengths(num_tokens, 4096, max_slack))
        assert sum(lengths) == num_tokens and len(lengths) <= most
        assert all(n >= (1 - max_slack) * (4096 // (4096 // n)) for n in lengths)


def test_splitting_respects_minimum_chunk_length():
    for num_tokens in range(1, 9000):
        assert min(compute_chunk_lengths(num_tokens, 4096, 0.05)) >= min(num_tokens, 64)
