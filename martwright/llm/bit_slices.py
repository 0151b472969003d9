"""Bit-sliced Hamming radius search over 64-bit fingerprints, comparing 64 at a time.

Fingerprints are stored transposed: a block of 64 takes 64 machine words, one per bit plane, and
each fingerprint occupies one lane across them. A query is compared with a whole block using
bitwise operations on bit-sliced counters, and the comparison exits early once all of the block's
lanes have overflowed.
"""

import numpy as np

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_QUERY_BATCH_SIZE = 1024


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit j of ``planes[b, w]`` is bit b of fingerprint 64 * w + j."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and lanes of all matches within the Hamming ``radius``.

    ``queries[i]`` is compared with the lanes of ``blocks[i]`` selected by ``lane_masks[i]``.
    """
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * (bias >> d & 1))
        for d in range(counter_bits)
    ]
    query_idx = np.arange(len(queries))

    def get_mismatch_mask(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ (
            (queries >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
        )

    for bit in range(0, len(planes), 2):
        # A carry-save adder consumes two planes at once and propagates a single carry.
        first = get_mismatch_mask(bit)
        second = get_mismatch_mask(bit + 1)
        partial_sum = first ^ second
        carry = (first & second) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (query_idx, queries, blocks, lane_masks, *counters)
            query_idx, queries, blocks, lane_masks, *counters = (
                array[active] for array in state
            )
            if not len(active):
                break
    match_idx, match_lanes = np.nonzero(_unpack_bits(lane_masks))
    return query_idx[match_idx], match_lanes


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    An edge connects fingerprints in the same bucket that are within ``radius`` of each other.
    Buckets are contiguous, and ``bucket_ends[i]`` is the exclusive end of fingerprint i's bucket.
    Edges are merged as they are found, so the output size is linear regardless of the edge count.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    idx_with_candidates = np.flatnonzero(roots + 1 < bucket_ends)
    for start in range(0, len(idx_with_candidates), _QUERY_BATCH_SIZE):
        batch = idx_with_candidates[start : start + _QUERY_BATCH_SIZE]
        queries, blocks, lane_masks = _get_candidate_blocks(batch, bucket_ends[batch])
        match_idx, match_lanes = find_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        _union_components(
            roots, queries[match_idx], blocks[match_idx] * LANES + match_lanes
        )
    return roots


def _get_candidate_blocks(
    queries: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query, block, lane mask) arrays covering the later members of each query's bucket."""
    first_blocks = (queries + 1) // LANES
    counts = (ends - 1) // LANES - first_blocks + 1
    blocks = np.arange(counts.sum()) + np.repeat(
        first_blocks - np.cumsum(counts) + counts, counts
    )
    queries = np.repeat(queries, counts)
    ends = np.repeat(ends, counts)
    skip_low = np.maximum(queries + 1 - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - ends, 0).astype(np.uint64)
    return (
        queries,
        blocks,
        (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
