"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at a time.

Fingerprints are stored transposed: word ``k`` of plane ``b`` holds bit ``b`` of the fingerprints in block ``k``, one
per lane. Their distances to a query use the same layout, as the bit planes of a binary counter.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from touchline.llm.batches import expand_ranges

BITS = LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_QUERIES_PER_PASS = 256


def unpack_bits(words: Sequence[int] | np.ndarray) -> np.ndarray:
    """Unpack each unsigned word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.asarray(words, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into bit planes, with one row per bit and one column per block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    with_candidates = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    for offset in range(0, len(with_candidates), _QUERIES_PER_PASS):
        queries = with_candidates[offset : offset + _QUERIES_PER_PASS]
        first_block = (queries + 1) // LANES
        query_idx, blocks = expand_ranges(
            first_block, (ends[queries] - 1) // LANES - first_block + 1
        )
        matched_idx, lane_masks = _find_matching_lanes(
            planes, fingerprints[queries[query_idx]], blocks, radius
        )
        hits, lanes = np.nonzero(unpack_bits(lane_masks))
        left = queries[query_idx[matched_idx[hits]]]
        right = blocks[matched_idx[hits]] * LANES + lanes
        in_range = (left < right) & (right < ends[left])
        yield left[in_range], right[in_range]


def _find_matching_lanes(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the indices of matching comparisons and their lane masks.

    Counters are initialized to overflow once the distance exceeds the radius. Planes are summed two at a time with a
    carry-save adder, and a comparison is pruned once all its lanes have overflowed.
    """
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counter = [
        np.full(len(queries), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    overflow, active_idx = np.zeros(len(queries), np.uint64), np.arange(len(queries))
    for bit in range(0, BITS, 2):
        low, high = (
            planes[plane][blocks] ^ -(queries >> np.uint64(plane) & np.uint64(1))
            for plane in (bit, bit + 1)
        )
        half_sum = low ^ high
        counter[0], carry = counter[0] ^ half_sum, (low & high) | (
            counter[0] & half_sum
        )
        for digit in range(1, width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        overflow |= carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            is_active = overflow != _ALL_LANES
            queries, blocks, overflow, active_idx, *counter = (
                arr[is_active]
                for arr in (queries, blocks, overflow, active_idx, *counter)
            )
            if not len(active_idx):
                break
    return active_idx, ~overflow
