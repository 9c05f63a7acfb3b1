"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from freshet.llm.batches import lengths_to_offsets, parent_indices

LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_LANES_BELOW = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 2**14


def find_component_roots(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Fingerprints `i < j < ends[i]` share an edge if their Hamming distance is at most `radius`.
    Edges are merged incrementally with union-find, so memory does not grow with the edge count.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs `i < j < ends[i]` within Hamming distance `radius`."""
    planes = bit_planes(fingerprints)
    next_indices = np.arange(1, len(fingerprints) + 1)
    first_block = next_indices // LANES
    block_counts = np.where(
        next_indices < ends, (ends - 1) // LANES - first_block + 1, 0
    )
    batch_size = max(_BLOCKS_PER_BATCH // block_counts.max(initial=1), 1)
    for start in range(0, len(fingerprints), batch_size):
        offsets = lengths_to_offsets(block_counts[start : start + batch_size])
        batch_rows = parent_indices(offsets)
        rows = start + batch_rows
        blocks = first_block[rows] + np.arange(len(rows)) - offsets[batch_rows]
        bounds = np.clip(
            np.stack([next_indices[rows], ends[rows]]) - blocks * LANES, 0, LANES
        )
        lane_masks = _LANES_BELOW[bounds[1]] & ~_LANES_BELOW[bounds[0]]
        matches, lanes = _lanes_within_radius(
            fingerprints[rows], planes, blocks, lane_masks, radius
        )
        yield rows[matches], blocks[matches] * LANES + lanes


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: `planes[bit, block]` packs that bit of 64 fingerprints."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _lanes_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    wanted: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and lane indices of matches within `radius` in each query's block.

    `wanted` is a bitmask of the lanes to compare. Each lane counts its differing bits in
    `counter_bits`, one word per binary digit. The counter is biased so that it overflows, clearing
    the lane from `wanted`, exactly when the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * (bias >> n & 1)) for n in range(width)
    ]
    query_indices = np.arange(len(queries))
    for bit in range(0, LANES, 2):
        diff_a, diff_b = (
            planes[n][blocks] ^ (queries >> n & 1) * _ALL_LANES for n in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once, leaving a single carry to propagate.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for n in range(1, width):
            counter_bits[n], carry = counter_bits[n] ^ carry, counter_bits[n] & carry
        wanted = wanted & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(wanted)
            query_indices, queries, blocks, wanted, *counter_bits = (
                values[active]
                for values in (query_indices, queries, blocks, wanted, *counter_bits)
            )
            if not len(query_indices):
                break
    matches, lanes = np.nonzero(_unpack_bits(wanted))
    return query_indices[matches], lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )
