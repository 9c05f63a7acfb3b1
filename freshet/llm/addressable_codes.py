"""Directly addressable codes (Brisaboa, Ladra and Navarro): variable-length, with random access.

Level 0 stores the lowest bits of every value, and each later level stores the next bits of the
values that need them. A level's continuation bitmap marks those values, and a value's rank (the
number of set bits before it) is its index in the next level. A rank directory makes rank O(1).

Everything is stored in little-endian 32-bit words: the number of levels, each level's chunk width
and count, then each level's packed chunks, bitmap and directory. The last level has only chunks.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np

WORD = np.dtype("<u4")
WORD_BITS = 32
# Number of bitmap words per rank directory entry.
RANK_WORDS = 8

_RANK_BITS = RANK_WORDS * WORD_BITS


class WordStore(Protocol):
    """In-memory or file-backed words, indexed by a slice or an array of positions."""

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray: ...


class Level(NamedTuple):
    """A level's chunk `width` and `count`, and the word offsets of its sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


def encode(values: np.ndarray, widths: list[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit `values` as words, using the most compact chunk widths by default."""
    values = values.astype(WORD, copy=False)
    widths = widths or find_optimal_widths(values)
    if not int(values.max(initial=0)).bit_length() <= sum(widths) <= WORD_BITS:
        raise ValueError(
            "The chunk widths must hold the largest value, in 32 bits at most"
        )
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack(values & (2**width - 1), width))
        if level < len(widths):
            has_next = values >= 2**width
            padded = np.pad(has_next, (0, -len(values) % _RANK_BITS))
            bitmap = np.packbits(padded, bitorder="little").view(WORD)
            popcounts = np.bitwise_count(bitmap).reshape(-1, RANK_WORDS).sum(axis=1)
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values.compress(has_next) >> width
    return np.concatenate([header, *sections], dtype=WORD, casting="unsafe")


def decode(words: WordStore, start: int = 0) -> np.ndarray:
    """Decode all values of the sequence stored at word offset `start`."""
    high_bits = None
    for level in reversed(list(_read_levels(words, start))):
        values = _unpack(words[level.chunks : level.bitmap], level.width)[: level.count]
        if high_bits is not None:
            bitmap = words[level.bitmap : level.directory].view(np.uint8)
            has_next = np.unpackbits(bitmap, bitorder="little").view(np.bool_)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        high_bits = values
    return high_bits


def access(words: WordStore, positions: np.ndarray, start: int = 0) -> np.ndarray:
    """Decode only the values at `positions`, reading a few words per level for each."""
    levels = list(_read_levels(words, start))
    if ((positions < 0) | (positions >= levels[0].count)).any():
        raise IndexError("A position lies outside the stored values")
    values = np.zeros(len(positions), np.int64)
    pending, shift = np.arange(len(positions)), 0
    for level in levels:
        values[pending] |= (
            _read_bits(words, level.chunks, positions, level.width) << shift
        )
        if level is not levels[-1]:
            has_next = _read_bits(words, level.bitmap, positions, 1) == 1
            pending = pending[has_next]
            positions = _rank(words, level, positions[has_next])
            shift += level.width
    return values.astype(WORD)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size of `values`, by dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 1 / RANK_WORDS
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 2**low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + flag_bits * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _read_levels(words: WordStore, start: int) -> Iterator[Level]:
    chunks_offset = start + 1 + 2 * int(words[start : start + 1][0])
    for width, count in words[start + 1 : chunks_offset].reshape(-1, 2).tolist():
        bitmap_offset = chunks_offset + width * -(-count // WORD_BITS)
        n_entries = -(-count // _RANK_BITS)
        directory_offset = bitmap_offset + n_entries * RANK_WORDS
        yield Level(width, count, chunks_offset, bitmap_offset, directory_offset)
        chunks_offset = directory_offset + n_entries


def _read_bits(
    words: WordStore, offset: int, positions: np.ndarray, width: int
) -> np.ndarray:
    first_bit = positions * width
    low, high = (
        words[offset + bit // WORD_BITS] for bit in (first_bit, first_bit + width - 1)
    )
    combined = high.astype(np.int64) << WORD_BITS | low
    return combined >> first_bit % WORD_BITS & (2**width - 1)


def _rank(words: WordStore, level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position in the level's bitmap."""
    block, bit_offset = np.divmod(positions, _RANK_BITS)
    word_offsets = np.arange(RANK_WORDS)
    bitmap = words[level.bitmap + block[:, None] * RANK_WORDS + word_offsets]
    prefix_mask = (
        1 << np.clip(bit_offset[:, None] - word_offsets * WORD_BITS, 0, WORD_BITS)
    ) - 1
    rank_in_block = np.bitwise_count(bitmap & prefix_mask).sum(axis=1, dtype=np.int64)
    return words[level.directory + block] + rank_in_block


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 chunks into `width` words, vectorized across groups."""
    slots = (
        np.pad(chunks, (0, -len(chunks) % WORD_BITS)).reshape(-1, WORD_BITS).T.copy()
    )
    words = np.zeros((width, slots.shape[1]), WORD)
    for slot, chunk in enumerate(slots):
        word_index, shift = divmod(slot * width, WORD_BITS)
        words[word_index] |= chunk << shift
        if shift + width > WORD_BITS:
            words[word_index + 1] |= chunk >> (WORD_BITS - shift)
    return words.T.ravel()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    slots = np.empty((WORD_BITS, words.shape[1]), WORD)
    for slot in range(WORD_BITS):
        word_index, shift = divmod(slot * width, WORD_BITS)
        slots[slot] = words[word_index] >> shift
        if shift + width > WORD_BITS:
            slots[slot] |= words[word_index + 1] << (WORD_BITS - shift)
    return (slots & (2**width - 1)).T.ravel()
