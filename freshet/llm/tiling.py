"""Greedy string tiling of one benchmark item against one document."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from freshet.llm.words import window_hashes


class Tile(NamedTuple):
    """A match of `length` words between an item and a document, with its start position in each."""

    item_start: int
    doc_start: int
    length: int


class Unmarked(NamedTuple):
    """Hashes of the words still available for tiling, with their positions in ascending order."""

    tokens: np.ndarray
    positions: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of each contiguous run of `length` words."""
        hashes = window_hashes(self.tokens, length)
        distances = self.positions[length - 1 :] - self.positions[: len(hashes)]
        starts = np.flatnonzero(distances == length - 1)
        return starts, hashes[starts]

    def without(self, marked: np.ndarray) -> "Unmarked":
        return Unmarked(self.tokens[~marked], self.positions[~marked])


def greedy_tiles(item: Unmarked, document: Unmarked, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words until none reaches `min_match`.

    Ties go to the earliest position in the item, then in the document. The longest match length is
    found by binary search over rolling Karp-Rabin hashes, which is near linear even on repetitive
    text.
    """
    tiles, max_length = [], len(item.tokens)
    while (
        length := _longest_match_length(item, document, min_match, max_length)
    ) >= min_match:
        new_tiles, item, document = _mark_tiles(item, document, length)
        tiles += new_tiles
        max_length = min(length - 1, len(item.tokens))
    return tiles


def _longest_match_length(
    item: Unmarked, document: Unmarked, min_length: int, max_length: int
) -> int:
    def has_no_match(length: int) -> bool:
        item_hashes = set(item.windows(length)[1].tolist())
        return item_hashes.isdisjoint(document.windows(length)[1].tolist())

    return (
        min_length
        - 1
        + bisect_left(range(min_length, max_length + 1), True, key=has_no_match)
    )


def _mark_tiles(
    item: Unmarked, document: Unmarked, length: int
) -> tuple[list[Tile], Unmarked, Unmarked]:
    """Return the tiles of exactly `length` words and the remaining unmarked words of both texts."""
    starts_by_hash = defaultdict(deque)
    for doc_index, window_hash in zip(
        *(array.tolist() for array in document.windows(length))
    ):
        starts_by_hash[window_hash].append(doc_index)
    item_marked, doc_marked = (
        np.zeros(len(text.tokens), np.bool_) for text in (item, document)
    )
    tiles = []
    for item_index, window_hash in zip(
        *(array.tolist() for array in item.windows(length))
    ):
        item_span = slice(item_index, item_index + length)
        candidates = starts_by_hash[window_hash]
        while candidates and not item_marked[item_index]:
            doc_index = candidates.popleft()
            doc_span = slice(doc_index, doc_index + length)
            # Equal-length tiles cannot overlap without covering an endpoint, so check only those.
            is_unmarked = not (
                doc_marked[doc_index] or doc_marked[doc_index + length - 1]
            )
            if is_unmarked and np.array_equal(
                item.tokens[item_span], document.tokens[doc_span]
            ):
                item_marked[item_span] = doc_marked[doc_span] = True
                starts = int(item.positions[item_index]), int(
                    document.positions[doc_index]
                )
                tiles.append(Tile(*starts, length))
    return tiles, item.without(item_marked), document.without(doc_marked)
