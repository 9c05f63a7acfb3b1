"""Content-defined chunking of texts with a gear rolling hash."""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from freshet.llm.batches import bytes_isin

# The hash is 16 bits wide, so each byte is shifted out after 16 more bytes.
WINDOW = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

_WHITE_SPACE = b" \t\n\v\f\r"
_DOUBLINGS = (1, 2, 4, 8)


@dataclass(frozen=True)
class Chunker:
    """Splits text where the rolling hash of the last `WINDOW` bytes is below a threshold.

    Boundaries therefore depend on content rather than position. Once a chunk reaches `min_bytes`,
    each whitespace character ends it with probability `1 / words_per_cut`. In text without
    whitespace, each character does so with probability `1 / characters_per_cut`. If no cut point
    occurs within `max_bytes`, as in repetitive text, the chunk ends at the minimum hash. Multi-byte
    characters are never split.
    """

    min_bytes: int = 24
    max_bytes: int = 80
    words_per_cut: int = 4
    characters_per_cut: int = 16

    def __post_init__(self) -> None:
        # Any four consecutive bytes of UTF-8 include a character boundary to cut at.
        if not WINDOW <= self.min_bytes <= self.max_bytes - 3:
            raise ValueError(
                f"Chunk sizes must satisfy {WINDOW} <= min_bytes <= max_bytes - 3"
            )

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return the chunk boundary offsets for the UTF-8 texts in `data`."""
        is_char_end = np.append((data[1:] & 0xC0) != 0x80, True)[: len(data)]
        hashes = np.where(is_char_end, gear_hashes(data), np.int32(2**16))
        cut_points = [
            *self._natural_cuts(data, hashes).tolist(),
            len(data) + self.min_bytes,
        ]
        bounds = [0]
        for start, text_end in pairwise(offsets.tolist()):
            while start < text_end:
                min_end = start + self.min_bytes
                max_end = start + self.max_bytes
                start = min(cut_points[bisect_left(cut_points, min_end)], text_end)
                if start > max_end:
                    start = min_end + int(hashes[min_end - 1 : max_end].argmin())
                bounds.append(start)
        return bounds

    def _natural_cuts(self, data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        is_space = bytes_isin(data, _WHITE_SPACE)
        window_has_space = is_space.copy()
        for step in _DOUBLINGS:
            window_has_space[step:] = window_has_space[step:] | window_has_space[:-step]
        is_word_cut = is_space & (hashes < 2**16 // self.words_per_cut)
        is_char_cut = ~window_has_space & (hashes < 2**16 // self.characters_per_cut)
        return np.flatnonzero(is_word_cut | is_char_cut) + 1


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + GEAR[byte]` at every byte.

    Each vectorized pass doubles the number of bytes that each hash covers.
    """
    hashes = GEAR[data]
    for step in _DOUBLINGS:
        hashes[step:] += hashes[:-step] << step
    return hashes
