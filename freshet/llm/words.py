"""Word splitting with dictionary encoding, so each distinct word is processed once per batch."""

import string
from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from freshet.llm.batches import (
    bytes_isin,
    to_binary_array,
    flatten_bytes,
    concat_parts,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Must be odd to have an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_LETTERS = string.ascii_letters.encode()
# Punctuation that neither starts a contraction nor appears inside a special token.
_PUNCTUATION = b'!"#$%&()*,.:;?@'
# Two symbols in the accented letter range, and the capital whose lowercase ends in a combining mark.
_NOT_LETTERS = "×÷İ"
_WORD_BYTES = _LETTERS + string.digits.encode() + bytes(range(0x80, 0x100))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, also_inside: str = "") -> Words:
    """Split texts into lowercase alphanumeric words; each Chinese or Japanese character is a word."""
    texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = bytes_isin(data, _WORD_BYTES + also_inside.encode())
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return _dictionary_encode(
        to_binary_array(data[is_word_byte], lengths_to_offsets(lengths)),
        np.searchsorted(starts, offsets),
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Rabin-Karp rolling hash of each window of `length` hashes, in O(1) per window."""
    if len(hashes) < length:
        return hashes[:0]
    powers = np.cumprod(np.full(len(hashes), HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) - length + 1, pow(HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers


class WordwiseEncoder:
    """Encodes texts as token ids with a per-word cache, calling `encode` only for cache misses.

    Texts are split before a space adjacent to a Latin letter or visible ASCII character, before a
    newline that follows one, and between a Latin letter and common punctuation. Byte-level and
    word-level BPE also split at these boundaries, so the ids match those of the full text.

    `encode` returns each word's ids packed as `TOKEN_ID_DTYPE` bytes. When the cache exceeds
    `capacity` words, the newer half is evicted, because frequent words tend to appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 2**20
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        pretokens = _pretokenize(texts)
        words = pretokens.vocabulary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, words))
        miss_indices = [index for index, word_ids in enumerate(ids) if word_ids is None]
        new_words = words[miss_indices].tolist()
        for index, word, word_ids in zip(
            miss_indices, new_words, self._encode(new_words)
        ):
            ids[index] = self._known[word] = word_ids
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        return concat_parts(
            pa.array(ids, pa.large_binary()), pretokens.codes, pretokens.offsets
        )


def _pretokenize(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    is_letter = _latin_letter_mask(data)
    is_space = data == ord(" ")
    is_visible = is_letter | (data > 0x20) & (data < 0x7F)
    next_is_visible = np.append(is_visible[1:], [False, False])
    # The last byte of a text must not look ahead into the next text.
    next_is_visible[offsets - 1] = False
    is_boundary = np.append(is_space & next_is_visible[: len(data)], True)
    is_boundary[1:-1] |= (is_space | (data == ord("\n")))[1:] & is_visible[:-1]
    is_boundary[1:-1] |= bytes_isin(data, _PUNCTUATION)[1:] & is_letter[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _latin_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that encode ASCII letters or letters from U+00C0 to U+027F."""
    is_letter = bytes_isin(data, _LETTERS).copy()
    lead_positions = np.flatnonzero(bytes_isin(data, bytes(range(0xC3, 0xCA))))
    for first, second in map(str.encode, _NOT_LETTERS):
        lead_positions = lead_positions[
            (data[lead_positions] != first) | (data[lead_positions + 1] != second)
        ]
    is_letter[lead_positions] = is_letter[lead_positions + 1] = True
    return is_letter


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.view(pa.large_string()).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
