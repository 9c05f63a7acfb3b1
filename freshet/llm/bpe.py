"""Linear-time byte-level BPE using greedy longest match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's bytes gives the same two tokens. The encoder therefore picks the
longest token compatible with the previous one and backtracks if there is none. Only one sequence
can reach a given position, so a position that has failed is never revisited.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.llm.batches import (
    flatten_bytes,
    concat_parts,
    to_list_array,
    lengths_to_offsets,
    broadcast_per_worker,
    sanitized_text,
    with_arrow_column,
)
from freshet.llm.words import TOKEN_ID_DTYPE, WordwiseEncoder
from freshet.session import unique_name

# Pre-tokenization pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 2**19


def encode_texts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize `text` into a `token_ids` array column, matching tiktoken without special tokens.

    Rows are encoded independently. Null or empty text produces an empty array.
    """
    codec = _broadcast_codec(documents, ranks_file)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _unpack_ids(codec.value.encode(texts))

    return with_arrow_column(
        documents, "token_ids", "array<int>", encode_batch, sanitized_text()
    )


def decode_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which may contain partial characters.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    codec = _broadcast_codec(df, ranks_file)
    ids = col("token_ids")
    return with_arrow_column(
        df, "decoded", "binary", lambda ids: codec.value.decode(ids), ids
    )


def round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every text and decode its ids in one pass, adding `packed_ids` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers.
    """
    codec = _broadcast_codec(documents, ranks_file)
    struct_column = unique_name("both")
    field_names = ["packed_ids", "decoded"]

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        packed = codec.value.encode(texts).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, codec.value.decode(_unpack_ids(packed))], field_names
        )

    data_type = "struct<packed_ids binary, decoded binary>"
    df = with_arrow_column(
        documents, struct_column, data_type, round_trip_batch, sanitized_text()
    )
    return df.withColumns(
        {name: col(struct_column)[name] for name in field_names}
    ).drop(struct_column)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    fields = Path(ranks_file).read_bytes().split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class Codec:
    """BPE encoder and decoder. Tokens are stored as Latin-1 strings, one character per byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            self._matcher.add_word(token, token)
        self._matcher.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._by_word = WordwiseEncoder(partial(map, self._encode_word))

        id_to_token = {rank: token for token, rank in ranks.items()}
        # The extra null entry at the end is the sentinel for unknown ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into token ids packed as `TOKEN_ID_DTYPE`."""
        return self._by_word(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        missing = np.flatnonzero(np.asarray(self._tokens.is_null())[ids])
        is_invalid = np.asarray(id_lists.is_null()) | (
            np.diff(np.searchsorted(missing, offsets)) > 0
        )
        return pc.if_else(
            is_invalid, None, concat_parts(self._tokens, ids, offsets).cast(pa.binary())
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a single `SPLIT_PATTERN` match into token ids."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_match = [""] * (len(text) + 1)
        for last_index, token in self._matcher.iter(text):
            longest_match[last_index + 1 - len(token)] = token

        tokens, failed_positions = [""], set()
        position, token = 0, longest_match[0]
        while position < len(text):
            end = position + len(token)
            if not token:
                failed_positions.add(position)
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif end not in failed_positions and self._compatible(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = self._shorter[token]
        return [self._ranks[token] for token in tokens[1:]]

    def _encode_word(self, word: str) -> bytes:
        ids = [
            rank
            for piece in self._split(word)
            for rank in self.encode_piece(piece.encode())
        ]
        return pack(f"<{len(ids)}I", *ids)

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self._ranks:
            text = text[:-1]
        return text

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` reproduces the same tokens. `left` may be empty."""
        get_rank = self._ranks.get
        parts = list(left + right)
        ranks = [get_rank(first + second, inf) for first, second in pairwise(parts)]
        while (min_rank := min(ranks, default=inf)) < inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return parts == ([left, right] if left else [right])


def _broadcast_codec(df: DataFrame, ranks_file: str) -> Broadcast:
    return broadcast_per_worker(df.sparkSession, partial(Codec, read_ranks(ranks_file)))


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    return to_list_array(data.view("<i4"), offsets // TOKEN_ID_DTYPE.itemsize)
