"""Tests for the backtracking BPE encoder against tiktoken's merge-based implementation."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from freshet.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_file
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)

TEXTS = st.text() | st.text(" \n\r\t\x1c\x85  .,'aelrstv7é日😀-", max_size=30)


def make_bpe_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encoded(codec: Codec, texts: list[str]) -> list[list[int]]:
    packed = codec.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    ranks = read_ranks(resolve_tokenizer_file(name))
    codec = Codec(ranks)
    reference_encode = make_bpe_encoding(ranks).encode_ordinary

    @settings(max_examples=500)
    @given(st.lists(TEXTS, max_size=4))
    def assert_matches_reference(texts):
        assert encoded(codec, texts) == list(map(reference_encode, texts))

    assert_matches_reference()
    long_pieces = [
        "a" * 30_001,
        " " * 9_999 + "x",
        "=-" * 7_000,
        random_text(1, 9_000).replace(" ", ""),
    ]
    assert encoded(codec, long_pieces) == list(map(reference_encode, long_pieces))


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(candidates, 35)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    assert encoded(Codec(ranks), texts) == list(
        map(make_bpe_encoding(ranks).encode_ordinary, texts)
    )


def test_encodes_and_decodes_dataframes(spark):
    path = resolve_tokenizer_file(BYTE_RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000)]
    df = with_clashing_columns(
        spark.createDataFrame([*enumerate(texts), (3, "one")], DOCUMENT_SCHEMA)
    )
    encoding = make_bpe_encoding(read_ranks(path))
    token_ids = {
        n: encoding.encode_ordinary(text or "") for n, text in enumerate(texts)
    }
    raw_bytes = {n: (text or "").encode() for n, text in enumerate(texts)}

    encoded_df = encode_texts(df, path)
    round_trip_df = round_trip(df, path)
    assert encoded_df.columns == df.columns and encoded_df.count() == len(texts) + 1
    assert collect_by_doc_id(encoded_df, "token_ids") == token_ids
    assert (
        collect_by_doc_id(decode_ids(encoded_df, path), "decoded")
        == collect_by_doc_id(round_trip_df, "decoded")
        == raw_bytes
    )
    assert collect_by_doc_id(round_trip_df, "packed_ids") == {
        n: np.array(token_ids[n], "<u4").tobytes() for n in token_ids
    }
    assert round_trip(documents(spark, []), path).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    path = resolve_tokenizer_file(BYTE_RANKS_FILE)
    lead_byte_id = read_ranks(path)[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [50_256], [10**9]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_doc_id(decode_ids(df.coalesce(1), path), "decoded")
    assert decoded == {0: b"\xc3", 1: b""} | dict.fromkeys(range(2, 7))
