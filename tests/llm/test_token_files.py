"""Test addressable codes and token files with round trips and against reference tokenizer output."""

import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freshet.llm.addressable_codes import access, find_optimal_widths, decode, encode
from freshet.llm.batches import BATCH_BYTES_CONFIG_KEY
from freshet.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_file
from freshet.llm.token_files import read_token_files, read_tokens_at, write_token_files
from freshet.llm.words import WordwiseEncoder
from freshet.session import temporary_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

SMALL_FILE_SETTINGS = {
    BATCH_BYTES_CONFIG_KEY: "3000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t  .,'aAsΣé́İ7-日", "'ll", "<|endoftext|>"]), max_size=12
).map("".join)


class ReadCountingArray:
    def __init__(self, words: np.ndarray):
        self.words, self.read = words, 0

    def __getitem__(self, index):
        self.read += self.words[index].size
        return self.words[index]


def skewed_values(count: int, max_bits: int) -> np.ndarray:
    return (2 ** (np.random.default_rng(1).random(count) ** 3 * max_bits) - 1).astype(
        np.uint32
    )


@pytest.mark.parametrize("count", [0, 1, 31, 256, 257, 5000])
@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1, 5, 13, 13], [31, 1]])
def test_values_round_trip_via_decode_and_random_access(count, widths):
    values = skewed_values(count, 32)
    encoded = encode(values, widths)
    positions = np.random.default_rng(2).permutation(count)
    assert np.array_equal(decode(encoded), values)
    assert np.array_equal(access(encoded, positions), values[positions])


def test_encoding_is_compact_and_random_access_reads_few_words():
    values = skewed_values(1_000_000, 16)
    encoded = ReadCountingArray(encode(values))
    assert len(find_optimal_widths(values)) > 1
    assert len(encoded.words) < min(
        len(encode(values, widths)) for widths in ([16], [8, 8], [4] * 4)
    )
    assert (
        access(encoded, np.array([values.argmax()])) == values.max()
        and encoded.read < 100
    )
    with pytest.raises(IndexError):
        access(encoded, np.array([len(values)]))
    with pytest.raises(ValueError):
        encode(values, [4, 4])


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_wordwise_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(name))

    def encode_packed(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    small_cache_encoder = WordwiseEncoder(encode_packed, capacity=50)

    @settings(max_examples=400)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
    def assert_encodings_match(texts):
        assert small_cache_encoder(
            pa.array(texts, pa.string())
        ).to_pylist() == encode_packed(texts)

    assert_encodings_match()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_store_corpus_in_sorted_order(spark, tmp_path, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed * 5) for seed in range(60)),
        random_text(99, 30_000),
    ]
    rows = [((n * 37) % 101 - 20, text) for n, text in enumerate(texts)]
    rows += [rows[9], (rows[9][0], "another text"), (2**62, "far")]
    docs_df = with_clashing_columns(
        spark.createDataFrame([*rows, (None, "no id")], DOCUMENT_SCHEMA)
    )
    path = str(tmp_path / "token files")
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER_FILE)
    with temporary_settings(spark, SMALL_FILE_SETTINGS):
        write_token_files(docs_df, path, tokenizer_path, end_id=2, by_word=by_word)
    # Simulate an orphaned part file left by a lost executor.
    first_file, *other_files = (tmp_path / "token files").glob("*.dac")
    shutil.copy(first_file, first_file.with_name("part-000000-lost.dac"))

    tokenizer, token_stream, expected = Tokenizer.from_file(tokenizer_path), [], []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        other_files
        and read_token_files(spark, path).orderBy("start").collect() == expected
    )

    valid_positions = [*range(0, len(token_stream), 97), 0, len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [(n,) for n in (*valid_positions, -1, len(token_stream), None)], "position long"
    )
    assert sorted(read_tokens_at(positions_df, path).collect()) == sorted(
        (n, token_stream[n]) for n in valid_positions
    )


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_file(WORD_TOKENIZER_FILE),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
