"""Compare wordwise encoding with full-text encoding by the tokenizers library."""

import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from freshet.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_file
from freshet.llm.tokenizing import load_encoder, build_char_translation
from freshet.llm.words import TOKEN_ID_DTYPE
from tests.llm.corpus import EDGE_CASE_TEXTS


def assert_same_ids(tokenizer: Tokenizer, texts: list[str]) -> None:
    packed_ids = load_encoder(tokenizer.to_str(), by_word=True)(
        pa.array(texts)
    ).to_pylist()
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids] == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize(
    "name, spelled", [(WORD_TOKENIZER_FILE, "ab"), ("byte_bpe_50k.json", "ĠAb")]
)
def test_plain_word_fast_path_matches_tokenizer(
    data_root: Path, name: str, spelled: str
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(name))
    assert " Ab".translate(build_char_translation(tokenizer)) == spelled
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].drop_null()
    characters = [*map(chr, range(0x530)), *string.printable * 3, *" \n×÷'s" * 60]
    mixed_text = "".join(random.Random(1).choices(characters, k=100_000))
    assert_same_ids(
        tokenizer, [*texts.to_pylist(), *EDGE_CASE_TEXTS[1:], "Long" * 2000, mixed_text]
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_alphabetic_characters_at_word_boundaries(name: str):
    templates = ("a{0}. {0}!{0}", "{0} \n{0}\n  {0}'s", " a{0}a {0}\u0301,")
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x530)
        for template in templates
    ]
    assert_same_ids(Tokenizer.from_file(resolve_tokenizer_file(name)), texts)


def test_fast_path_is_disabled_when_tokenizer_splits_plain_words():
    case_splitting, with_added_token = (
        Tokenizer.from_file(resolve_tokenizer_file(WORD_TOKENIZER_FILE))
        for _ in range(2)
    )
    case_splitting.normalizer = None
    case_splitting.pre_tokenizer = pre_tokenizers.Split(
        Regex("[A-Z]?[a-z]+"), "removed", invert=True
    )
    with_added_token.add_tokens(["mel"])
    for tokenizer in (case_splitting, with_added_token):
        assert not build_char_translation(tokenizer)
        assert_same_ids(tokenizer, ["a camelCase word"])
