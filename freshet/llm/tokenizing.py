"""Batch tokenization into packed token ids, using a serialized `tokenizers` definition."""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product
from struct import pack

import pyarrow as pa
from tokenizers import Tokenizer

from freshet.llm.words import WordwiseEncoder

# A plain word has only Latin, Greek or Cyrillic letters, after an optional space or newline.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_WORD_PREFIXES = " \n"


def load_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder from texts to packed token ids, without special tokens or truncation."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        return WordwiseEncoder(
            partial(_encode_packed_ids, tokenizer, build_char_translation(tokenizer))
        )
    return lambda texts: pa.array(
        _encode_packed_ids(tokenizer, {}, texts.to_pylist()), pa.large_binary()
    )


def build_char_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the characters of plain words to their normalized, pre-tokenized form.

    Normalization and pre-tokenization cost several times as much as the merge step, so words made
    of these characters are passed directly to the model. A character is included only if it is not
    split from its neighbors and its translation does not depend on context. The table is empty if
    an added token could match a word.
    """

    def pretokenize(word: str) -> list[str]:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )

    def translation_matches(*words: str) -> bool:
        return all(pretokenize(word) == [word.translate(translation)] for word in words)

    translation = {ord(letter): "".join(pretokenize(letter)) for letter in _LETTERS}
    for prefix in _WORD_PREFIXES:
        translation[ord(prefix)] = "".join(pretokenize(f"{prefix}a")).removesuffix(
            translation[ord("a")]
        )
    added_tokens = (
        "".join(t.content.split())
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    bigrams = map("".join, product(string.ascii_letters, repeat=2))
    if any(
        not token.strip(_LETTERS) for token in added_tokens
    ) or not translation_matches(*bigrams, "ab" * 999):
        return {}
    letters = [
        c for c in _LETTERS if translation_matches(f"a{c}{c}a", f"A{c}", f"{c}A")
    ]
    prefixes = [
        prefix
        for prefix in _WORD_PREFIXES
        if translation_matches(*(prefix + c for c in letters))
    ]
    return {ord(char): translation[ord(char)] for char in letters + prefixes}


def _encode_packed_ids(
    tokenizer: Tokenizer, spelling: dict[int, str], texts: list[str]
) -> Iterator[bytes]:
    prefixes, letters = (
        [c for c in chars if ord(c) in spelling] for chars in (_WORD_PREFIXES, _LETTERS)
    )
    is_plain_word = (
        letters
        and re.compile(f"(?:{'|'.join(prefixes)})?[{''.join(letters)}]+").fullmatch
    )
    tokenize_word = tokenizer.model.tokenize
    encode_batch = tokenizer.encode_batch_fast
    for text in texts:
        if is_plain_word and is_plain_word(text):
            ids = [token.id for token in tokenize_word(text.translate(spelling))]
        else:
            ids = encode_batch([text], add_special_tokens=False)[0].ids
        yield pack(f"<{len(ids)}I", *ids)
