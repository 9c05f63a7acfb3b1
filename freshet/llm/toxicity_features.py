"""Vectorized extraction of dense toxicity features from batches of texts."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from freshet.llm.batches import bytes_isin, flatten_bytes, to_list_array, parent_indices
from freshet.llm.words import Words, split_words, window_hashes

# Common abusive English words, matched regardless of the training labels. Callers can override them.
WORD_LISTS = {
    "insults": """
        buffoon clown coward creep cretin degenerate dimwit disgusting dumb dumbass fool freak
        halfwit idiot idiotic idiots imbecile incompetent jerk loser losers lowlife moron moronic
        morons nitwit parasite pathetic scum scumbag stupid trash ugly useless vermin worthless
    """.split(),
    "profanity": """
        arse arsehole asshole bastard bitch bollocks bullshit crap damn dickhead fuck fucked fucker
        fucking goddamn jackass motherfucker piss prick shit shitty stfu twat wanker
    """.split(),
    "threats": "choke destroy hate hurt kill murder punch shoot stab strangle torture".split(),
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    u ur you your yours yourself yourselves toi tu vos votre vous
    dein deine dich dir du euch tú tus usted ustedes vosotros
""".split()
# Maps digits and symbols to the letters they replace in obfuscated words.
LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

# A learned term is either a whole word or a prefix of one of these lengths.
STEM_LENGTHS = (5, 7)
# Minimum term weight for each tier of the learned lexicon.
WEIGHT_TIERS = (0.35, 0.5, 0.65, 0.8)
# Maximum distance, in words, at which a pronoun counts as near another word.
PROXIMITY_WINDOW = 5

_MASK_CHARS = "*@$!#"
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[\d*@$!#]+\pL", *(letter * 4 for letter in string.ascii_lowercase)]
)
_REPEATED_LETTERS = regex.compile(r"(\pL)\1{3,}")
_CHARACTER_CLASSES = (string.ascii_uppercase, string.punctuation, "!", "?", "*@$#%&")
_FAMILY_SHINGLE_SIZE = 5


@dataclass(frozen=True)
class Lexicons:
    """Static word lists plus learned `terms` and their per-fold `weights`.

    To prevent label leakage into a training example's features, `weights` has one row per held-out
    fold. The last row is computed from all folds.
    """

    word_lists: Mapping[str, Sequence[str]]
    terms: pa.Array
    weights: np.ndarray


def extract_features(texts: pa.Array, folds: pa.Array, lexicons: Lexicons) -> pa.Array:
    """Return a feature vector for each text, using the row of weights selected by `folds`."""
    words, obfuscated_vocab_mask = _deobfuscate_words(texts)
    text_indices = parent_indices(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    static_hits = [
        _find_word_positions(words, word_list)
        for word_list in lexicons.word_lists.values()
    ]
    learned_hits = list(
        _find_lexicon_hits(words, folds.to_numpy()[text_indices], lexicons)
    )
    features = [np.log(n_words)]
    for hits in (*static_hits, *learned_hits):
        _, unique_indices = np.unique(
            text_indices[hits] << 32 | words.codes[hits], return_index=True
        )
        features += [
            count_per_text(hits) / n_words,
            count_per_text(hits[unique_indices]),
        ]

    abusive = np.unique(
        np.concatenate([*static_hits, learned_hits[len(WEIGHT_TIERS) - 1]])
    )
    pronouns = _find_word_positions(words, SECOND_PERSON)
    distance = _distance_to_nearest(abusive, pronouns, text_indices)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, text_indices[abusive], 1 / (1 + distance))
    features += [
        count_per_text(pronouns) / n_words,
        count_per_text(abusive[distance <= PROXIMITY_WINDOW]),
        proximity,
    ]

    is_obfuscated = obfuscated_vocab_mask[words.codes]
    features += [
        count_per_text(np.flatnonzero(is_obfuscated)) / n_words,
        count_per_text(abusive[is_obfuscated[abusive]]),
    ]
    features += _character_rates(texts)
    return to_list_array(
        np.column_stack(features).ravel(), np.arange(len(texts) + 1) * len(features)
    )


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct candidate lexicon terms (words and stems) in each text."""
    words, _ = _deobfuscate_words(texts)
    terms = pa.concat_arrays(_term_forms(words.vocabulary)).dictionary_encode()
    form_codes = (
        terms.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    codes = form_codes[:, words.codes]
    pairs = np.sort((parent_indices(words.offsets) << 32 | codes)[codes >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_list_array(
        terms.dictionary.take(pairs & (2**32 - 1)).cast(pa.string()), offsets
    )


def families(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash, which near-duplicates usually share, or null if too short."""
    words = split_words(texts)
    shingles = window_hashes(words.hashes(), _FAMILY_SHINGLE_SIZE).view(np.int64)
    spans = (
        (start, end + 1 - _FAMILY_SHINGLE_SIZE)
        for start, end in pairwise(words.offsets)
    )
    return pa.array(
        [shingles[a:b].min() if a < b else None for a, b in spans], pa.int64()
    )


def _deobfuscate_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words with obfuscation like `1d10t` reversed, and a mask of obfuscated vocabulary."""
    words = split_words(texts, also_inside=_MASK_CHARS)
    trimmed = pc.ascii_trim(words.vocabulary, _MASK_CHARS)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    replacements = [
        _REPEATED_LETTERS.sub(r"\1", word.translate(LEETSPEAK_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(replacements, trimmed.type)
    )
    return words._replace(vocabulary=normalized), np.asarray(is_obfuscated)


def _term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their `-`-suffixed stems of each length (null for shorter words)."""
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.less(lengths, n), None, pc.utf8_replace_slice(vocabulary, n, 2**31, "-")
        )
        for n in STEM_LENGTHS
    )
    return [vocabulary, *stems]


def _find_word_positions(words: Words, word_list: Sequence[str]) -> np.ndarray:
    is_listed = pc.is_in(words.vocabulary, pa.array(word_list, words.vocabulary.type))
    return np.flatnonzero(np.asarray(is_listed)[words.codes])


def _find_lexicon_hits(
    words: Words, folds: np.ndarray, lexicons: Lexicons
) -> Iterator[np.ndarray]:
    """Yield the positions of learned lexicon matches for each term form and weight tier."""
    for forms in _term_forms(words.vocabulary):
        term_indices = (
            pc.index_in(forms, lexicons.terms).fill_null(-1).to_numpy()[words.codes]
        )
        positions = np.flatnonzero(term_indices >= 0)
        weights = lexicons.weights[folds[positions], term_indices[positions]]
        yield from (positions[weights >= tier] for tier in WEIGHT_TIERS)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the distance from each position to the nearest of `targets` in the same text."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbors = targets.take([next_indices - 1, next_indices], mode="clip")
    return np.where(
        text_indices[neighbors] == text_indices[positions],
        np.abs(neighbors - positions),
        np.inf,
    ).min(axis=0)


def _character_rates(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(bytes_isin(data, "".join(_CHARACTER_CLASSES).encode()))
    for char_class in _CHARACTER_CLASSES:
        hits = candidates[bytes_isin(data[candidates], char_class.encode())]
        yield np.diff(np.searchsorted(hits, offsets)) / np.maximum(np.diff(offsets), 1)
