"""Test toxicity features and held-out accuracy. The insults, real and invented, are only test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity
from freshet.llm.toxicity_features import (
    WORD_LISTS,
    Lexicons,
    distinct_terms,
    extract_features,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)

INSULTS = ["grobnik", "snerfle", "blatwurm", "zonkhead", "mürkel"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = random_text(seed, rng.randint(20, 300)).split() + rng.choices(
        INSULTS, k=3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def features(*texts: str) -> np.ndarray:
    lexicons = Lexicons(WORD_LISTS, pa.array([], pa.large_string()), np.empty((1, 0)))
    return np.array(
        extract_features(
            pa.array(texts), pa.array([0] * len(texts)), lexicons
        ).to_pylist()
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [example(n, n % 5 == 0) for n in range(300)]
    # Add near-duplicates of one toxic text. The model must not learn its benign words as toxic.
    texts += [f"{texts[0]} {n}" for n in range(30)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(len(texts))]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1)]
    docs_df = with_clashing_columns(documents(spark, [*texts, None]))
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), word_lists={}, n_trees=5
    )


def test_features_are_independent_of_batching():
    texts = ["", "You", "IDIOT!!!", "are you a l0ser?", *EDGE_CASE_TEXTS[1:]]
    assert np.array_equal(
        features(*texts), np.vstack([features(text) for text in texts])
    )
    assert np.isfinite(features(*texts)).all()


def test_proximity_obfuscation_and_character_rate_features():
    near, far, obfuscated = features(
        "you idiot a b c d e f", "you a b c d e f idiot", "1D10T!! *?"
    )
    assert near[-10:-7].tolist() == [1 / 8, 1, 1 / 2] and far[-10:-7].tolist() == [
        1 / 8,
        0,
        1 / 8,
    ]
    assert obfuscated[1:3].tolist() == [1 / 2, 1]
    assert obfuscated[-7:].tolist() == [1 / 2, 1, 0.2, 0.4, 0.2, 0.1, 0.1]


def test_distinct_terms_returns_words_and_stems():
    terms = distinct_terms(pa.array(["Blatwurms, blatwürm ### a A", ""])).to_pylist()
    stems = ["blatw-", "blatwur-", "blatwür-"]
    assert [sorted(filter(None, row)) for row in terms] == [
        sorted(["a", "blatwurms", "blatwürm", *stems]),
        [],
    ]


def test_lexicon_learns_insults_and_ignores_benign_words_in_near_duplicates(model):
    high_weight_terms = model.lexicons.terms.filter(
        model.lexicons.weights[-1] >= 0.65
    ).to_pylist()
    assert {term for term in high_weight_terms if not term.endswith("-")} == set(
        INSULTS
    )


def test_classifies_held_out_texts(spark, model):
    texts = [example(1000 + n, n % 2 == 0) for n in range(100)]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert (
        sum(
            (score >= THRESHOLD) == (doc_id % 2 == 0)
            for doc_id, score in scores.items()
        )
        >= 98
    )


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    toxic_tail_text = random_text(1, 100_000) + " GR0BNIK sn3rfle zonkhead!!!" * 1000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, toxic_tail_text),
        (50, toxic_tail_text),
        (3, "one"),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    scored_df = model.score(docs_df)
    filtered_df = drop_toxic(docs_df, model)
    scores = collect_by_doc_id(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert scored_df.columns == filtered_df.columns == docs_df.columns
    assert filtered_df.select("doc_id", "text", "score").collect() == [
        (*row, "mine") for row in rows if row[0] != 50
    ]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, ["some text", None])
    fitted_model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_by_doc_id(fitted_model.score(docs_df), "score") == {
        0: expected,
        1: expected,
    }


def test_identical_features_with_conflicting_labels_score_at_base_rate(spark):
    docs_df = documents(spark, ["", None])
    fitted_model = fit_toxicity(
        docs_df, spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA), n_trees=2
    )
    assert collect_by_doc_id(fitted_model.score(docs_df), "score") == {0: 0.5, 1: 0.5}
