"""Test greedy tiling against a cubic-time search, and corpus matching against all-pairs tiling."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from freshet.llm.tiling import Unmarked, greedy_tiles
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                pairs = enumerate(
                    zip([*item[item_start:], None], [*text[text_start:], None])
                )
                length = next(n for n, (a, b) in pairs if a is None or a != b)
                best = (item_start, text_start, length) if length > best[2] else best
        item_start, text_start, length = best
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(best)


@settings(max_examples=400)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_tiles_are_marked_longest_first(item, text, min_match):
    sequences = (
        Unmarked(np.array(words, np.uint64), np.arange(len(words)))
        for words in (item, text)
    )
    assert greedy_tiles(*sequences, min_match) == reference_tiles(item, text, min_match)


def test_candidate_filter_and_frequent_seeds_cause_no_false_negatives(spark):
    rng = random.Random(1)
    template = "which of the following statements is true".split()
    items = [
        template + random_text(seed, rng.randint(1, 16)).split() for seed in range(14)
    ]
    texts = []
    for _ in range(40):
        item_offsets = [
            (item, rng.randrange(len(item))) for item in rng.sample(items, 2) * 2
        ]
        spans = [
            item[start : start + rng.randint(3, 12)] for item, start in item_offsets
        ]
        texts.append(
            [word for span in (*spans, template[rng.randrange(3) :]) for word in span]
        )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(item, text, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected[doc_id, item_id] = coverage, tiles

    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    rows = find_benchmark_matches(
        documents(spark, list(map(" ".join, texts))), benchmark_df
    ).collect()
    assert {
        (row.doc_id, row.item_id): (row.coverage, row.tiles) for row in rows
    } == expected
    assert len(texts) < len(rows) == len(expected) < len(texts) * len(items) / 2


def test_flags_reordered_and_reformatted_items_but_not_edge_case_rows(spark):
    words = random_text(1, 30).split()
    item = " ".join(words)
    filler = random_text(2, 200_000)
    reordered = " and then ".join(
        " ".join(words[start : start + 10]) for start in (20, 0, 10)
    )
    chinese = "下列哪一项是正确的答案呢"
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (1, f"{filler} {item}"),
        (2, reordered),
        (2, reordered),
        (3, "“" + "—".join(words).upper() + "”"),
        (4, " ".join(words[:15])),
        (5, " ".join(words[:14] * 50)),
        (6, f"问题：{chinese}？"),
        (None, item),
    ]
    items = [
        (1, item),
        (1, item),
        (7, item),
        (2, None),
        (3, "one"),
        (4, chinese),
        (None, item),
    ]
    corpus_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    flags = flag_contaminated(corpus_df, benchmark_df).collect()
    assert sorted(row for row in flags if row.contaminated) == [
        (1, True, 2, 1, 1.0, 1),
        (2, True, 2, 1, 1.0, 3),
        (2, True, 2, 1, 1.0, 3),
        (3, True, 2, 1, 1.0, 1),
        (4, True, 2, 1, 0.5, 1),
        (6, True, 1, 4, 1.0, 1),
    ]
    assert len(flags) == len(rows) and (5, False, 0, None, 0.0, 0) in flags
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        None,
        5,
        *range(100, 100 + len(EDGE_CASE_TEXTS)),
    }


def test_handles_empty_corpus_or_benchmark(spark):
    nonempty_df = documents(spark, [random_text(1, 9)])
    empty_df = documents(spark, [])
    assert (
        flag_contaminated(empty_df, nonempty_df.toDF("item_id", "text")).collect() == []
    )
    assert (
        not flag_contaminated(nonempty_df, empty_df.toDF("item_id", "text"))
        .first()
        .contaminated
    )
