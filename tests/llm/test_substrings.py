"""Test chunking against a bytewise loop and passage deduplication against a sequential reference."""

import random
from itertools import groupby, pairwise

import numpy as np

from freshet.llm.batches import BATCH_BYTES_CONFIG_KEY
from freshet.llm.chunking import GEAR, Chunker, gear_hashes
from freshet.llm.substrings import MIN_PASSAGE_BYTES, remove_repeated_passages
from freshet.session import temporary_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)


def chunks(text: str) -> list[str]:
    raw = text.encode()
    bounds = Chunker().bounds(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    return [raw[start:end].decode() for start, end in pairwise(bounds)]


def reference_deduplicate(texts: list[str]) -> list[str]:
    seen, deduped_texts = set(), []
    for text in texts:
        flagged_chunks = []
        for chunk in chunks(text):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = groupby(flagged_chunks, key=lambda entry: entry[0])
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in runs
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < MIN_PASSAGE_BYTES
        ]
        deduped_texts.append("".join(retained_runs))
    return deduped_texts


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random.Random(1).randbytes(500)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_bounded_and_stable_after_insertion():
    cjk_text = "".join(
        map(chr, random.Random(2).choices(range(0x4E00, 0x9000), k=4000))
    )
    for text in (random_text(1, 2000), cjk_text):
        before, after = chunks(text), chunks(f"{text[:700]}inserted{text[700:]}")
        assert "".join(before) == text and len(before) > 100
        assert all(24 <= len(chunk.encode()) <= 80 for chunk in before[:-1])
        assert len(set(before) - set(after)) <= 3


def test_high_recall_for_fifty_word_duplicates_at_varying_offsets():
    passages = [random_text(seed, 51) for seed in range(300)]
    texts = [
        f"{random_text(-n - 999, n % 40)} {passages[n % 300]} {n}" for n in range(600)
    ]
    changed = [old != new for old, new in zip(texts, reference_deduplicate(texts))]
    assert not any(changed[:300]) and sum(changed[300:]) >= 297


def test_deduplicates_passage_of_one_repeated_word():
    for seed in range(100):
        passage = f"{random_text(seed, 2).replace(' ', 'é')} " * 51
        first, second = (
            f"{random_text(n, n)} {passage}{random_text(-n, n)}" for n in (7, 12)
        )
        assert (
            len(reference_deduplicate([first, second])[1])
            < len(second) - len(passage) / 2
        )


def test_deduplication_matches_reference_across_batch_sizes(spark):
    rng = random.Random(3)
    passages = [random_text(seed, 80) + " é😀" for seed in range(1000, 1006)]
    texts = [
        " ".join(
            [
                random_text(n, 30),
                *rng.choices(passages, k=n % 3),
                random_text(n + 100, n % 7),
            ]
        )
        for n in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], texts[0], "again and " * 100_000]
    expected = dict(enumerate(reference_deduplicate(texts)))
    for batch_bytes in ("2000", "4000000"):
        with temporary_settings(spark, {BATCH_BYTES_CONFIG_KEY: batch_bytes}):
            rows = remove_repeated_passages(
                documents(spark, texts).repartition(3)
            ).collect()
        assert {row.doc_id: row.text for row in rows} == expected
    for row in rows:
        original = texts[row.doc_id]
        bounds = [
            0,
            *(bound for span in row.removed_spans for bound in span),
            len(original),
        ]
        assert (
            "".join(
                original[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            == row.text
        )
        assert row.removed_chars == len(original) - len(row.text)


def test_handles_edge_case_rows(spark):
    text = random_text(1, 60)
    other_text = random_text(2, 60)
    rows = [(1, text), (1, text), (2, text), (2, other_text), (3, None), (None, text)]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_spans", "removed_chars"]
    assert deduped_df.select("doc_id", "text", "removed_chars").sort(
        "doc_id", "text"
    ).collect() == [
        (None, text, 0),
        (1, text, 0),
        (1, text, 0),
        (2, "", len(text)),
        (2, other_text, 0),
        (3, None, 0),
    ]
    assert (
        collect_by_doc_id(remove_repeated_passages(documents(spark, [])), "text") == {}
    )
