"""Test each stage of the corpus pipeline. All texts, insults and credentials are synthetic."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

import corpus_pipeline
from freshet.llm.bpe import decode_ids
from freshet.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_file
from freshet.llm.secrets import MASK
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
    with_clashing_columns,
)

BENCHMARK_WORDS = random_text(-1, 40).split()
CLEAN_TEXTS = {n: random_text(n + 10, 400) for n in range(90)}
TEXT_WITH_SECRET = (
    f"{random_text(500, 60)} password = made-up-value-1 {random_text(501, 60)}"
)


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 400).split() + rng.choices(
        ["idiot", "moron", "scum", "loser"], k=6
    )
    return " ".join(rng.sample(words, len(words)))


# Documents that each stage must remove, in stage order.
INJECTED_TEXTS = [
    {n: make_toxic_text(n) for n in range(100, 130)},
    {200: CLEAN_TEXTS[3], 201: CLEAN_TEXTS[4].upper(), 202: f"{CLEAN_TEXTS[5]} more"},
    {
        300: " ".join([random_text(300, 90), *BENCHMARK_WORDS]),
        301: " ".join(
            [*BENCHMARK_WORDS[20:], random_text(301, 9), *BENCHMARK_WORDS[:20]]
        ),
    },
    {},
    {},
]


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    columns = {"lang": lit("en"), "source": lit(None).cast("string")}
    n_chars = length("text").cast("bigint")
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        columns | {"n_chars": n_chars}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS.items(),
        (400, TEXT_WITH_SECRET),
        *(row for stage in INJECTED_TEXTS for row in stage.items()),
    ]
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id in (*CLEAN_TEXTS, *INJECTED_TEXTS[0])
    ]
    tables = {
        "documents": make_documents_df(spark, texts),
        "labels": spark.createDataFrame(
            [*labels, (400, None)], "doc_id bigint, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, " ".join(BENCHMARK_WORDS)), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_stages(spark, docs_df: DataFrame, folder: str, output_dir) -> list[DataFrame]:
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{output_dir}/{name}")
        stage_dfs.append(docs_df := spark.read.parquet(f"{output_dir}/{name}"))
    return stage_dfs


def test_each_stage_removes_only_its_target_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = set(collect_by_doc_id(docs_df, "text"))
    stage_dfs = run_stages(spark, docs_df, folder, tmp_path)
    for injected, stage_df in zip(INJECTED_TEXTS, stage_dfs, strict=True):
        expected_ids -= injected.keys()
        assert sorted(
            row.doc_id for row in stage_df.select("doc_id").collect()
        ) == sorted(expected_ids)
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])


def test_tokens_decode_to_clean_texts_with_secrets_redacted(spark, folder):
    decoded_df = decode_ids(
        corpus_pipeline.run(spark, folder), resolve_tokenizer_file(BYTE_RANKS_FILE)
    )
    rows = decoded_df.collect()
    expected = CLEAN_TEXTS | {400: TEXT_WITH_SECRET.replace("made-up-value-1", MASK)}
    assert {row.doc_id: bytes(row.decoded).decode() for row in rows} == expected
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in rows
    )


def test_all_stages_handle_edge_case_rows(spark, folder, tmp_path):
    long_text = random_text(7, 200_000)
    duplicate_row = (2000, random_text(8, 50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        (1500, long_text),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    *filtered_dfs, tokens_df = run_stages(spark, docs_df, folder, tmp_path)
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in filtered_dfs)
    # The empty and whitespace-only texts count as duplicates of the null text.
    expected = [row for row in rows[:-1] if row[0] not in (1001, 1002)]
    actual = tokens_df.select("doc_id", "text", "score").collect()
    assert len(actual) == len(expected)
    assert {tuple(row) for row in actual} == {(*row, "mine") for row in expected}
    assert collect_by_doc_id(tokens_df, "token_ids")[1000] == []


def test_empty_input_produces_empty_output(spark, folder, tmp_path):
    stage_dfs = run_stages(spark, make_documents_df(spark, []), folder, tmp_path)
    assert all(stage_df.isEmpty() for stage_df in stage_dfs)
