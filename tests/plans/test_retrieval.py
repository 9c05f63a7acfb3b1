"""Tests for document loading, embedding and search. All texts are synthetic."""

import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from freshet import Source
from freshet.operators.embedding import embed, hashed_words, texts_per_call
from freshet.plans.retrieval import jobs, queries
from freshet.sinks.folders import KeyedTable, VersionedTable
from tests.support import assert_rows_equal, messages


def test_folder_load_preserves_content_and_upserts_only_changed_files(spark, site):
    folder = Path(site.path("my [docs]"))
    files = {
        "a.mdx": 'one\r\n"two" \n',
        "deep/er/b c%20é.mdx": "文\n\n",
        "same.mdx": "文\n\n",
    }
    files |= {"_partial.mdx": "b", "_snippets/c.mdx": "c", ".h/d.mdx": "d", "e.mdx": ""}
    files |= {"folder.mdx/a:b.mdx": "f", "k=v/g.mdx": "g"}

    def write_and_load():
        for name, content in (files | {"index.txt": "ignored"}).items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content.encode())
        return jobs.load_document_folder(Source(spark, str(folder)), site.path("table"))

    assert_rows_equal(write_and_load(), files.items())
    files |= {"a.mdx": "changed", "new.mdx": "new"}
    assert_rows_equal(write_and_load(), files.items())
    assert KeyedTable(spark, site.path("table"), ["file_name"]).written(1).count() == 2


def test_index_query_reflects_latest_file_contents(spark, site):
    folder = Path(site.input)
    folder.mkdir()

    def index_and_query(**files: str):
        for name, content in files.items():
            (folder / f"{name}.mdx").write_text(content)
        jobs.index_document_folder(
            site.source, site.path("index"), site.path("progress")
        )
        return jobs.query_index(
            Source(spark, site.path("index")), ["Join streams?"], hits=1
        ).first()

    result = index_and_query(
        joins="join streams", sinks="write tables", windows="group streams by time"
    )
    assert (
        result.context
        == "Document: joins.mdx\nContent: join streams\nRelevance: 1.0000"
    )
    assert index_and_query(joins="moved elsewhere").doc_ids == ["windows.mdx"]


def test_similar_documents_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(*Source(spark, data_dir).table("embeddings").collect())
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = np.argsort(-(unit_vectors @ unit_vectors.T), axis=1)[:, 1:11]
    expected = {
        (ids[row], ids[column])
        for row, columns in enumerate(neighbors)
        for column in columns
    }
    actual = set(
        queries.similar_documents(spark, data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual & expected) >= 0.85 * len(expected)


def test_embeds_each_distinct_text_once_with_up_to_three_attempts(
    spark, site, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def count_attempts() -> Counter:
        return Counter(file.name.partition("-")[0] for file in calls_dir.iterdir())

    def model(texts: list[str]) -> list[list[float]]:
        for text in texts:
            (calls_dir / f"{text}-{uuid.uuid4().hex}").touch()
            if text == "broken" or (text == "flaky" and count_attempts()["flaky"] < 3):
                raise TimeoutError
        return [[len(text), 1.0] for text in texts]

    def run_embedding_job(version: str, texts: dict[int, str | None]):
        site.add(
            "documents",
            [{"doc_id": i, "text": text} for i, text in texts.items()],
            version,
        )
        source = Source(spark, site.path(version))
        return jobs.embed_documents(
            source, site.path("out"), site.path("progress"), model
        )

    first_df = run_embedding_job(
        "v1", {1: "flaky", 2: "flaky", 3: "broken", 4: "", 5: None}
    )
    assert_rows_equal(first_df, [(1, [5.0, 1.0]), (2, [5.0, 1.0])])
    assert count_attempts() == {"flaky": 3, "broken": 3}
    assert_rows_equal(
        VersionedTable(spark, site.path("out/unembedded")).read(), [(3,), (4,), (5,)]
    )

    second_df = run_embedding_job("v2", {1: "new", 3: "flaky"})
    assert_rows_equal(second_df, [(1, [3.0, 1.0]), (3, [5.0, 1.0])])
    assert count_attempts() == {"flaky": 3, "broken": 3, "new": 1}


@pytest.mark.parametrize("reports_each_text", [False, True])
def test_retry_limit_applies_per_text_within_batch(spark, tmp_path, reports_each_text):
    def embed_text(text: str) -> list[float] | None:
        (tmp_path / f"{text}-{uuid.uuid4().hex}").touch()
        if text == "sound" or (
            text != "broken" and len(list(tmp_path.glob(f"{text}-*"))) == 3
        ):
            return [1.0]
        if not reports_each_text:
            raise TimeoutError
        return None

    def model(texts: list[str]) -> list:
        return list(map(embed_text, texts))

    texts = ["a", "b", "broken", "sound", "c"]
    texts_df = spark.createDataFrame(
        zip(texts, texts), "name string, text string"
    ).coalesce(1)
    embeddings_df = embed(
        texts_df, "text", texts_per_call(4)(model) if reports_each_text else model
    )
    assert dict(embeddings_df.collect()) == dict.fromkeys(texts, [1.0]) | {
        "broken": None
    }
    attempts = Counter(file.name.partition("-")[0] for file in tmp_path.iterdir())
    assert attempts == dict.fromkeys(texts, 3) | {"sound": 1}


def test_document_embeddings_are_reused_across_questions_and_searches(spark, site):
    log_path = site.path("embedded")

    @texts_per_call(64)
    def model(texts: list[str]) -> np.ndarray:
        with open(log_path, "a") as log_file:
            log_file.write(
                "".join(f"{text}\n" for text in texts if text.startswith("document"))
            )
        return hashed_words(texts)

    texts = [f"document {n}" for n in range(20)]
    site.add("documents", [{"doc_id": n, "text": text} for n, text in enumerate(texts)])
    site.add(
        "topic_messages",
        messages("questions", [{"question": f"{n}?"} for n in range(600)]),
    )
    for _ in range(2):
        hits_df = queries.free_text_search(
            spark, site.input, 3, model, index=site.path("index")
        )
        assert hits_df.count() == 3 * 600
    assert sorted(Path(log_path).read_text().splitlines()) == sorted(texts)


def test_offline_model_embeds_full_text_independently_of_batch():
    long_text = "word " * 100_000
    texts = [
        long_text,
        long_text + "ending",
        "Word, WORD!",
        "word word",
        "?",
        " ",
        "文",
    ]
    vectors = hashed_words(texts)
    assert np.isfinite(vectors).all() and np.abs(vectors).sum(axis=1).all()
    assert not np.allclose(vectors[0], vectors[1]) and np.array_equal(
        vectors[2], vectors[3]
    )
    assert np.array_equal(vectors, np.vstack([hashed_words([text]) for text in texts]))


def test_documents_with_shared_vocabulary_have_high_cosine_similarity(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = dict(Source(spark, str(data_dir)).table("documents").collect())
    vectors = dict(queries.document_embeddings(spark, str(data_dir)).collect())
    assert vectors.keys() == {doc_id for doc_id, text in texts.items() if text}

    word_sets = [set(texts[doc_id].split()) for doc_id in vectors]
    is_similar = np.array(
        [[len(a & b) >= 0.9 * len(a | b) for b in word_sets] for a in word_sets]
    )
    matrix = np.array(list(vectors.values()))
    cosines = matrix @ matrix.T
    off_diagonal = ~np.eye(len(word_sets), dtype=bool)
    assert (
        cosines[is_similar & off_diagonal].mean()
        > 0.9
        > 0.5
        > cosines[~is_similar].mean()
    )


def test_free_text_search_matches_brute_force_search(spark, site):
    rng = np.random.default_rng(8)
    texts = [
        " ".join(f"w{n}" for n in rng.integers(300, size=20 + i)) for i in range(60)
    ]
    site.add(
        "documents",
        [{"doc_id": i, "text": t} for i, t in enumerate([*texts, None, ""])],
    )
    question = " ".join(texts[7].split()[-12:]) + "?"
    site.add("topic_messages", messages("questions", [{"question": question}, {}, "{"]))

    hits = queries.free_text_search(spark, site.input).orderBy("hit_rank").collect()
    similarity = hashed_words(texts) @ hashed_words([question])[0]
    assert hits[0].doc_id == 7
    assert np.allclose(
        [hit.similarity for hit in hits], np.sort(similarity)[:-11:-1], atol=1e-6
    )
    assert np.allclose(
        [hit.similarity - similarity[hit.doc_id] for hit in hits], 0, atol=1e-6
    )


def test_help_search_ranks_articles_by_word_overlap(spark, site):
    articles = {
        1: "Reset your password here.",
        2: "Ship a parcel.",
        3: "Ship a parcel.",
        4: None,
    }
    questions = {5: "PASSWORD reset?", 6: "parcel", 7: "", 8: None}
    for feed, texts in (("article", articles), ("question", questions)):
        site.add(
            "help_texts",
            [{"text_id": n, "feed": feed, "text": texts[n]} for n in texts],
        )
    hits_df = queries.help_article_search(spark, site.input, hits=2)
    expected = [(5, 1, 1), (5, 2, 2), (6, 1, 2), (6, 2, 3)]
    assert_rows_equal(hits_df.select("question_id", "hit_rank", "article_id"), expected)
