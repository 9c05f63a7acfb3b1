"""Jobs that load and embed documents and build retrieval contexts. All are safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from freshet.operators.embedding import Model, embed, hashed_words
from freshet.operators.joins import skew_join, drop_nulls, without
from freshet.operators.skew import repartition_if_few_splits
from freshet.plans.retrieval import views
from freshet.session import materialize
from freshet.sinks.folders import (
    AppendTable,
    KeyedTable,
    VersionedTable,
    drop_internal_columns,
)
from freshet.sources.documents import load_documents
from freshet.sources.source import Source


def load_document_folder(
    source: Source, output_path: str, pattern: str = "*.mdx"
) -> DataFrame:
    """Upsert the matching files under the source folder into a table keyed by file name.

    Subsequent runs write only new or changed files.
    """
    table = KeyedTable(source.spark, output_path, ["file_name"])
    batch_id = table.next_batch()
    files = load_documents(source.spark, source.folder, pattern)
    files = files.withColumn("_digest", sha2("content", 256))
    if batch_id:
        files = materialize(without(files, table.read().select("file_name", "_digest")))
    table.upsert(batch_id, files)
    return drop_internal_columns(table.read())


def embed_documents(
    source: Source, output_path: str, checkpoint_path: str, model: Model = hashed_words
) -> DataFrame:
    """Sync the `embeddings` table under `output_path` with the documents, and return it.

    Vectors are cached under `checkpoint_path` by text digest, so `model` embeds each distinct text
    once across documents and runs. Use separate paths for each model. Documents without an
    embedding are listed in `unembedded` and retried on the next run.
    """
    return _update_embeddings(
        source.table("documents"), output_path, checkpoint_path, model
    )


def embed_help_articles(
    source: Source, output_path: str, checkpoint_path: str, model: Model = hashed_words
) -> DataFrame:
    """Embed help centre articles in the same way as `embed_documents`."""
    articles = source.feed("help_texts", "article").withColumnRenamed(
        "text_id", "doc_id"
    )
    return _update_embeddings(articles, output_path, checkpoint_path, model)


def index_document_folder(
    source: Source,
    output_path: str,
    checkpoint_path: str,
    pattern: str = "*.mdx",
    model: Model = hashed_words,
) -> DataFrame:
    """Load and embed the files in the source folder to build an index for `query_index`."""
    files = load_document_folder(source, f"{output_path}/documents", pattern)
    return _update_embeddings(_as_documents(files), output_path, checkpoint_path, model)


def query_index(
    source: Source,
    questions: Sequence[str],
    hits: int = views.DEFAULT_TOP_K,
    model: Model = hashed_words,
) -> DataFrame:
    """Retrieve a context for each question from the index in the source folder.

    `model` must be the model that built the index.
    """
    spark, index_path = source.spark, source.folder
    questions_df = spark.createDataFrame(
        enumerate(questions), "message_id bigint, question string"
    )
    files = KeyedTable(spark, f"{index_path}/documents", ["file_name"]).read()
    embeddings = KeyedTable(spark, f"{index_path}/embeddings", ["doc_id"]).read()
    return views.question_contexts(
        views.embed_questions(questions_df, model),
        embeddings.withColumnRenamed("doc_id", "vec_id"),
        _as_documents(files),
        hits,
    )


def build_contexts(
    source: Source, output_path: str, hits: int = views.DEFAULT_TOP_K
) -> DataFrame:
    """Build and write one context per question from its `hits` most similar documents."""
    contexts = views.question_contexts(
        materialize(source.topic("questions")),
        source.table("embeddings"),
        source.table("documents"),
        hits,
    )
    return VersionedTable(source.spark, output_path).write(contexts)


def _as_documents(files: DataFrame) -> DataFrame:
    return files.selectExpr("file_name AS doc_id", "content AS text")


def _update_embeddings(
    documents: DataFrame, output_path: str, checkpoint_path: str, model: Model
) -> DataFrame:
    spark = documents.sparkSession
    table = KeyedTable(spark, f"{output_path}/embeddings", ["doc_id"])
    batch_id = table.next_batch()

    digests = documents.filter("text <> ''").select(
        "doc_id", sha2("text", 256).alias("_digest")
    )
    source_digests = materialize(digests)
    stored_digests = (
        table.read().select(*source_digests.columns)
        if batch_id
        else source_digests.limit(0)
    )
    changed_digests = without(source_digests, stored_digests)
    vectors = _update_vector_cache(
        changed_digests, documents, AppendTable(spark, checkpoint_path), model
    )
    updates = skew_join(changed_digests, vectors, ["_digest"]).select(
        "doc_id", "embedding", "_digest"
    )
    table.replace(batch_id, without(stored_digests, source_digests), updates)

    embeddings = drop_internal_columns(table.read())
    unembedded = documents.select("doc_id").join(embeddings, "doc_id", "left_anti")
    VersionedTable(spark, f"{output_path}/unembedded").write(unembedded)
    return embeddings


def _update_vector_cache(
    changed_digests: DataFrame, documents: DataFrame, cache: AppendTable, model: Model
) -> DataFrame:
    """Embed and cache the uncached texts of changed documents; return all cached vectors by digest."""
    batch_id = cache.next_batch()
    cache_misses = changed_digests.groupBy("_digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    if batch_id:
        cache_misses = cache_misses.join(
            drop_nulls(cache.read(), "embedding"), "_digest", "left_anti"
        )
    texts = documents.join(cache_misses, "doc_id").select("_digest", "text")
    cache.append(
        batch_id, embed(repartition_if_few_splits(texts, documents), "text", model)
    )
    return drop_nulls(cache.read(), "embedding")
