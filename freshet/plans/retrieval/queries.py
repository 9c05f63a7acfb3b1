"""Vector search queries over documents, embeddings and questions."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.embedding import Model, hashed_words
from freshet.plans.retrieval import jobs, views
from freshet.session import materialize, new_scratch_folder
from freshet.sources.source import Source


def document_embeddings(
    spark: SparkSession, folder: str, model: Model = hashed_words
) -> DataFrame:
    """Embed every document, write the embeddings to a table and return that table."""
    scratch_dir = new_scratch_folder(spark, "embeddings")
    return jobs.embed_documents(
        Source(spark, folder), scratch_dir, f"{scratch_dir}/vectors", model
    )


def nearest_documents(
    spark: SparkSession, folder: str, hits: int = views.DEFAULT_TOP_K
) -> DataFrame:
    """Return the `hits` nearest document vectors for each question, using exact search."""
    source = Source(spark, folder)
    questions = materialize(source.topic("questions"))
    return views.nearest_documents(questions, source.table("embeddings"), hits)


def similar_documents(
    spark: SparkSession, folder: str, hits: int = views.DEFAULT_TOP_K
) -> DataFrame:
    """Return the `hits` approximate nearest neighbors of each stored vector."""
    return views.similar_documents(Source(spark, folder).table("embeddings"), hits)


def question_contexts(
    spark: SparkSession, folder: str, hits: int = views.DEFAULT_TOP_K
) -> DataFrame:
    """Return each question with its `hits` nearest documents concatenated into a context string."""
    return jobs.build_contexts(
        Source(spark, folder), new_scratch_folder(spark, "contexts"), hits
    )


def free_text_search(
    spark: SparkSession,
    folder: str,
    hits: int = views.DEFAULT_TOP_K,
    model: Model = hashed_words,
    index: str | None = None,
) -> DataFrame:
    """Return the `hits` most relevant documents for each question, embedding both with `model`.

    The search reads stored embeddings. Reusing the `index` folder and model from an earlier call
    embeds only the questions and any new documents.
    """
    source = Source(spark, folder)
    index = index or new_scratch_folder(spark, "embeddings")
    questions = views.embed_questions(source.topic("questions"), model)
    embeddings = jobs.embed_documents(source, index, f"{index}/vectors", model)
    return views.hits_with_questions(questions, embeddings, hits)


def help_article_search(
    spark: SparkSession,
    folder: str,
    hits: int = views.DEFAULT_TOP_K,
    model: Model = hashed_words,
    index: str | None = None,
) -> DataFrame:
    """Return the `hits` most relevant articles for each help centre question.

    Questions and articles without text are excluded. See `free_text_search` for `index`.
    """
    source = Source(spark, folder)
    index = index or new_scratch_folder(spark, "embeddings")
    questions = source.feed("help_texts", "question").toDF("message_id", "question")
    embeddings = jobs.embed_help_articles(source, index, f"{index}/vectors", model)
    results = views.hits_with_questions(
        views.embed_questions(questions, model), embeddings, hits
    )
    return results.withColumnsRenamed(
        {"message_id": "question_id", "doc_id": "article_id"}
    )


def missing_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that have no embedding, with the reason."""
    source = Source(spark, folder)
    return views.missing_embeddings(
        source.table("documents"), source.table("embeddings")
    )
