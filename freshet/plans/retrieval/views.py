"""Vector search views of documents, embeddings and questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    sort_array,
    struct,
    when,
)

from freshet.operators.embedding import Model, embed
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.neighbor_graph import approximate_neighbors
from freshet.operators.neighbors import find_nearest_neighbors
from freshet.session import materialize

DEFAULT_TOP_K = 10

# Format of each hit in a context string, and the separator between hits.
CONTEXT_BLOCK_TEMPLATE = "Document: %s\nContent: %s\nRelevance: %s"
CONTEXT_BLOCK_SEPARATOR = "\n\n"


def embed_questions(questions: DataFrame, model: Model) -> DataFrame:
    """Embed the questions that have text, materializing the result to avoid recomputation."""
    texts = questions.selectExpr("message_id", "question", "question AS text")
    return materialize(embed(texts, "text", model))


def nearest_documents(
    questions: DataFrame, embeddings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` nearest stored vectors for each question, using exact search."""
    query_vectors = questions.selectExpr("message_id AS id", "embedding AS vector")
    return find_nearest_neighbors(
        query_vectors, _select_vectors(embeddings), k
    ).withColumnRenamed("query_id", "message_id")


def hits_with_questions(
    questions: DataFrame, embeddings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Join each question from `embed_questions` to its `k` nearest neighbors in `embeddings`."""
    return (
        nearest_documents(
            questions, embeddings.withColumnRenamed("doc_id", "vec_id"), k
        )
        .join(questions, "message_id")
        .selectExpr(
            "message_id", "question", "hit_rank", "vec_id AS doc_id", "similarity"
        )
    )


def similar_documents(embeddings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` approximate nearest neighbors of each stored vector, excluding itself."""
    return approximate_neighbors(_select_vectors(embeddings), k)


def question_contexts(
    questions: DataFrame,
    embeddings: DataFrame,
    documents: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Concatenate each question's `k` nearest documents into a context string for answering it.

    Document text is joined only to the hits, so the search itself never shuffles it.
    """
    texts = drop_nulls(documents, "text").selectExpr("doc_id AS vec_id", "text")
    hits = nearest_documents(
        questions, embeddings.join(texts, "vec_id", "left_semi"), k
    )
    relevance = col("similarity").cast("decimal(5,4)").cast("string")
    block = format_string(CONTEXT_BLOCK_TEMPLATE, "vec_id", "text", relevance).alias(
        "block"
    )
    ranked_hits = sort_array(collect_list(struct("hit_rank", "vec_id", block)))
    return (
        skew_join(hits, texts, ["vec_id"])
        .groupBy("message_id")
        .agg(ranked_hits.alias("hits"))
        .join(questions, "message_id")
        .select(
            "message_id",
            "question",
            col("hits.vec_id").alias("doc_ids"),
            array_join("hits.block", CONTEXT_BLOCK_SEPARATOR).alias("context"),
        )
    )


def missing_embeddings(documents: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the documents that have no embedding, with the reason: missing row or null vector."""
    embedding_status = embeddings.selectExpr(
        "vec_id AS doc_id", "embedding IS NOT NULL AS has_vector"
    )
    has_vector = col("has_vector")
    reason = when(has_vector.isNull(), "no row").when(~has_vector, "null embedding")
    doc_reasons = documents.join(embedding_status, "doc_id", "left").select(
        "doc_id", reason.alias("reason")
    )
    return drop_nulls(doc_reasons, "reason")


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr("vec_id AS id", "embedding AS vector")
