"""DuckDB reference SQL for the exact retrieval queries."""

from freshet.plans.sql import topic


def _top_hits_sql(candidates: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY similarity DESC, vec_id)
            ::INTEGER AS hit_rank
        FROM (
            SELECT message_id, question, vec_id,
                sum(a * b) / sqrt(sum(a * a) * sum(b * b)) AS similarity
            FROM (
                SELECT message_id, question, vec_id, unnest(q.embedding) AS a,
                    unnest(c.embedding)::DOUBLE AS b
                FROM {topic("questions", "question VARCHAR, embedding DOUBLE[]")} q
                JOIN {candidates} c ON len(q.embedding) = len(c.embedding))
            GROUP BY ALL HAVING count(a * b) = count(*))
        WHERE isfinite(similarity) QUALIFY hit_rank <= 10)"""


NEAREST_DOCUMENTS = f"SELECT message_id, hit_rank, vec_id, similarity FROM {_top_hits_sql('embeddings')}"

QUESTION_CONTEXTS = f"""
SELECT message_id, question, list(vec_id ORDER BY hit_rank) AS doc_ids,
    string_agg(
        concat('Document: ', vec_id, chr(10), 'Content: ', text, chr(10), 'Relevance: ',
            similarity::DECIMAL(5, 4)),
        repeat(chr(10), 2) ORDER BY hit_rank) AS context
FROM {_top_hits_sql("(FROM embeddings SEMI JOIN documents ON doc_id = vec_id AND text IS NOT NULL)")}
JOIN documents ON doc_id = vec_id
GROUP BY ALL"""

MISSING_EMBEDDINGS = """
SELECT doc_id, if(vec_id IS NULL, 'no row', 'null embedding') AS reason
FROM documents LEFT JOIN embeddings ON doc_id = vec_id WHERE embedding IS NULL"""
