"""Tests for the functions registered for ad-hoc SQL queries."""

from freshet.sql_functions import register_functions
from tests.support import assert_rows_equal


def test_days_in_month_and_cosine_similarity(spark):
    register_functions(spark)
    actual_df = spark.sql(
        """SELECT days_in_month(TIMESTAMP '2024-02-10'), cosine_similarity(array(3, 4), other)
        FROM VALUES (array(0, -2)), (array(0, 0)), (array(1)), (array(1, NULL)) vectors(other)"""
    )
    assert_rows_equal(actual_df, [(29, -0.8), (29, None), (29, None), (29, None)])


def test_embedding_similarity_search_in_sql(spark):
    register_functions(spark)
    ranked_df = spark.sql(
        """SELECT text, cosine_similarity(text_embedding(text), text_embedding('red fox')) AS score
        FROM VALUES ('blue whale'), (''), (NULL), ('Red fox!') documents(text)
        ORDER BY score DESC NULLS LAST, text"""
    )
    assert [row.text for row in ranked_df.collect()] == [
        "Red fox!",
        "blue whale",
        None,
        "",
    ]
