"""SQL functions that supplement Spark's built-ins for ad-hoc queries over the inputs."""

from pyspark.sql import SparkSession

from freshet.operators.embedding import Model, embedding_udf, hashed_words

FUNCTION_DEFINITIONS = (
    "days_in_month(time TIMESTAMP) RETURNS INT RETURN dayofmonth(last_day(time))",
    """dot_product(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
    RETURN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, term) -> total + term)""",
    """cosine_similarity(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
    RETURN try_divide(dot_product(a, b), sqrt(dot_product(a, a)) * sqrt(dot_product(b, b)))""",
)


def register_functions(spark: SparkSession, model: Model = hashed_words) -> None:
    """Register `FUNCTION_DEFINITIONS` and a `text_embedding(text)` UDF that calls `model`.

    `cosine_similarity` is null if the lengths differ or a vector contains a null or is all zeros.
    """
    for definition in FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    spark.udf.register("text_embedding", embedding_udf(model))
