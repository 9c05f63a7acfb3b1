"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé ΣΟΦΟΣ İstanbul Kelvin naïve é 😀😀 日本語のテキスト、です。",
    "nul\x00byte\x1c\x1f and no break \u0085 here ",
    "it's  we'll\n\n  I'M 1,234.50... <|endoftext|> a.b,c ?! ",
]
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    bounds bucket component_id confidence counts coverage end features fingerprint fold id item_id
    label level lines margin match message n prediction probability rank rawPrediction root rules
    score secrets seed seen size start stream tile token_ids toxic vector version words _route
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
