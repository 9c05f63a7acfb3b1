"""Turns raw documents into training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Every stage takes a SparkSession, the previous stage's output, and the directory of the input
tables. Null text is treated as empty and stays null, empty input produces empty output, and columns
that a stage does not reference pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from freshet.llm.bpe import encode_texts
from freshet.llm.decontamination import drop_contaminated
from freshet.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_file, training_labels
from freshet.llm.secrets import redact_secrets
from freshet.llm.simhash import drop_near_duplicates
from freshet.llm.tables import ensure_parallelism, read_table
from freshet.llm.toxicity import drop_toxic, fit_toxicity
from freshet.session import new_scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labelled documents and drop rows classified as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, keeping every row."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, adding or replacing the `token_ids` and `n_tokens` columns."""
    encoded_df = encode_texts(docs, resolve_tokenizer_file(BYTE_RANKS_FILE))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", with_secrets_masked),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in a shared scratch directory."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs
