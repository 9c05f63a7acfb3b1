"""Queries that run each corpus operator on a full table from an input folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    greatest,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from freshet.llm.bpe import round_trip
from freshet.llm.decontamination import flag_contaminated
from freshet.llm.license_rules import HINT
from freshet.llm.licenses import scan_licenses
from freshet.llm.neighbors import BitIndex
from freshet.llm.quotations import build_threaded_dialogues
from freshet.llm.secret_rules import GENERIC_RULES
from freshet.llm.secrets import find_secrets
from freshet.llm.simhash import find_near_duplicate_groups
from freshet.llm.substrings import remove_repeated_passages
from freshet.llm.tables import ensure_parallelism, read_table
from freshet.llm.token_files import read_token_files, write_token_files
from freshet.llm.toxicity import THRESHOLD, fit_toxicity
from freshet.session import new_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

NUM_NEIGHBORS = 20
QUERY_STRIDE = 20


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th vector, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return BitIndex.build(embeddings).search(queries, NUM_NEIGHBORS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents = _read_documents(spark, folder)
    model = fit_toxicity(documents, training_labels(spark, folder))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", _is_held_out(), "score", predicted)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the first id in its near-duplicate group."""
    hex_digest = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_read_documents(spark, folder)).withColumn(
        "fingerprint", hex_digest
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the most overlap."""
    return flag_contaminated(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear earlier in the corpus and report the removals per document."""
    return remove_repeated_passages(_read_documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    path = new_scratch_folder(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER_FILE)
    write_token_files(documents, path, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    return round_trip(
        _read_documents(spark, folder), resolve_tokenizer_file(BYTE_RANKS_FILE)
    ).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and highest detection confidence."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    min_score = when(size("phrases") > 0, HINT).otherwise(0.0)
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "detections.label")).alias("labels"),
        greatest(array_max("detections.confidence"), min_score).alias("score"),
    )


def conversation_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as training dialogues in reply order, with quoted text removed."""
    return build_threaded_dialogues(
        ensure_parallelism(read_table(spark, folder, "conversations"))
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the one-third held out for testing."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def resolve_tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, falling back to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(folder, filename))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
