"""Deduplicates passages across a corpus using content-defined chunking.

Chunks are shuffled once, as digests. Each task resolves duplicates within a batch locally and keys
only a chunk's first occurrence by digest, so a passage in every document creates no hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    flatten,
    rank,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from freshet.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    sanitized_text,
    with_arrow_column,
)
from freshet.llm.chunking import Chunker
from freshet.operators.joins import drop_nulls
from freshet.session import unique_name

# Shorter duplicates are common phrases rather than copied passages.
MIN_PASSAGE_BYTES = 96

_LOCATION_COLUMNS = ("doc_id", "version", "start")
_CHUNKS_SCHEMA = (
    "high bigint, low bigint, doc_id bigint, version int, start int, size int"
)
_CLEANED_TYPE = "struct<text string, removed_spans array<struct<start int, end int>>, removed_chars int>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    min_bytes: int = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Remove every run of duplicate chunks spanning at least `min_bytes` from `text`.

    A chunk is a duplicate if it also occurs under a smaller id or earlier in the same text, so its
    first occurrence is kept. Adds `removed_spans` (code point offsets into the original text, end
    exclusive) and `removed_chars`. No rows are dropped. Null texts and rows with a null id are
    unchanged. Rows with the same id and text count as one document and get the same result.
    """
    passages_col = unique_name("passages")
    cleaned_col = unique_name("cleaned")
    passages = _find_repeated_passages(documents, chunker, min_bytes).select(
        struct("*").alias(passages_col)
    )
    match = col(passages_col)
    join_condition = (col("doc_id") == match.doc_id) & (
        _text_version() == match.version
    )
    joined = documents.join(passages, join_condition, "left")
    # Only send texts to Python if they have passages to remove.
    affected_text = when(match.isNotNull(), sanitized_text()).otherwise("")
    joined = with_arrow_column(
        joined, cleaned_col, _CLEANED_TYPE, _remove_spans, affected_text, match.bounds
    )
    result = col(cleaned_col)
    columns = {
        "text": when(match.isNotNull(), result.text).otherwise(col("text")),
        "removed_spans": result.removed_spans,
        "removed_chars": result.removed_chars.cast("bigint"),
    }
    return joined.withColumns(columns).drop(passages_col, cleaned_col)


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash("text")


def _find_repeated_passages(
    documents: DataFrame, chunker: Chunker, min_bytes: int
) -> DataFrame:
    """Return `bounds`, alternating start and end byte offsets, for documents with duplicates."""
    texts = drop_nulls(limit_arrow_batch_size(documents), "doc_id").select(
        col("doc_id").cast("bigint"), _text_version().alias("version"), sanitized_text()
    )
    # Known duplicates have no digest, so partition them by location instead.
    partition_key = coalesce("high", xxhash64(*_LOCATION_COLUMNS))
    occurrence = rank().over(
        Window.partitionBy("high", "low").orderBy(*_LOCATION_COLUMNS)
    )
    duplicates = (
        texts.mapInArrow(partial(_hash_chunks, chunker=chunker), _CHUNKS_SCHEMA)
        .withColumn("high", partition_key)
        .withColumn("occurrence", occurrence)
        .filter(col("low").isNull() | (col("occurrence") > 1))
    )
    offsets = duplicates.groupBy("doc_id", "version").agg(
        collect_set("start").alias("starts"),
        collect_set(col("start") + col("size")).alias("ends"),
    )
    # Merge adjacent chunks: a run starts where no duplicate chunk ends, and ends where none starts.
    starts = sort_array(array_except("starts", "ends"))
    ends = sort_array(array_except("ends", "starts"))
    runs = zip_with(starts, ends, lambda start, end: array(start, end))
    bounds = flatten(F.filter(runs, lambda run: run[1] - run[0] >= min_bytes))
    return offsets.select("doc_id", "version", bounds.alias("bounds")).filter(
        size("bounds") > 0
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's location and 128-bit digest, which is null for repeats within a batch."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        raw, bounds = data.tobytes(), chunker.bounds(data, offsets)
        digests = b"".join(
            [xxhash.xxh3_128_digest(raw[a:b]) for a, b in pairwise(bounds)]
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        bounds = np.array(bounds)
        row = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        ids, versions = (batch[name].to_numpy()[row] for name in ("doc_id", "version"))
        chunks = np.stack(
            [high, low, ids, versions, bounds[:-1] - offsets[row], np.diff(bounds)]
        )
        chunks = chunks[:, np.lexsort(chunks[-2::-1])]

        equals_previous = np.zeros(chunks.shape, np.bool_)
        equals_previous[:, 1:] = chunks[:, 1:] == chunks[:, :-1]
        is_duplicate = equals_previous[0] & equals_previous[1]
        columns = [
            pa.array(digest_half, mask=is_duplicate) for digest_half in chunks[:2]
        ]
        columns += [chunks[2], *chunks[3:].astype(np.int32)]
        chunk_batch = pa.record_batch(
            columns, names=["high", "low", *_LOCATION_COLUMNS, "size"]
        )
        yield chunk_batch.filter(~equals_previous.all(axis=0))


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    cleaned = []
    for raw, offsets in zip(
        texts.cast(pa.large_binary()).to_pylist(), bounds.to_pylist()
    ):
        parts = [
            raw[start:end].decode()
            for start, end in pairwise([0, *(offsets or ()), len(raw)])
        ]
        ends = np.cumsum([len(part) for part in parts]).tolist()
        spans = list(zip(ends[::2], ends[1::2]))
        cleaned.append(("".join(parts[::2]), spans, sum(map(len, parts[1::2]))))
    fields = {
        "text": pa.string(),
        "removed_spans": _SPANS_TYPE,
        "removed_chars": pa.int32(),
    }
    return pa.array(cleaned, pa.struct(fields))
