"""Stores a tokenized corpus in binary files that support random access to any token.

Each task writes one `.dac` file for its range of document ids, in segments of whole documents. A
segment consists of little-endian 32-bit words: `MAGIC`, the number of documents, their 64-bit ids,
their token counts, and then the tokens encoded with `addressable_codes`.

The segment index is the Parquet table `segments`, which Spark commits. Each task attempt writes its
own file, so orphaned files from a lost executor are never indexed or read. Executors open the files
with PyArrow, which supports shared mounts, HDFS, S3, Google Cloud and Azure.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright

from freshet.filesystem import Folder, escape_glob, get_task_file_system
from freshet.llm.addressable_codes import WORD, access, decode, encode
from freshet.llm.batches import (
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    broadcast_per_worker,
    sanitized_text,
)
from freshet.llm.tokenizing import load_encoder
from freshet.llm.words import TOKEN_ID_DTYPE
from freshet.operators.joins import drop_nulls
from freshet.session import PARTITIONS_SETTING

MAGIC = int.from_bytes(b"DAC1", "little")

_SEGMENTS_SCHEMA = (
    "part int, file string, first_word bigint, start bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
# Positions are shifted right by this many bits to form the join key for segment lookups.
_BUCKET_BITS = 20
_PAGE_WORDS = 256


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens to a new folder in `doc_id` order.

    `tokenizer_file` is a definition for the `tokenizers` library. No special tokens are added and
    nothing is truncated. `by_word` is several times faster and gives the same ids for tokenizers
    that split text where `WordwiseEncoder` does. Null or empty text is stored as `end_id` alone.
    Rows that share an id are all written, ordered by text. Rows with a null id are dropped.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_per_worker(spark, partial(load_encoder, definition, by_word))
    write = partial(
        _write_file, folder=Folder(spark, path).uri(), encoder=encoder, end_id=end_id
    )
    (
        drop_nulls(limit_arrow_batch_size(documents), "doc_id")
        .select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", sanitized_text())
        .mapInArrow(write, _SEGMENTS_SCHEMA)
        .write.parquet(f"{path}/segments")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored `doc_id` with its `token_ids` as little-endian unsigned 32-bit integers.

    `n_tokens` is the document's token count, and `start` is its token offset in the corpus.
    """
    num_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    segments = _read_segment_index(spark, path).repartition(num_partitions, "start")
    return segments.mapInArrow(
        partial(_decode_segments, folder=Folder(spark, path).uri()), _DOCUMENTS_SCHEMA
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` at each row's corpus `position` without decoding adjacent tokens.

    Positions are zero-based. Null and out-of-range positions produce no output row.
    """
    spark = positions.sparkSession
    start = col("start")
    position = col("position")
    last = start + col("n_tokens") - 1
    buckets = sequence(shiftright(start, _BUCKET_BITS), shiftright(last, _BUCKET_BITS))
    segments = _read_segment_index(spark, path).withColumn("bucket", explode(buckets))
    same_bucket = shiftright(position, _BUCKET_BITS) == col("bucket")
    read = partial(_lookup_tokens, folder=Folder(spark, path).uri())
    return (
        positions.select(position.cast("bigint"))
        .join(segments, same_bucket & position.between(start, last))
        .sortWithinPartitions("position")
        .mapInArrow(read, "position bigint, token_id bigint")
    )


class PagedWordReader:
    """Reads 32-bit words from an open file, loading only the requested pages."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        if isinstance(index, slice):
            return np.frombuffer(
                self._read(index.start, index.stop - index.start), WORD
            )
        pages, slots = np.unique(index // _PAGE_WORDS, return_inverse=True)
        buffer = b"".join(
            self._read(page * _PAGE_WORDS, _PAGE_WORDS) for page in pages.tolist()
        )
        return np.frombuffer(buffer, WORD)[slots * _PAGE_WORDS + index % _PAGE_WORDS]

    def _read(self, first_word: int, num_words: int) -> bytes:
        return self._file.read_at(num_words * WORD.itemsize, first_word * WORD.itemsize)


def _read_segment_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the segment index, converting `start` from a per-file to a corpus-wide token offset."""
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
        f"{escape_glob(path)}/segments"
    )
    # The unpartitioned window covers only one row per writer task, regardless of corpus size.
    file_sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    file_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    with_offsets = segments.join(
        file_sizes.select("part", file_offset.alias("earlier")), "part"
    )
    start = col("start") + col("earlier")
    return with_offsets.select("file", "first_word", start.alias("start"), "n_tokens")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    fs, root = get_task_file_system(folder)
    fs.create_dir(root)
    segment_sizes, token_counts = [], []
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            data, offsets = flatten_bytes(encoder.value(batch["text"]))
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            tokens = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
            ids = batch["doc_id"].to_numpy().astype("<i8").view(WORD)
            sections = [[MAGIC, len(batch)], ids, np.diff(offsets) + 1, encode(tokens)]
            segment = np.concatenate(sections, dtype=WORD, casting="unsafe")
            file.write(segment)
            segment_sizes.append(len(segment))
            token_counts.append(len(tokens))
    yield pa.record_batch(
        {
            "part": pa.array([partition_id] * len(segment_sizes), pa.int32()),
            "file": [file_name] * len(segment_sizes),
            "first_word": lengths_to_offsets(segment_sizes)[:-1],
            "start": lengths_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
        }
    )


def _decode_segments(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(folder)
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{segment['file']}") as file:
            words = PagedWordReader(file)
            ids, counts, codes_start = _locate_sections(words, segment["first_word"])
            ids, offsets, tokens = (
                words[ids],
                lengths_to_offsets(words[counts]),
                decode(words, codes_start),
            )
        yield pa.record_batch(
            {
                "doc_id": ids.view("<i8"),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    tokens, offsets * TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _lookup_tokens(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(folder)
    for batch in batches:
        segment_keys = zip(
            *(batch[name].to_pylist() for name in ("file", "first_word", "start"))
        )
        remaining = batch["position"].to_numpy()
        for (name, first_word, start), rows in groupby(segment_keys):
            positions, remaining = np.split(remaining, [len(list(rows))])
            with fs.open_input_file(f"{root}/{name}") as file:
                words = PagedWordReader(file)
                tokens = access(
                    words, positions - start, _locate_sections(words, first_word)[2]
                )
            yield pa.record_batch(
                {"position": positions, "token_id": tokens.astype(np.int64)}
            )


def _locate_sections(
    words: PagedWordReader, first_word: int
) -> tuple[slice, slice, int]:
    """Return slices for a segment's document ids and token counts, and the offset of its codes."""
    magic, num_documents = words[first_word : first_word + 2].tolist()
    if magic != MAGIC:
        raise ValueError(f"No segment of token ids begins at word {first_word}")
    ids_start, counts_start, codes_start = (
        first_word + 2 + n * num_documents for n in (0, 2, 3)
    )
    return slice(ids_start, counts_start), slice(counts_start, codes_start), codes_start
