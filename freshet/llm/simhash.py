"""Near-duplicate document detection using SimHash and bit-sliced comparison.

Fingerprints are deduplicated first, so any number of exact copies counts once. The distinct
fingerprints are bucketed so that any two within the Hamming radius share a bucket. Oversized
buckets are split into tiles of bounded size, and each task emits a spanning forest of its tiles
rather than the full edge list.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from freshet.llm.batches import sanitized_text, with_arrow_column
from freshet.llm.bit_slices import find_component_roots
from freshet.llm.components import connected_components
from freshet.operators.joins import skew_join
from freshet.session import materialize, unique_name

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Approximate number of fingerprints per stripe. A tile holds one or two stripes.
STRIPE_SIZE = 4096

_SHINGLES_PER_BATCH = 2**15


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a `fingerprint` column with the text's 64-bit SimHash as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text shorter than a shingle counts as one shingle, and null
    or blank text has a fingerprint of zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
        )

    return with_arrow_column(
        documents, "fingerprint", "bigint", hash_batch, sanitized_text()
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    stripe_size: int = STRIPE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Fingerprints within Hamming distance `radius` are linked, with no false negatives.
    `component_id` is the smallest id in the connected component. Rows with a null id are linked as
    usual but never supply that id. `stripe_size` bounds per-task work without affecting the result.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The radius must lie between 0 and {FINGERPRINT_BITS // 2 - 1}"
        )
    texts = documents.select("doc_id", "text")
    hashed = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tiles = _partition_into_tiles(
        distinct, bucket_masks(radius, distinct.count(), stripe_size), stripe_size
    )
    edges = tiles.mapInArrow(
        partial(_spanning_links, radius=radius), "a bigint, b bigint"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    root = coalesce("root", "fingerprint")
    with_root = distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    component_ids = with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = skew_join(with_root, component_ids, ["root"])
    return skew_join(hashed, labeled, ["fingerprint"]).select(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate `documents`, keeping the smallest id in each near-duplicate group.

    Rows that share an id are kept if any of them is a group's canonical document. Rows with a null
    id are kept. Rows with the same id and text are reduced to one.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("heads")
    duplicate_ids = (
        groups.groupBy("doc_id").agg(is_canonical).filter("NOT heads").select("doc_id")
    )
    version_col = unique_name("version")
    retained = documents.join(duplicate_ids, "doc_id", "anti").withColumn(
        version_col, xxhash64("text")
    )
    return retained.dropDuplicates(["doc_id", version_col]).to(documents.schema)


def bucket_masks(radius: int, num_fingerprints: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    The bits are split into `radius + n` blocks, at least `n` of which are identical in such a pair.
    A larger `n` gives more masks but smaller buckets, so `n` grows with `num_fingerprints`.
    """
    num_shared = 1
    while (
        num_shared < radius
        and num_fingerprints >> (FINGERPRINT_BITS * num_shared // (radius + num_shared))
        > bucket_size
    ):
        num_shared += 1
    num_blocks = radius + num_shared
    blocks = [
        sum(1 << bit for bit in range(i, FINGERPRINT_BITS, num_blocks))
        for i in range(num_blocks)
    ]
    unsigned_masks = [sum(subset) for subset in combinations(blocks, num_shared)]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _partition_into_tiles(
    distinct: DataFrame, masks: list[int], stripe_size: int
) -> DataFrame:
    """Partition and sort fingerprints by `tile`, so that every pair in a bucket shares a tile."""
    fingerprint = col("fingerprint")
    buckets = [
        xxhash64(lit(i), fingerprint.bitwiseAND(mask)) for i, mask in enumerate(masks)
    ]
    bucketed = distinct.select(fingerprint, explode(array(*buckets)).alias("bucket"))
    sizes = bucketed.groupBy("bucket").agg(
        ceil(count("*") / stripe_size).alias("stripes")
    )
    num_stripes = coalesce("stripes", lit(1))
    stripe = pmod(xxhash64(fingerprint), num_stripes)
    other_stripe = col("other")
    tile = xxhash64(
        "bucket", least(stripe, other_stripe), greatest(stripe, other_stripe)
    )
    return (
        skew_join(bucketed, sizes.filter("stripes > 1"), ["bucket"], "left")
        .withColumn("other", explode(sequence(lit(0), num_stripes - 1)))
        .select(tile.alias("tile"), fingerprint)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )


def _spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        ends = np.searchsorted(tiles, tiles, side="right")
        roots = fingerprints[
            find_component_roots(fingerprints.astype(np.uint64), ends, radius)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into two-row arrays so that no tile is split across arrays."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer
