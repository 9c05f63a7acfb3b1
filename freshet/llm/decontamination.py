"""Detect documents that contain benchmark items, even if an item's passages are reordered.

A seed is the hash of an n-gram of `min_match` words. A single scan reduces each document to the
spans whose seeds pass a Bloom filter built from the benchmark. Documents and items are then joined
on seed, and pairs with enough overlap are verified with greedy string tiling. Only the size-capped
filter is broadcast, so the benchmark can be arbitrarily large. Raw text is never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from freshet.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    parent_indices,
    sanitized_text,
)
from freshet.llm.tiling import Tile, Unmarked, greedy_tiles
from freshet.llm.words import split_words, window_hashes
from freshet.operators.joins import skew_join, drop_nulls
from freshet.session import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# Seeds that occur at least this often across items, e.g. in a question template, count as common.
COMMON_SEED_ITEMS = 8
# Bloom filter size range in 64-bit words. Saturation adds false positives, never false negatives.
BLOOM_FILTER_WORDS = range(2**16, 2**23)

_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_SEEDED_SPANS_SCHEMA = (
    "id bigint, tokens array<bigint>, positions array<bigint>, seeds array<bigint>"
)
_TILES_TYPE = "array<struct<item_start bigint, doc_start bigint, length bigint>>"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for pairs that reach `min_coverage`.

    Tiles are non-overlapping shared runs of at least `min_match` words, selected longest first.
    Coverage is the fraction of the item's words they cover. Case and punctuation are ignored. Texts
    shorter than `min_match` words and rows with a null id never match. Identical rows are
    deduplicated, while different texts with the same id are tiled separately.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match needs a word at least, and coverage is a share above zero"
        )
    item_spans = materialize(
        _extract_seeded_spans(benchmark, "item_id", min_match, None)
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_spans)
    )
    doc_spans = materialize(
        _extract_seeded_spans(documents, "doc_id", min_match, bloom_filter)
    )

    doc_seeds = doc_spans.select(
        "doc_id_key", explode(array_distinct("seeds")).alias("seed")
    )
    candidates = (
        skew_join(
            doc_seeds, _build_seed_index(item_spans, min_match, min_coverage), ["seed"]
        )
        .groupBy("doc_id_key", "item_id_key", "assumed", "words")
        .agg((F.sum("places") * min_match).alias("reached"))
        .filter((col("assumed") + col("reached")) / col("words") >= min_coverage)
        .select("doc_id_key", "item_id_key")
    )
    pairs = skew_join(candidates, doc_spans.drop("seeds"), ["doc_id_key"])
    pairs = skew_join(pairs, item_spans.drop("seeds"), ["item_id_key"])
    schema = f"doc_id bigint, item_id bigint, coverage double, tiles {_TILES_TYPE}"
    tiled_pairs = pairs.mapInArrow(partial(_tile_pairs, min_match=min_match), schema)
    return tiled_pairs.filter(col("coverage") >= min_coverage)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's `doc_id` with a `contaminated` flag and its match count, `n_items`.

    `item_id`, `coverage` and `n_tiles` describe the best match, with ties broken by lowest item id.
    They are null, 0 and 0 for clean documents. `options` are passed to `find_benchmark_matches`.
    """
    sort_key = struct(
        -col("coverage"), "item_id", F.size("tiles").alias("n_tiles"), "coverage"
    )
    match_summary = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min(sort_key).alias("best"))
    )
    return skew_join(
        documents.select("doc_id"), match_summary, ["doc_id"], "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        zeroifnull("best.n_tiles").alias("n_tiles"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows whose `doc_id` is matched by `find_benchmark_matches` with the given `options`."""
    contaminated_ids = (
        find_benchmark_matches(documents, benchmark, **options)
        .select("doc_id")
        .distinct()
    )
    return documents.join(contaminated_ids, "doc_id", "anti").to(documents.schema)


def _extract_seeded_spans(
    df: DataFrame, id_column: str, length: int, wanted: Broadcast | None
) -> DataFrame:
    """Extract the `seeds` that pass the optional Bloom filter `wanted`, and the words they cover.

    `<id_column>_words` holds the id, tokens and positions. Rows are deduplicated on its hash,
    `<id_column>_key`.
    """
    valid_rows = drop_nulls(limit_arrow_batch_size(df), id_column)
    texts = valid_rows.select(
        col(id_column).cast("bigint").alias("id"), sanitized_text()
    )
    spans = texts.mapInArrow(
        partial(_extract_seed_batches, length=length, wanted=wanted),
        _SEEDED_SPANS_SCHEMA,
    )
    words = struct("id", "tokens", "positions")
    key = f"{id_column}_key"
    keyed_spans = spans.select(
        xxhash64(words).alias(key), words.alias(f"{id_column}_words"), "seeds"
    )
    return keyed_spans.dropDuplicates([key])


def _extract_seed_batches(
    batches: Iterator[pa.RecordBatch], length: int, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        tokens = words.hashes()
        row_indices = parent_indices(words.offsets)
        seeds = window_hashes(tokens, length)
        starts = (
            np.arange(len(seeds))
            if wanted is None
            else _probe_bloom_filter(seeds, wanted.value)
        )
        starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
        covered = np.unique(starts[:, None] + np.arange(length))
        seed_offsets, token_offsets = (
            np.searchsorted(indices, words.offsets) for indices in (starts, covered)
        )
        columns = {
            "id": batch["id"],
            "tokens": to_list_array(tokens[covered].view(np.int64), token_offsets),
            "positions": to_list_array(
                covered - words.offsets[row_indices[covered]], token_offsets
            ),
            "seeds": to_list_array(seeds[starts].view(np.int64), seed_offsets),
        }
        yield pa.record_batch(columns).filter(np.diff(seed_offsets) > 0)


def _build_bloom_filter(item_spans: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter, using each seed's bits to pick one word and the bits to set."""
    seeds = item_spans.select(explode("seeds").alias("seed"))
    seed = col("seed")
    size = min(
        max(2 ** (4 * seeds.count()).bit_length(), BLOOM_FILTER_WORDS.start),
        BLOOM_FILTER_WORDS.stop,
    )
    bit_masks = [
        expr(f"shiftleft(1L, int(shiftright(seed, {n}) & 63))")
        for n in _BLOOM_FILTER_SHIFTS
    ]
    seeds_by_slot = seeds.groupBy(seed.bitwiseAND(size - 1).alias("slot"))
    slot_bits = seeds_by_slot.agg(
        bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    slot_bits = bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(slot_bits)
    for shift in _BLOOM_FILTER_SHIFTS:
        candidates = candidates[
            slot_bits[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _build_seed_index(
    item_spans: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seeds to items, with occurrence counts in `places`.

    Common seeds would cause a large join fan-out. They are excluded and `assumed` to match, as long
    as they cover too little of an item to reach `min_coverage` on their own.
    """
    seeds = item_spans.select(
        "item_id_key",
        F.size("item_id_words.tokens").alias("words"),
        posexplode("seeds").alias("start", "seed"),
    )
    common_flags = seeds.groupBy("seed").agg(
        (count("*") >= COMMON_SEED_ITEMS).alias("common")
    )
    window = Window.partitionBy("item_id_key", "common").orderBy("start")
    new_words = least(col("start") - lag("start").over(window), lit(min_match))
    is_excluded = col("common") & (col("covered") / col("words") < min_coverage)
    assumed_words = F.max(when(is_excluded, col("covered")).otherwise(0))
    return (
        skew_join(seeds, common_flags, ["seed"])
        .repartition("item_id_key")
        .withColumn("covered", F.sum(new_words).over(window))
        .withColumn("assumed", assumed_words.over(Window.partitionBy("item_id_key")))
        .filter(~is_excluded)
        .groupBy("item_id_key", "assumed", "words", "seed")
        .agg(count("*").alias("places"))
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
    for batch in batches:
        items = batch["item_id_words"]
        documents = batch["doc_id_words"]
        tiles, coverage = [], []
        for item, document in zip(
            map(_to_unmarked, items), map(_to_unmarked, documents)
        ):
            tiles.append(greedy_tiles(item, document, min_match))
            coverage.append(sum(tile.length for tile in tiles[-1]) / len(item.tokens))
        yield pa.record_batch(
            {
                "doc_id": documents.field("id"),
                "item_id": items.field("id"),
                "coverage": pa.array(coverage, pa.float64()),
                "tiles": pa.array(tiles, tiles_type),
            }
        )


def _to_unmarked(words: pa.StructScalar) -> Unmarked:
    tokens, positions = (words[name].values.to_numpy() for name in Unmarked._fields)
    return Unmarked(tokens.view(np.uint64), positions)
