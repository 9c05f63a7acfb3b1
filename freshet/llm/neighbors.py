"""Maximum inner product search using one-bit quantization and reranking based on error bounds.

The index is hash-partitioned by id into shards, and the queries into blocks, so duplicate vectors
do not cause skew. Each tile pairs one query block with one index shard and emits its top `k`
candidates per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from freshet.llm.batches import to_binary_array, flatten_bytes, limit_arrow_batch_size
from freshet.llm.bit_codes import Codes, Quantizer, rerank
from freshet.operators.ranking import top_k_per_group
from freshet.session import PARTITIONS_SETTING, materialize

# Number of vectors sampled to compute the centroid, which only serves to reduce estimation error.
CENTROID_SAMPLE_SIZE = 4096
# Target number of vector components per shard or block, to bound task memory.
TILE_VALUES = 2**21

_INDEX_SCHEMA = (
    "id bigint, vector {}, bits binary, scale double, offset double, error double"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitIndex:
    """An index of valid vectors and their quantized codes, materialized to shared storage."""

    rows: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        min_bits: int = 256,
        centroid_sample_size: int = CENTROID_SAMPLE_SIZE,
        seed: int = 0,
    ) -> "BitIndex":
        """Build an index from the `vec_id` and `embedding` columns.

        Vectors are centered on the mean of a sample of `centroid_sample_size` rows. Rows with a
        null id are dropped, as are vectors that are null, empty or all zeros, or that contain a
        null or non-finite component.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        sample = (
            valid_df.orderBy(xxhash64("id"), "id").limit(centroid_sample_size).toArrow()
        )
        centroids = {
            dim: _to_matrix(rows).mean(axis=0)
            for dim, rows in _group_by_dimension(sample)
        }
        quantizer = Quantizer(centroids, min_bits, seed)
        schema = _INDEX_SCHEMA.format(dict(valid_df.dtypes)["vector"])
        quantized_df = valid_df.mapInArrow(
            partial(_quantize_batches, quantizer=quantizer), schema
        )
        return cls(materialize(quantized_df), quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        tile_values: int = TILE_VALUES,
    ) -> DataFrame:
        """Return the top `k` neighbors of each query by inner product.

        The output columns are `query_id`, a 1-based `rank`, `vec_id` and the exact `score`.

        `queries` has the same schema and validation as the input to `build`. Each query is compared
        with vectors that have the same dimension and a different id. A true neighbor is missed only
        if its score is underestimated by more than `confidence` standard errors. Ties are broken by
        the smaller id. Rows that share an id are deduplicated, keeping the highest score.
        """
        spark = queries.sparkSession
        query_df = _filter_valid_embeddings(queries)
        n_shards, n_blocks = (
            _count_partitions(df, tile_values) for df in (self.rows, query_df)
        )
        n_tasks = min(n_shards * n_blocks, int(spark.conf.get(PARTITIONS_SETTING)))
        tile_id = col("shard").cast("bigint") * n_blocks + col("block")
        replicated_dfs = (
            query_df.select(
                "*",
                _own(n_blocks).alias("block"),
                _explode_partition_ids(n_shards).alias("shard"),
            ),
            self.rows.select(
                "*",
                _own(n_shards).alias("shard"),
                _explode_partition_ids(n_blocks).alias("block"),
            ),
        )
        grouped_queries, grouped_index = (
            df.withColumn("tile", tile_id)
            .repartition(4 * n_tasks, "tile")
            .groupBy("tile")
            for df in replicated_dfs
        )
        quantizer = self.quantizer

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            index_by_dim = dict(_group_by_dimension(shard))
            hits = (
                batch
                for dim, rows in _group_by_dimension(block)
                if dim in index_by_dim
                for batch in _top_k_hits(
                    rows, index_by_dim[dim], quantizer, k, confidence
                )
            )
            return pa.Table.from_batches(hits, _HITS_SCHEMA)

        hits_df = (
            grouped_queries.cogroup(grouped_index)
            .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
            .repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        ranked_df = top_k_per_group(
            hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a finite, nonzero embedding.

    Single-precision vectors are stored and shuffled as is; `_to_matrix` upcasts them to float64.
    """
    vector = col("embedding")
    if dict(embeddings.dtypes).get("embedding") != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_df = limit_arrow_batch_size(embeddings).filter(is_valid)
    return valid_df.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def _count_partitions(df: DataFrame, tile_values: int) -> int:
    return math.ceil((df.agg(F.sum(size("vector"))).first()[0] or 1) / tile_values)


def _own(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = pc.list_value_length(table["vector"])
    for dim in pc.unique(dims).to_pylist():
        yield dim, table.filter(pc.equal(dims, dim)).combine_chunks().to_batches()[0]


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["vector"].flatten(), np.float64).reshape(len(batch), -1)


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, rows in _group_by_dimension(pa.table(batch)):
            bits, *corrections = quantizer.encode(_to_matrix(rows))
            packed = to_binary_array(
                bits, np.arange(len(rows) + 1) * bits.shape[1]
            ).cast(pa.binary())
            names = [*rows.column_names, *Codes._fields]
            yield pa.record_batch([*rows.columns, packed, *corrections], names=names)


def _top_k_hits(
    block: pa.RecordBatch,
    shard: pa.RecordBatch,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    shard = _drop_excess_duplicates(shard, k + 1)
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block)
    vec_ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard)
    bits = flatten_bytes(shard["bits"])[0].reshape(len(shard), -1)
    codes = Codes(bits, *(shard[name].to_numpy() for name in Codes._fields[1:]))
    # Raise the limit because vectors that share an id can occupy several top-k slots.
    limit = k + len(vec_ids) - len(np.unique(vec_ids))
    for chunk, estimate, error in quantizer.estimates(queries, codes):
        is_eligible = query_ids[chunk, None] != vec_ids
        margin = np.multiply(error, confidence, out=error)
        rows, cols, scores = rerank(
            queries[chunk], vectors, estimate, margin, is_eligible, limit
        )
        order = np.lexsort((vec_ids[cols], -scores, rows))
        top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < limit]
        hits = [
            query_ids[chunk][rows[top_idx]],
            vec_ids[cols[top_idx]],
            scores[top_idx],
        ]
        yield pa.record_batch(hits, schema=_HITS_SCHEMA)


def _drop_excess_duplicates(shard: pa.RecordBatch, max_copies: int) -> pa.RecordBatch:
    """Keep the `max_copies` smallest ids per distinct vector, since ties favor smaller ids."""
    vectors = _to_matrix(shard)
    vector_bytes = to_binary_array(
        vectors, np.arange(len(shard) + 1) * vectors[0].nbytes
    )
    pairs = np.column_stack([vector_bytes.dictionary_encode().indices, shard["id"]])
    pairs, first_idx = np.unique(pairs, axis=0, return_index=True)
    duplicate_rank = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    return shard.take(first_idx[duplicate_rank < max_copies])
