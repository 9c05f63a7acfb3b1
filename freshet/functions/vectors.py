"""Vector search routines that run on executors, one Arrow batch at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An array of ids and a matrix with one unit vector row per id.
Vectors = tuple[pa.Array, np.ndarray]

HIT_COLUMNS = ("query_id", "vec_id", "similarity")
DOT_PRODUCT_TOLERANCE = 1e-12

_MAX_BLOCK_VALUES = 2**21


def group_by_dimension(batch: pa.Table | pa.RecordBatch) -> dict[int, Vectors]:
    """Group ids and L2-normalized vectors by dimension. All vectors must be finite and nonzero."""
    dimensions = pc.list_value_length(batch["vector"])
    groups = {}
    for dimension in pc.unique(dimensions).to_pylist():
        group = batch.filter(pc.equal(dimensions, dimension))
        values = np.asarray(pc.list_flatten(group["vector"]), np.float64).reshape(
            -1, dimension
        )
        # Scale by the largest absolute value first so that squaring does not overflow.
        values = values / np.abs(values).max(axis=1, keepdims=True)
        unit_vectors = values / np.sqrt((values * values).sum(axis=1, keepdims=True))
        groups[dimension] = pa.chunked_array(group["id"]).combine_chunks(), unit_vectors
    return groups


def top_k_hits(
    queries: dict[int, Vectors], candidates: dict[int, Vectors], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates of the same dimension; ties go to the lower id."""
    for dimension in queries.keys() & candidates.keys():
        yield from _top_k_for_dimension(queries[dimension], candidates[dimension], k)


def top_k_from_shortlist(
    queries: Vectors, candidates: Vectors, rows: np.ndarray, columns: np.ndarray, k: int
) -> pa.RecordBatch:
    """Like `top_k_hits`, but only for the (query, candidate) index pairs in `rows`, `columns`."""
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    # Rounding error in a matrix product depends on row position. Rescore the shortlist
    # pairwise so that identical vectors get identical similarities in every task.
    similarity = np.empty(len(rows))
    for block in row_blocks(len(rows), candidate_vectors.shape[1]):
        similarity[block] = (
            query_vectors[rows[block]] * candidate_vectors[columns[block]]
        ).sum(axis=1)
    order = np.lexsort((np.asarray(pc.rank(candidate_ids))[columns], -similarity, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    hits = [
        query_ids.take(rows[top_k]),
        candidate_ids.take(columns[top_k]),
        similarity[top_k],
    ]
    return pa.record_batch(hits, names=HIT_COLUMNS)


def row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that keep each block of a matrix within a fixed memory budget."""
    block_size = max(_MAX_BLOCK_VALUES // n_columns, 1)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _top_k_for_dimension(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    k = min(k, len(candidate_ids))
    for block in row_blocks(len(query_ids), len(candidate_ids)):
        scores = query_vectors[block] @ candidate_vectors.T
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        shortlist = np.nonzero(scores >= kth_score - DOT_PRODUCT_TOLERANCE)
        yield top_k_from_shortlist(
            (query_ids[block], query_vectors[block]), candidates, *shortlist, k
        )
