"""Executor-side inverted file (IVF) index for approximate search over unit vectors."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from freshet.functions.vectors import (
    DOT_PRODUCT_TOLERANCE,
    Vectors,
    top_k_from_shortlist,
    row_blocks,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Cells:
    """IVF cells for vectors of a given dimension: the centroid and region id of each cell."""

    centres: np.ndarray
    regions: np.ndarray

    @classmethod
    def train(cls, sample: np.ndarray, n_cells: int, n_regions: int) -> "Cells":
        centroids = _k_means(sample, n_cells)
        return cls(
            centroids,
            _find_nearest_centroids(centroids, _k_means(centroids, n_regions)),
        )

    @classmethod
    def single(cls, length: int) -> "Cells":
        """Create an index that assigns every vector to the same cell."""
        return cls(np.zeros((1, length)), np.zeros(1, np.int64))

    def route(
        self, vectors: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each vector's nearest cell, probe threshold and regions to probe.

        The threshold is the vector's similarity to its `n_probes`-th nearest centroid.
        """
        cell_ids, thresholds, regions = [], [], []
        n_probes = min(n_probes, len(self.centres))
        for block in row_blocks(len(vectors), len(self.centres)):
            scores = vectors[block] @ self.centres.T
            cell_ids.append(scores.argmax(axis=1))
            thresholds.append(np.partition(scores, -n_probes, axis=1)[:, -n_probes])
            probed = (
                scores >= thresholds[-1][:, None]
                if n_probes > 1
                else cell_ids[-1][:, None]
            )
            regions += [
                np.flatnonzero(np.bincount(self.regions[cells])) for cells in probed
            ]
        region_lists = pa.array(regions).cast(pa.list_(pa.int32()))
        return (
            np.concatenate(cell_ids, dtype=np.int32),
            np.concatenate(thresholds),
            region_lists,
        )

    def searches_needed(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Count the cells each query must probe to find the corresponding row of `neighbours`."""
        cell_ids = _find_nearest_centroids(neighbours, self.centres)
        probe_counts = []
        for block in row_blocks(len(queries), len(self.centres)):
            scores = queries[block] @ self.centres.T
            probe_counts.append(
                (scores >= np.take_along_axis(scores, cell_ids[block, None], 1)).sum(
                    axis=1
                )
            )
        return np.concatenate(probe_counts)

    def search(
        self,
        queries: Vectors,
        candidates: Vectors,
        thresholds: np.ndarray,
        cell_ids: np.ndarray,
        k: int,
    ) -> tuple[pa.RecordBatch, int]:
        """Return the top `k` hits per query and the number of similarities computed.

        A query probes only the cells whose centroid similarity meets its threshold.
        """
        query_vectors = queries[1]
        candidate_vectors = candidates[1]
        top_k = np.full((len(query_vectors), k), -np.inf)
        shortlist = []
        n_comparisons = 0
        for cell in np.unique(cell_ids):
            members = np.flatnonzero(cell_ids == cell)
            query_indices = np.flatnonzero(
                query_vectors @ self.centres[cell] >= thresholds - DOT_PRODUCT_TOLERANCE
            )
            n_comparisons += len(query_vectors) + len(query_indices) * len(members)
            for block in row_blocks(max(len(query_indices), 1), len(members)):
                rows = query_indices[block]
                scores = query_vectors[rows] @ candidate_vectors[members].T
                top_k[rows] = np.partition(
                    np.hstack([top_k[rows], scores]), -k, axis=1
                )[:, -k:]
                row, column = np.nonzero(
                    scores >= top_k[rows, :1] - DOT_PRODUCT_TOLERANCE
                )
                shortlist.append((rows[row], members[column], scores[row, column]))
        rows, columns, scores = map(np.concatenate, zip(*shortlist))
        meets_cutoff = scores >= top_k[rows, 0] - DOT_PRODUCT_TOLERANCE
        top_k = top_k_from_shortlist(
            queries, candidates, rows[meets_cutoff], columns[meets_cutoff], k
        )
        return top_k, n_comparisons


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids, seeded with the first vectors. Assumes shuffled input."""
    centroids = vectors[:n_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(vectors, centroids), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = row_blocks(len(vectors), len(centroids))
    return np.concatenate(
        [(vectors[block] @ centroids.T).argmax(axis=1) for block in blocks]
    )
