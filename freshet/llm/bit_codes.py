"""Binary quantization of randomly rotated vectors, based on RaBitQ (Gao and Long).

Each vector's residual from a centroid is randomly rotated and reduced to its sign bits. With three
correction factors per vector, the bits give an unbiased estimate of any inner product and a bound
on its standard error, regardless of how the vectors are distributed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# The top `PILOT_FACTOR * k` estimates are scored exactly to set the reranking threshold.
PILOT_FACTOR = 3

_MAX_BLOCK_VALUES = 2**21
_ROUNDING_TOLERANCE = 1e-5


class Codes(NamedTuple):
    """Packed sign `bits` and the correction factors needed to estimate inner products."""

    bits: np.ndarray
    scale: np.ndarray
    offset: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors relative to the centroid for their dimension, defaulting to the origin.

    Low-dimensional vectors are rotated into `min_bits` dimensions, as error scales as 1/sqrt(bits).
    """

    centres: Mapping[int, np.ndarray]
    min_bits: int = 256
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )

    def encode(self, vectors: np.ndarray) -> Codes:
        centroid, distance, direction = self._rotated(vectors)
        num_bits = direction.shape[1]
        # Cosine similarity of a direction and its signs. A vector at the centroid has no direction.
        cosine = np.where(
            distance > 0, np.abs(direction).sum(axis=1) / np.sqrt(num_bits), 1
        )
        unit_error = (
            np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (num_bits - 1))
            + _ROUNDING_TOLERANCE
        )
        return Codes(
            bits=np.packbits(direction > 0, axis=1),
            scale=distance / (cosine * np.sqrt(num_bits)),
            offset=((vectors - centroid) * centroid).sum(axis=1),
            error=distance * unit_error,
        )

    def estimates(
        self, queries: np.ndarray, codes: Codes
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, estimated inner products and standard errors for each query block."""
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
        for block in _row_blocks(len(queries), len(signs)):
            centroid, distance, direction = self._rotated(queries[block])
            estimate = (direction.astype(np.float32) @ signs.T) * codes.scale
            estimate *= distance[:, None]
            estimate += codes.offset
            estimate += (queries[block] @ centroid)[:, None]
            error_scale = distance + _ROUNDING_TOLERANCE * np.linalg.norm(centroid)
            yield block, estimate, np.outer(error_scale, codes.error)

    def _rotated(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the centroid, and each vector's distance and rotated unit direction from it."""
        dim = vectors.shape[1]
        if dim not in self._rotations:
            num_bits = -(-max(dim, self.min_bits) // 64) * 64
            gaussian = np.random.default_rng([self.seed, dim]).standard_normal(
                (num_bits, dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).T
        centroid = self.centres.get(dim, np.zeros(dim))
        distance = np.linalg.norm(vectors - centroid, axis=1)
        direction = (vectors - centroid) / np.where(distance > 0, distance, 1)[:, None]
        return centroid, distance, direction @ self._rotations[dim]


def rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimate: np.ndarray,
    margin: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact scores of the `allowed` top-`k` candidates.

    The pairs with the highest estimates are scored first. Any other pair is scored only if its
    estimate plus its `margin` is at least the `k`-th highest of those scores.
    """
    pilot_size = min(PILOT_FACTOR * k, len(vectors))
    columns = np.argpartition(estimate, -pilot_size, axis=1)[:, -pilot_size:].ravel()
    rows = np.repeat(np.arange(len(queries)), pilot_size)
    scores = np.where(
        allowed[rows, columns], _exact_scores(queries, vectors, rows, columns), -np.inf
    )
    threshold = np.sort(scores.reshape(-1, pilot_size), axis=1)[
        :, [-min(k, pilot_size)]
    ]
    is_candidate = ~(estimate + margin < threshold)
    is_candidate[rows, columns] = True
    rows, columns = np.nonzero(is_candidate & allowed)
    return rows, columns, _exact_scores(queries, vectors, rows, columns)


def _exact_scores(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products per pair so that equal vectors get identical scores in every task."""
    scores = np.empty(len(rows))
    for block in _row_blocks(len(rows), 16 * vectors.shape[1]):
        scores[block] = (queries[rows[block]] * vectors[columns[block]]).sum(axis=1)
    return scores


def _row_blocks(num_rows: int, width: int) -> Iterator[slice]:
    block_size = max(_MAX_BLOCK_VALUES // width, 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )
