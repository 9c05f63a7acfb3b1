"""Helpers for running NumPy code on small Arrow batches of text inside Spark tasks."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: intermediate arrays use roughly 20x the size of the input text.
BATCH_BYTES = 4 * 2**20


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit to `BATCH_BYTES` if unset, and return `df`."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def with_arrow_column(
    df: DataFrame,
    name: str,
    data_type: str,
    func: Callable[..., pa.Array],
    *inputs: Column
) -> DataFrame:
    """Add a column computed by applying `func` to Arrow batches of `inputs`."""

    @arrow_udf(data_type)
    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Mark the UDF nondeterministic so Spark does not duplicate it in every downstream filter.
    return limit_arrow_batch_size(df).withColumn(
        name, compute_batch.asNondeterministic()(*inputs)
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Broadcast:
    """Create a broadcast whose value is built once per Python worker and reused across tasks."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(factory)))
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets (the zero-copy inverse of `flatten_bytes`)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split `values` into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_parts(
    parts: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Take the binary `parts` at `indices` and concatenate each group delimited by `offsets`."""
    data, byte_offsets = flatten_bytes(parts.take(indices))
    return to_binary_array(data, byte_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `members`."""
    lookup_table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


class _DeferredCall:
    """Defers a function call until unpickling, which returns the call's result."""

    def __init__(self, func: Callable, *args: object):
        self.call = func, args

    def __reduce__(self) -> tuple:
        return self.call
