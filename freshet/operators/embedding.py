"""Text embedding on the executors with a pluggable model."""

import logging
import string
import sys
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes full texts and returns one vector per text, or None for a failed text. May also raise.
Model = Callable[[list[str]], Sequence[Sequence[float] | None]]

MAX_ATTEMPTS = 3
HASHED_DIMENSIONS = 512
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


def texts_per_call(batch_size: int) -> Callable[[Model], Model]:
    """Set the batch size of a model that attempts every text in each call.

    Undecorated models receive one text per call: if one raised partway through a batch, there
    would be no way to tell which texts had consumed an attempt.
    """

    def decorator(model: Model) -> Model:
        model.texts_per_call = batch_size
        return model

    return decorator


@texts_per_call(64)
def hashed_words(texts: list[str]) -> np.ndarray:
    """Embed texts offline using signed feature hashing with log-scaled term frequencies.

    Texts that share words have similar vectors. The last dimension is a small constant, so that no
    text maps to the zero vector.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
    words = pc.utf8_trim(pc.list_flatten(tokens), PUNCTUATION).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    text_word_pairs = (
        pc.list_parent_indices(tokens).to_numpy() * len(vocabulary)
        + words.indices.to_numpy()
    )
    distinct_pairs, counts = np.unique(text_word_pairs, return_counts=True)
    text_indices, word_indices = np.divmod(distinct_pairs, len(vocabulary))

    hashes, is_negative = np.divmod(pd.util.hash_array(vocabulary, categorize=False), 2)
    dimension = (hashes % (HASHED_DIMENSIONS - 1)).astype(np.int64)
    sign = np.where(is_negative, -1.0, 1.0) * (vocabulary != "")
    vectors = np.zeros((len(texts), HASHED_DIMENSIONS))
    np.add.at(
        vectors,
        (text_indices, dimension[word_indices]),
        sign[word_indices] * (1 + np.log(counts)),
    )
    vectors[:, -1] = 0.01
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embedding_udf(model: Model = hashed_words) -> Callable[[Column | str], Column]:
    """Build a UDF that embeds a text column, returning null for null or empty text.

    Failed texts are retried individually and get a null vector after `MAX_ATTEMPTS` attempts.
    """
    batch_size = getattr(model, "texts_per_call", 1)

    @arrow_udf("array<float>")
    def text_embedding(texts: pa.Array) -> pa.Array:
        vectors = []
        for batch in batched(texts.to_pylist(), batch_size):
            non_empty = [text for text in batch if text]
            embeddings = iter(
                _embed_with_retries(model, non_empty) if non_empty else ()
            )
            vectors += [next(embeddings) if text else None for text in batch]
        return pa.array(vectors, pa.list_(pa.float32()))

    return text_embedding


def embed(df: DataFrame, text_col: str, model: Model = hashed_words) -> DataFrame:
    """Replace `text_col` with an `embedding` column, dropping rows with null or empty text."""
    # Spark never copies a nondeterministic UDF into a downstream filter, so the model runs once.
    vector = embedding_udf(model).asNondeterministic()(text_col)
    return df.where(col(text_col) != "").withColumn("embedding", vector).drop(text_col)


def _embed_with_retries(model: Model, texts: list[str]) -> list[np.ndarray | None]:
    vectors = _try_embed(model, texts)
    for _ in range(MAX_ATTEMPTS - 1):
        pairs = zip(texts, vectors)
        vectors = [
            _try_embed(model, [text])[0] if vec is None else vec for text, vec in pairs
        ]
    return vectors


def _try_embed(model: Model, texts: list[str]) -> list[np.ndarray | None]:
    """Return each text's vector, or None where the model failed to produce a finite vector."""
    try:
        vectors = [
            np.asarray(vec, np.float32)
            for _, vec in zip(texts, model(texts), strict=True)
        ]
    except Exception as error:
        logging.getLogger(__name__).warning(
            "Embedding %d texts failed: %r", len(texts), error
        )
        return [None] * len(texts)
    return [
        vec if vec.ndim == 1 and np.isfinite(vec).all() else None for vec in vectors
    ]
