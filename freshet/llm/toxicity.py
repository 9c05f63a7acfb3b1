"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training uses a bounded sample of the labeled documents. Scoring is a single pass over the texts
and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from freshet.llm.batches import sanitized_text, with_arrow_column
from freshet.llm.toxicity_features import (
    WEIGHT_TIERS,
    WORD_LISTS,
    Lexicons,
    distinct_terms,
    families,
    extract_features,
)
from freshet.operators.joins import drop_nulls
from freshet.operators.ranking import top_k_per_group
from freshet.session import materialize, unique_name

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_TERMS = 20_000

NUM_FOLDS = 5
# A term's weight is the toxic fraction of the examples containing it, smoothed by adding this many
# non-toxic examples.
CLEAN_PRIOR = 3
# Every Nth example of each class is held out from training and used for calibration.
CALIBRATION_STRIDE = 3

_ALL_FOLDS = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. Always predicts `base_rate` if fit on fewer than two classes."""

    base_rate: float
    lexicons: Lexicons | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that `text` is toxic, computed from the full text and nothing else.

        Every row is scored. Null text is treated as an empty string.
        """
        if self.trees is None:
            return documents.withColumn(output_col, lit(self.base_rate))
        features_col, margin_col, score_col = map(
            unique_name, ("features", "margin", "score")
        )
        df = _with_features(documents, features_col, lit(_ALL_FOLDS), self.lexicons)
        df = _with_margin(df, self.trees, features_col, margin_col)
        params = {
            self.calibration.featuresCol: margin_col,
            self.calibration.predictionCol: score_col,
        }
        df = self.calibration.transform(df, params)
        return df.withColumn(output_col, col(score_col)).drop(
            features_col, margin_col, score_col
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    n_trees: int = 16,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples up to `max_examples` documents by id hash and removes near-duplicates, then learns a
    lexicon of up to `max_terms` words and stems, the trees and the calibration model.
    Null labels and ids are ignored. An id with conflicting labels is treated as toxic.
    """
    examples = materialize(_sample_training_examples(documents, labels, max_examples))
    class_counts = dict(examples.groupBy("label").count().collect())
    base_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    if len(class_counts) < 2:
        return ToxicityModel(base_rate)

    lexicons = Lexicons(word_lists, *_learn_term_weights(examples, max_terms))
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("family"))
    features_df = _with_features(examples, "features", col("fold"), lexicons).drop(
        "text"
    )
    # The data is only a few megabytes, so boosting's many short passes run fastest on one partition.
    features_df = features_df.orderBy("family", "label").limit(max_examples)
    train_df = calibration_df = features_df = materialize(
        features_df.withColumn("turn", row_number)
    )
    if min(class_counts.values()) >= CALIBRATION_STRIDE:
        is_holdout = col("turn") % CALIBRATION_STRIDE == 0
        train_df = features_df.filter(~is_holdout)
        calibration_df = features_df.filter(is_holdout)

    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=tree_depth, stepSize=0.3, seed=0
    )
    trees = classifier.setMaxBins(128).setFeatureSubsetStrategy("0.5").fit(train_df)
    margins_df = _with_margin(calibration_df, trees, "features", "margin")
    calibration = IsotonicRegression(featuresCol="margin").fit(margins_df)
    return ToxicityModel(base_rate, lexicons, trees, calibration)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` with a toxicity score below `threshold`."""
    score_col = unique_name("score")
    return (
        model.score(documents, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample one `text` per `label` and near-duplicate `family`, assigning `fold` by family."""
    valid_labels = (
        drop_nulls(labels, "doc_id", "toxic")
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("double") > 0).cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(valid_labels.orderBy(xxhash64("doc_id")).limit(limit))
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", sanitized_text())
    )
    texts = with_arrow_column(texts, "family", "bigint", families, col("text"))
    texts = texts.withColumn("family", xxhash64(coalesce("family", xxhash64("text"))))
    deduplicated = top_k_per_group(texts, ["family", "label"], ["text"], 1, "copy")
    return deduplicated.select(
        "text", "label", "family", pmod("family", lit(NUM_FOLDS)).alias("fold")
    )


def _learn_term_weights(examples: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the highest-weighted terms with their out-of-fold and full-sample weights."""
    terms = with_arrow_column(
        examples, "terms", "array<string>", distinct_terms, col("text")
    )
    weights = []
    for held_out_fold in (*range(NUM_FOLDS), _ALL_FOLDS):
        is_included = col("fold") != held_out_fold
        toxic_count = count_if(is_included & (col("label") == 1))
        weights.append(toxic_count / (count_if(is_included) + CLEAN_PRIOR))
    top_terms = (
        terms.select("fold", "label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array(*weights).alias("weights"))
        .filter(array_max("weights") >= min(WEIGHT_TIERS))
        .orderBy(array_max("weights").desc(), "term")
        .limit(limit)
        .toArrow()
    )
    terms, weights = (top_terms[name].combine_chunks() for name in ("term", "weights"))
    return (
        terms.cast(pa.large_string()),
        weights.flatten().to_numpy().reshape(-1, NUM_FOLDS + 1).T,
    )


def _with_features(
    df: DataFrame, output_col: str, fold: Column, lexicons: Lexicons
) -> DataFrame:
    broadcast_lexicons = df.sparkSession.sparkContext.broadcast(vars(lexicons))

    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return extract_features(texts, folds, Lexicons(**broadcast_lexicons.value))

    df = with_arrow_column(
        df, output_col, "array<double>", featurize, sanitized_text(), fold
    )
    return df.withColumn(output_col, array_to_vector(output_col))


def _with_margin(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    """Add the raw margin, which is the weighted sum of the tree predictions."""
    disabled_outputs = {trees.probabilityCol: "", trees.predictionCol: ""}
    params = {trees.featuresCol: features_col, trees.rawPredictionCol: output_col}
    df = trees.transform(df, params | disabled_outputs)
    return df.withColumn(output_col, vector_to_array(output_col)[1])
