"""Classifier training, persistence, inference and evaluation for rows with a ``label`` and a ``split``.

The classifier is a regularized logistic regression. It has a unique optimum and uses no random sampling, so the same
training rows produce the same model regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import finite_or_null
from fleetsignals.learning.store import ModelStore
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# IDs divisible by this value are assigned to the test split.
TEST_SPLIT_MODULUS = 5

Features = Mapping[str, Column]


def split_by_id(label_id: Column) -> Column:
    """Assign the ``test`` or ``train`` split by label ID, or ``unlabelled`` if the ID is null."""
    return (
        F.when(label_id % TEST_SPLIT_MODULUS == 0, TEST)
        .when(label_id.isNotNull(), TRAIN)
        .otherwise(UNLABELLED)
    )


def clip_feature(
    value: Column | str, low: float, high: float, fill_value: float
) -> Column:
    """Impute null and non-finite values, then clip to the given bounds so sentinel values cannot skew the fit."""
    return F.least(
        F.greatest(F.coalesce(finite_or_null(value), F.lit(fill_value)), F.lit(low)),
        F.lit(high),
    )


def with_probability(df: DataFrame, features: Features, store: ModelStore) -> DataFrame:
    """Train a binary classifier and add ``score``, the predicted probability that ``label`` is true.

    The score is 0.5 if either class is missing from the training split. The ROC AUC on the test split is stored with
    the model.
    """
    df, version_dir = materialize(df), store.new_fit()
    train_counts, test_counts = _label_counts(df)
    scored = df.withColumn("score", F.lit(0.5))
    if len(train_counts) == 2:
        predictions = _fit_and_transform(df, features, [False, True], version_dir)
        scored = predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    auc = None
    if len(test_counts) == 2:
        test_df = scored.filter(F.col("split") == TEST).select(
            "score", F.col("label").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    store.describe(
        {
            **_build_metadata(features, train_counts, test_counts),
            "test_area_under_roc": auc,
        },
        version_dir,
    )
    return scored


def with_prediction(df: DataFrame, features: Features, store: ModelStore) -> DataFrame:
    """Train a classifier and add ``predicted``, the most likely string label; null if there are no training labels.

    ``df`` is scanned multiple times. The accuracy on the test split is stored with the model, along with that of a
    baseline that always predicts the majority class of the training split.
    """
    version_dir = store.new_fit()
    train_counts, test_counts = _label_counts(df)
    majority_label = max(sorted(train_counts), key=train_counts.get, default=None)
    predictions = df.withColumn("predicted", F.lit(majority_label).cast("string"))
    if len(train_counts) > 1:
        labels = sorted(train_counts)
        predicted_label = F.get(F.lit(labels), F.col("prediction").cast("int")).alias(
            "predicted"
        )
        predictions = _fit_and_transform(df, features, labels, version_dir).select(
            *df.columns, predicted_label
        )

    metrics = {"test_accuracy": None, "test_accuracy_of_guessing": None}
    if num_test_rows := sum(test_counts.values()):
        num_correct = predictions.filter(
            (F.col("split") == TEST) & (F.col("predicted") == F.col("label"))
        ).count()
        metrics = dict(
            zip(
                metrics,
                (
                    num_correct / num_test_rows,
                    test_counts.get(majority_label, 0) / num_test_rows,
                ),
            )
        )
    store.describe(
        {**_build_metadata(features, train_counts, test_counts), **metrics}, version_dir
    )
    return predictions


def _label_counts(df: DataFrame) -> tuple[dict, dict]:
    """Return the row counts per label for the training and test splits."""
    counts: dict[str, dict] = {TRAIN: {}, TEST: {}}
    labelled = df.filter(F.col("split").isin(TRAIN, TEST))
    for split, label, count in labelled.groupBy("split", "label").count().collect():
        counts[split][label] = count
    return counts[TRAIN], counts[TEST]


def _fit_and_transform(
    df: DataFrame, features: Features, labels: list, version_dir: SharedPath
) -> DataFrame:
    """Fit on the training split, save the model, and apply the reloaded model to all rows."""
    feature_vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features.values()])
    )
    features_df = df.withColumn("features", feature_vector)
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    train_df = features_df.filter(F.col("split") == TRAIN).select(
        "features", label_index.alias("label")
    )
    path = (version_dir / "model").uri
    LogisticRegression(regParam=0.002, maxIter=50, tol=1e-5).fit(train_df).save(path)
    return LogisticRegressionModel.load(path).transform(features_df)


def _build_metadata(features: Features, train_counts: dict, test_counts: dict) -> dict:
    return {
        "features": list(features),
        "labels": sorted(train_counts),
        "train_rows": sum(train_counts.values()),
        "test_rows": sum(test_counts.values()),
    }
