"""Equal-weight soft-voting ensemble of a random forest, gradient-boosted trees and elastic-net logistic regression.

All three are distributed MLlib estimators. Input rows need a `label` and a `features` array.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.operators import metrics, sampling
from crawlrisk.session import (
    WIDE_TABLE_SETTINGS,
    default_settings,
    materialize,
    run_concurrently,
)

_MODEL_TYPES = {
    "forest": RandomForestClassificationModel,
    "boost": GBTClassificationModel,
    "logistic": LogisticRegressionModel,
}
MEMBERS = tuple(_MODEL_TYPES)

# A fit makes hundreds of passes, so tasks must be large enough to amortize scheduling and small enough to cache.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000
# Core counts are usually a multiple of this, and a few leftover tasks would add a nearly idle wave to every pass.
_TASK_MULTIPLE = 4
_FITS_PER_CORE = 2
# Concurrent fits all hold their partially built forests on the driver and share one scheduler.
_MAX_CONCURRENT_FITS = 16
# Below this row count, clustering similar rows for cache locality costs more than it saves.
_MIN_ROWS_TO_GROUP = 100_000
# Size of the pilot forest used to cluster similar rows. It only sets the sort order and is not part of the ensemble.
_PILOT_ROWS = 20_000
_PILOT_TREES = 8
_PILOT_DEPTH = 7


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and random seed for the three models."""

    seed: int = sampling.SEED
    forest_trees: int = 100
    forest_depth: int = 10
    boosted_trees: int = 100
    boosted_depth: int = 6
    learning_rate: float = 0.1
    l1_share: float = 0.5
    logistic_iterations: int = 10_000
    logistic_tolerance: float = 1e-4


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class Ensemble:
    """Fitted models, keyed by member name."""

    models: Mapping[str, ProbabilisticClassificationModel]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        ids: Sequence[str],
        settings: ModelSettings = DEFAULT_SETTINGS,
        members: Sequence[str] = MEMBERS,
        n_fits: int = 1,
    ) -> Self:
        """Fit the members concurrently on the same rows. Raises `MissingClassError` unless both classes are present.

        When `n_fits` fits share the cluster, each one uses fewer, larger tasks.
        """
        class_counts = sampling.count_by_class(rows)
        vectors = materialize_vectors(
            rows,
            ids,
            sum(class_counts.values()),
            n_fits,
            for_trees=set(members) != {"logistic"},
        )
        return cls.fit_vectors(vectors, class_counts, settings, members)

    @classmethod
    def fit_vectors(
        cls,
        vectors: DataFrame,
        class_counts: sampling.ClassSizes,
        settings: ModelSettings,
        members: Sequence[str] = MEMBERS,
    ) -> Self:
        """Like `fit`, but takes the output of `materialize_vectors` (or a subset of it) and its class counts."""
        if len(class_counts) < 2:
            raise MissingClassError(
                f"training needs rows of both classes, but the counts by label are {class_counts}"
            )
        estimators = _build_estimators(settings, n_rows=sum(class_counts.values()))
        training = sampling.balanced_weights(
            vectors.select("label", "features"), class_counts
        )
        models = run_concurrently(
            vectors.sparkSession,
            [partial(estimators[name].fit, training) for name in members],
        )
        for model in models:
            model.setProbabilityCol("_probability").setPredictionCol(
                ""
            ).setRawPredictionCol("")
        return cls(dict(zip(members, models, strict=True)))

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace `features` with each member's probability `p_<member>`, their mean `score` and the `prediction`."""
        return self.score_vectors(with_feature_vector(rows))

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Like `score`, but expects `features` to already be a vector column."""
        for name, model in self.models.items():
            probability = vector_to_array(F.col("_probability"))[1]
            vectors = (
                model.transform(vectors)
                .withColumn(f"p_{name}", probability)
                .drop("_probability")
            )
        vote_weights = {f"p_{name}": 1.0 for name in self.models}
        return metrics.predict_label(
            metrics.soft_vote(vectors.drop("features"), vote_weights)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each model to a new subfolder."""
        run_concurrently(
            spark,
            [
                partial(model.save, f"{folder}/{name}")
                for name, model in self.models.items()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the three models written by `save`."""
        loaders = [
            partial(model_type.load, f"{folder}/{name}")
            for name, model_type in _MODEL_TYPES.items()
        ]
        return cls(dict(zip(MEMBERS, run_concurrently(spark, loaders), strict=True)))


def filter_train_split(assembled: DataFrame) -> DataFrame:
    """Return the rows in the 'train' split."""
    return assembled.filter("split = 'train'")


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Convert the `features` array to the vector type that MLlib expects."""
    return rows.withColumn("features", array_to_vector(F.col("features")))


def materialize_vectors(
    rows: DataFrame,
    ids: Sequence[str],
    n_rows: int,
    n_fits: int = 1,
    for_trees: bool = True,
) -> DataFrame:
    """Materialize rows with feature vectors, in a layout that depends only on the data, `n_rows` and `n_fits`.

    Bagging is seeded per partition, so this makes the forest reproducible across clusters and input partitionings.

    Every pass adds each row to the histograms of its tree nodes, which together far exceed the CPU cache. For large
    fits with `for_trees` set, similar rows are therefore sorted together to improve cache locality.
    """
    vectors = with_feature_vector(
        rows.repartition(_tasks_per_fit(n_rows, n_fits), *ids)
    )
    with default_settings(rows.sparkSession, WIDE_TABLE_SETTINGS):
        if (
            for_trees
            and n_rows >= _MIN_ROWS_TO_GROUP
            and (pilot := _fit_pilot_forest(rows, ids, n_rows))
        ):
            with_leaves = pilot.transform(vectors).withColumn(
                "_leaves", vector_to_array(F.col("_leaves"))
            )
            return materialize(
                with_leaves.sortWithinPartitions("_leaves", *ids).drop("_leaves")
            )
        return materialize(vectors.sortWithinPartitions(*ids))


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of this size the cluster can cache at once. Concurrent fits use idle time between jobs."""
    cores = spark.sparkContext.defaultParallelism
    max_cached_fits = max(cores * _MAX_ROWS_PER_TASK // max(n_rows, 1), 1)
    return min(max_cached_fits, _FITS_PER_CORE * cores, _MAX_CONCURRENT_FITS)


def _tasks_per_fit(n_rows: int, n_fits: int) -> int:
    """Return the task count that balances per-task work against overhead when `n_fits` fits share the cluster.

    In every pass, each task shuffles a histogram per active tree node and reports to the driver, regardless of its row
    count. More tasks mean more overhead but less work per task, so the optimum scales with the square root of `n_rows`.
    """
    optimal_tasks = math.sqrt(n_rows / (_MIN_ROWS_PER_TASK * max(n_fits, 1)))
    rounded_tasks = (
        math.ceil(optimal_tasks)
        if optimal_tasks < _TASK_MULTIPLE
        else _TASK_MULTIPLE * round(optimal_tasks / _TASK_MULTIPLE)
    )
    return max(math.ceil(n_rows / _MAX_ROWS_PER_TASK), rounded_tasks, 1)


def _fit_pilot_forest(
    rows: DataFrame, ids: Sequence[str], n_rows: int
) -> RandomForestRegressionModel | None:
    """Fit a forest on about `_PILOT_ROWS` rows to cluster rows by `_leaves`. Returns None if the sample is empty."""
    sampled_rows = sampling.filter_labelled(rows).filter(
        F.xxhash64(*ids) % math.ceil(n_rows / _PILOT_ROWS) == 0
    )
    sample = materialize_vectors(sampled_rows, ids, _PILOT_ROWS, for_trees=False)
    # On 0/1 labels a regressor finds the same splits as a classifier, and it also accepts a single-class sample.
    pilot = RandomForestRegressor(
        numTrees=_PILOT_TREES,
        maxDepth=_PILOT_DEPTH,
        featureSubsetStrategy="sqrt",
        predictionCol="",
        leafCol="_leaves",
        seed=sampling.SEED,
    )
    return None if sample.isEmpty() else pilot.fit(sample)


def _build_estimators(settings: ModelSettings, n_rows: int) -> dict:
    """Build the estimators. The forest and logistic regression use balanced class weights; the boosted trees do not."""
    return {
        "forest": RandomForestClassifier(
            numTrees=settings.forest_trees,
            maxDepth=settings.forest_depth,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            # Avoid traversing every tree from the root for each row on every pass.
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=settings.seed,
        ),
        "boost": GBTClassifier(
            maxIter=settings.boosted_trees,
            maxDepth=settings.boosted_depth,
            stepSize=settings.learning_rate,
            checkpointInterval=5,
            seed=settings.seed,
        ),
        # MLlib averages the loss, so a regParam of 1 / n_rows weights the penalty equally with the summed loss.
        "logistic": LogisticRegression(
            regParam=1 / n_rows,
            elasticNetParam=settings.l1_share,
            standardization=False,
            maxIter=settings.logistic_iterations,
            tol=settings.logistic_tolerance,
            weightCol="weight",
        ),
    }
