"""A preprocessor and an ensemble that are fitted together and saved as a single model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from crawlrisk import schemas
from crawlrisk.ml.ensemble import (
    DEFAULT_SETTINGS,
    Ensemble,
    ModelSettings,
    filter_train_split,
)
from crawlrisk.ml.preparation import Preprocessor, TrainingTable
from crawlrisk.session import run_concurrently


@dataclass(frozen=True)
class Classifier:
    """Scores rows from their raw feature columns, using the encodings and statistics fitted on the training set."""

    preparation: Preprocessor
    ensemble: Ensemble

    @classmethod
    def fit(
        cls, table: TrainingTable, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Fit the ensemble on the table's training split."""
        return cls(
            table.preparation(),
            Ensemble.fit(filter_train_split(table.assembled()), table.ids, settings),
        )

    def score(
        self, rows: DataFrame, ids: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the `ids` and `keep` columns with each member's probability, the `score` and the `prediction`."""
        schemas.require_columns(
            rows, self.preparation.coding.features, "the table to score"
        )
        return self.ensemble.score(self.preparation.apply(rows, ids, keep))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier to a new folder."""
        run_concurrently(
            spark,
            [
                partial(stage.save, spark, folder)
                for stage in (self.preparation, self.ensemble)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by `save`."""
        return cls(Preprocessor.load(spark, folder), Ensemble.load(spark, folder))
