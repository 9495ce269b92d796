"""Preprocess any labelled table into model input: encode, impute, prune, select, scale and assemble features.

Encoding, imputation and correlation pruning are fitted on all labelled rows; feature selection and scaling are
fitted on the training split only. Fitting takes a fixed number of aggregation passes regardless of feature count.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.functions.sql import quoted
from crawlrisk.operators import cleaning, encoding, sampling, statistics
from crawlrisk.session import (
    is_small,
    materialize_as_table,
    run_concurrently,
    create_local_table,
)
from crawlrisk.sources import storage


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted encoding state: a vocabulary for each text feature and an imputation mean for each numeric feature."""

    features: Sequence[str]
    vocabularies: Mapping[str, DataFrame]
    means: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the vocabularies and means on `df`. A numeric feature with no finite values is imputed with 0."""
        text_cols, numeric_cols = cleaning.split_columns_by_type(df, features)
        vocabularies, means = run_concurrently(
            df.sparkSession,
            [
                lambda: encoding.fit_vocabularies(df, text_cols),
                lambda: cleaning.compute_column_means(df, numeric_cols),
            ],
        )
        return cls(
            features, vocabularies, {name: mean or 0.0 for name, mean in means.items()}
        )

    def only(self, features: Sequence[str]) -> Self:
        """Return the encoding restricted to the given features."""
        vocabularies = {
            name: vocab_df
            for name, vocab_df in self.vocabularies.items()
            if name in features
        }
        return type(self)(
            features,
            vocabularies,
            {name: mean for name, mean in self.means.items() if name in features},
        )

    def apply(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Encode and impute each feature as a non-null double."""
        encoded_df = encoding.label_encode(df, self.vocabularies, ids)
        return cleaning.impute_mean(
            encoded_df, {**self.means, **dict.fromkeys(self.vocabularies, 0.0)}
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted encoding and scaling that apply the training-time transformations to new data."""

    coding: FeatureEncoding
    scaling: statistics.Scaling

    def apply(
        self, df: DataFrame, ids: Sequence[str], passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Transform raw feature columns, returning `ids`, `passthrough_cols` and the `features` array."""
        return self.assemble_features(
            self.coding.apply(df, ids), [*ids, *passthrough_cols]
        )

    def assemble_features(
        self, encoded_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return `passthrough_cols` and a `features` array of the selected features' unscaled, then scaled, values.

        The column's metadata holds the ordered feature names and the fitted statistics.
        """
        names = self.coding.features
        exprs = [
            *map(quoted, names),
            *(statistics.standardize_expr(name, self.scaling) for name in names),
        ]
        metadata = {
            "features": list(names),
            "statistics": json.dumps(self._statistics()),
        }
        return encoded_df.select(
            *passthrough_cols,
            F.expr(f"array({', '.join(exprs)})").alias("features", metadata=metadata),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessor to a new directory."""
        for index, vocab_df in enumerate(self.coding.vocabularies.values()):
            vocab_df.write.parquet(f"{path}/vocabulary-{index}")
        metadata = {
            "features": list(self.coding.features),
            "text_features": list(self.coding.vocabularies),
        }
        storage.write_text(
            spark, f"{path}/preparation.json", json.dumps(metadata | self._statistics())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by `save`."""
        metadata = json.loads(storage.read_text(spark, f"{path}/preparation.json"))
        vocabularies = {
            name: spark.read.parquet(f"{path}/vocabulary-{index}")
            for index, name in enumerate(metadata["text_features"])
        }
        return cls(
            FeatureEncoding(metadata["features"], vocabularies, metadata["means"]),
            metadata["scaling"],
        )

    def _statistics(self) -> dict:
        return {"means": self.coding.means, "scaling": self.scaling}


class TrainingTable:
    """A table's labelled rows, with lazily computed and cached splits and statistics.

    `features` defaults to every feature column that is not suspected of label leakage. If `split` is false, all
    rows are assigned to the training split.
    """

    def __init__(
        self,
        table: DataFrame,
        ids: Sequence[str],
        features: Sequence[str] | None = None,
        seed: int = sampling.SEED,
        split: bool = True,
    ) -> None:
        if features is None:
            features = [
                name
                for name in cleaning.get_feature_columns(table)
                if not cleaning.is_leaky_feature(name)
            ]
        if not features:
            raise ValueError("the training table has no feature columns")
        self.ids = list(ids)
        self.features = list(features)
        self.seed = seed
        self._table = sampling.filter_labelled(table)
        self._split = split

    @cached_property
    def rows(self) -> DataFrame:
        """The labelled rows with a `split` column."""
        if not self._split:
            return self._table.withColumn("split", F.lit("train"))
        return sampling.stratified_split(self._table, self.ids, self.seed)

    @cached_property
    def coding(self) -> FeatureEncoding:
        """The feature encoding, fitted on all splits."""
        return FeatureEncoding.fit(self._table, self.features)

    @cached_property
    def matrix(self) -> DataFrame:
        """The feature matrix: ID columns, `split`, `label` and the features encoded as doubles."""
        split_df, encoder = run_concurrently(
            self._table.sparkSession, [lambda: self.rows, lambda: self.coding]
        )
        encoded_df = encoder.apply(
            split_df.selectExpr(
                *map(quoted, [*self.ids, "split", "label", *self.features])
            ),
            self.ids,
        )
        # Recomputing a projection on each pass is cheaper than materializing it, but recomputing a shuffle join is not.
        return (
            encoded_df
            if all(map(is_small, encoder.vocabularies.values()))
            else materialize_as_table(encoded_df)
        )

    @cached_property
    def correlations(self) -> dict[tuple[str, str], float]:
        """The absolute correlation of each pair of non-constant features, over all splits."""
        return statistics.correlation_matrix(
            self.matrix, self.features, self._moments.values()
        )

    @cached_property
    def f_scores(self) -> dict[str, float | None]:
        """Each feature's ANOVA F-score on the training split."""
        return statistics.anova_f(self.features, self._train_moments)

    @cached_property
    def scaling(self) -> statistics.Scaling:
        """Each feature's mean and standard deviation on the training split."""
        return statistics.fit_scaling(self.features, self._train_moments)

    def candidate_scores(
        self, feature_subset: Sequence[str] | None = None
    ) -> dict[str, float | None]:
        """Return the F-scores of the features (or `feature_subset`) that remain after correlation pruning."""
        candidates = statistics.prune_correlated(
            feature_subset or self.features, self.correlations
        )
        return {name: self.f_scores[name] for name in candidates}

    def selected(self, feature_subset: Sequence[str] | None = None) -> list[str]:
        """Return the features selected as model input, in column order."""
        return statistics.select_k_best(self.candidate_scores(feature_subset))

    def preparation(self, feature_subset: Sequence[str] | None = None) -> Preprocessor:
        """Return a fitted `Preprocessor` for the selected features."""
        selected = self.selected(feature_subset)
        return Preprocessor(
            self.coding.only(selected), {name: self.scaling[name] for name in selected}
        )

    def assembled(self, feature_subset: Sequence[str] | None = None) -> DataFrame:
        """Return the model input: ID columns, `split`, `label` and the `features` array."""
        return self.preparation(feature_subset).assemble_features(
            self.matrix, [*self.ids, "split", "label"]
        )

    def feature_report(self) -> DataFrame:
        """Report each feature column's selection outcome: 'suspect', 'correlated', 'weak' or 'selected'."""
        columns = cleaning.get_feature_columns(self._table)
        text_cols, _ = cleaning.split_columns_by_type(self._table, columns)
        scores = self.candidate_scores()
        outcomes = {
            **dict.fromkeys(columns, "suspect"),
            **dict.fromkeys(self.features, "correlated"),
            **dict.fromkeys(scores, "weak"),
            **dict.fromkeys(self.selected(), "selected"),
        }
        return create_local_table(
            self._table.sparkSession,
            [
                (name, pos, name in text_cols, outcomes[name], scores.get(name))
                for pos, name in enumerate(columns, 1)
            ],
            "feature string, position int, is_text boolean, outcome string, f_score double",
        )

    @cached_property
    def _moments(self) -> dict[tuple, statistics.Moments]:
        return statistics.compute_grouped_moments(
            self.matrix, self.features, ["split", "label"]
        )

    @property
    def _train_moments(self) -> list[statistics.Moments]:
        return [
            moments for (split, _), moments in self._moments.items() if split == "train"
        ]
