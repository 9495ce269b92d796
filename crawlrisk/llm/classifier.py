"""Quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting reduces to a linear system
whose size is independent of the data. Each partition computes partial sums of the normal equations, using all labelled
rows. Isotonic regression then maps scores to probabilities. It is fitted on leave-one-out scores, which ridge
regression provides in closed form, so no holdout set is needed and no label leaks into its own score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.blocks import batch_udf, rebatch_by_size, text_batch_udf
from crawlrisk.llm.frames import checkpoint
from crawlrisk.llm.ragged import Ragged, arrow_lengths
from crawlrisk.llm.text_counts import (
    SYMBOLS,
    count_bytes,
    count_duplicate_lines,
    count_repeated_words,
)
from crawlrisk.llm.words import dictionary_encode_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:",
    "exclamations": b"!?",
    "symbols": SYMBOLS,
    "line_ends": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "distinct_words",
    "commonest_word",
    "short_words",
    "doubled_words",
    "repeated_words",
    "duplicate_lines",
    "log_words",
    "log_word_length",
)
# Lower bound on the scale, so a statistic that is nearly constant in training does not make unseen texts outliers.
_MIN_SCALE = 0.02
# Scores are rounded to this many bins per unit for calibration, which bounds the data collected to the driver.
_SCORE_BINS = 1000
# About 1,600 rows of statistics.
_BLOCK_SIZE = 1 << 17


@dataclass(frozen=True)
class RidgeSettings:
    """Hyperparameters: feature count, kernel bandwidth in standard deviations, and L2 penalty."""

    n_features: int = 384
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        matrix = Ragged.from_arrow(statistics).values.reshape(-1, len(self.frequencies))
        return np.cos(matrix @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model that scores `prior` plus the weighted features, calibrated by linear interpolation of the knots."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1, in [0, 1], for a column produced by `compute_document_statistics`."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
            for block in rebatch_by_size(batches, _BLOCK_SIZE):
                scores = self.prior + self.features(block.column(0)) @ self.weights
                yield pa.array(
                    np.interp(scores, self.knot_scores, self.knot_probabilities).clip(
                        0, 1
                    )
                )

        return batch_udf(predict, "double", statistics)


def compute_document_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` of a full text, mostly byte, word or line ratios. All are 0 for empty text."""
    return text_batch_udf(_statistics, "array<double>", text)


def fit_quality_model(
    examples: DataFrame, settings: RidgeSettings = RidgeSettings()
) -> QualityModel:
    """Fit a model on the `statistics` and `label` columns. Labels other than 0 or 1 are ignored; duplicates are kept.

    With a single class, the model always predicts that class. With no examples, it always predicts 0.5.
    """
    examples = checkpoint(
        examples.filter("label IN (0, 1)").selectExpr(
            "statistics", "double(label) AS label"
        )
    )
    stddevs = ", ".join(
        f"coalesce(stddev_pop(statistics[{index}]), 0)"
        for index in range(len(STATISTICS))
    )
    prior, stddevs = examples.selectExpr(
        "coalesce(avg(label), 0.5D)", f"array({stddevs})"
    ).first()

    rng = np.random.default_rng(settings.seed)
    scales = settings.bandwidth * np.maximum(stddevs, _MIN_SCALE)
    frequencies = (
        rng.standard_normal((len(STATISTICS), settings.n_features)) / scales[:, None]
    )
    features = FourierFeatures(
        frequencies, rng.uniform(0, 2 * np.pi, settings.n_features)
    )

    equations = _compute_normal_equations(examples, features, prior)
    inverse = np.linalg.inv(
        equations[:, :-1] + settings.penalty * np.eye(settings.n_features)
    )
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, _BLOCK_SIZE):
            feature_matrix = features(block["statistics"])
            labels = block["label"].to_numpy()
            leverages = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
            scores = labels - (labels - prior - feature_matrix @ weights) / (
                1 - leverages
            )
            yield pa.record_batch(
                {
                    "score": np.rint(scores.clip(-1, 2) * _SCORE_BINS) / _SCORE_BINS,
                    "label": labels,
                }
            )

    scored_df = examples.mapInArrow(score_leave_one_out, "score double, label double")
    histogram = sorted(
        scored_df.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    )
    return QualityModel(
        features, weights, prior, *fit_isotonic_knots(histogram or [(prior, 1, prior)])
    )


def fit_isotonic_knots(
    histogram: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ascending (score, count, positives) bins and return mean score and label per pool."""
    pools: list[np.ndarray] = []
    for score, n_rows, n_positive in histogram:
        pool = np.array([score * n_rows, n_positive, n_rows], float)
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.transpose(pools)
    return score_sums / sizes, label_sums / sizes


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the Gram matrix `X.T @ X` of the features, with `X.T @ (label - prior)` appended as the last column."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for block in rebatch_by_size(batches, _BLOCK_SIZE):
            feature_matrix = features(block["statistics"])
            sums[:, :-1] += feature_matrix.T @ feature_matrix
            sums[:, -1] += feature_matrix.T @ (block["label"].to_numpy() - prior)
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(n_features), "sums": pa.array(list(sums))}
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        total = (
            Ragged.from_arrow(group["sums"]).values.reshape(len(group), -1).sum(axis=0)
        )
        return pa.table({"equation": group["equation"][:1], "sums": pa.array([total])})

    schema = "equation bigint, sums array<double>"
    # Coalesce to one partial matrix per core, regardless of the number of input partitions.
    sums_df = examples.coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(sum_partition, schema)
    equations = np.zeros((n_features, n_features + 1))
    for equation, sums in (
        sums_df.groupBy("equation").applyInArrow(merge_partial_sums, schema).collect()
    ):
        equations[equation] = sums
    return equations


def _statistics(texts: Ragged) -> pa.Array:
    (codes,), vocabulary = dictionary_encode_words([texts])
    n_words = np.maximum(codes.lengths, 1)
    word_lengths = arrow_lengths(vocabulary)[codes.values]
    rows, counts = codes.value_counts()
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, rows, counts)
    repeats_previous = (
        np.diff(codes.row_numbers() << 32 | codes.values, prepend=-1) == 0
    )
    byte_counts = dict(
        zip(
            _BYTE_CLASSES, count_bytes(texts, list(_BYTE_CLASSES.values())), strict=True
        )
    )

    statistics = {
        name: count / np.maximum(texts.lengths, 1)
        for name, count in byte_counts.items()
    } | {
        "distinct_words": np.bincount(rows, minlength=len(texts)) / n_words,
        "commonest_word": np.maximum(max_word_counts - 1, 0) / n_words,
        "short_words": codes.count(word_lengths <= 3) / n_words,
        "doubled_words": codes.count(repeats_previous) / n_words,
        "repeated_words": count_repeated_words(codes) / n_words,
        "duplicate_lines": count_duplicate_lines(texts)
        / (byte_counts["line_ends"] + 1),
        "log_words": np.log1p(codes.lengths),
        "log_word_length": np.log1p(codes.sums(word_lengths) / n_words),
    }
    matrix = np.column_stack([statistics[name] for name in STATISTICS])
    return Ragged.from_lengths(
        matrix.ravel(), np.full(len(texts), len(STATISTICS))
    ).to_lists()
