"""Sampling, split, cross-validation fold and class weight queries on the labelled catalog."""

from pyspark.sql import DataFrame, SparkSession

from crawlrisk.operators import sampling
from crawlrisk.session import create_local_table
from crawlrisk.sources.tables import Tables

_ID_COLUMNS = ["row_id"]


def class_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Return each class's row count and the number of rows a stratified sample draws from it."""
    class_counts = sampling.count_by_class(_read_catalog_labels(spark, folder))
    rows = [
        (label, class_counts[label], quota)
        for label, quota in sampling.class_quota(class_counts).items()
    ]
    return create_local_table(spark, rows, "label int, n_rows bigint, quota bigint")


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, shuffled sample of the catalog that preserves class proportions."""
    return sampling.stratified_sample(_read_catalog_labels(spark, folder), _ID_COLUMNS)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each catalog row a position in a seeded random order, to mix classes and hosts in a work queue."""
    return sampling.shuffle_rows(_read_catalog_labels(spark, folder), _ID_COLUMNS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled rows exactly 60/20/20 into train, validation and holdout sets."""
    return sampling.stratified_split(
        _read_catalog_labels(spark, folder), _ID_COLUMNS
    ).select("row_id", "split", "label")


def approx_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled rows approximately 60/20/20, keeping assignments stable as the catalog grows."""
    return sampling.stable_split(
        _read_catalog_labels(spark, folder), _ID_COLUMNS
    ).select("row_id", "split", "label")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training rows to five stratified folds."""
    train_df = stratified_split(spark, folder).filter("split = 'train'")
    return sampling.stratified_folds(train_df, _ID_COLUMNS).select(
        "row_id", "label", "fold"
    )


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a sample weight for each labelled row so that both classes have the same total weight."""
    return sampling.balanced_weights(_read_catalog_labels(spark, folder)).drop("url")


def _read_catalog_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("url_catalog").select("row_id", "url", "label")
