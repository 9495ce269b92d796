"""Queries for each preprocessing step, from raw feature columns to model input."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from crawlrisk.ml.preparation import TrainingTable
from crawlrisk.operators import cleaning, crawl, encoding, statistics
from crawlrisk.operators.sampling import filter_labelled
from crawlrisk.plans.training import training_table
from crawlrisk.queries.catalog import prepare_dataset
from crawlrisk.session import create_local_table
from crawlrisk.sources.tables import Tables


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the catalog's string features as integers, regardless of cardinality."""
    catalog = Tables(spark, folder).read("url_catalog")
    string_columns, _ = cleaning.split_columns_by_type(
        catalog, cleaning.get_feature_columns(catalog)
    )
    df = catalog.select("row_id", *string_columns)
    encoded = encoding.label_encode(
        df, encoding.fit_vocabularies(df, string_columns), ["row_id"]
    )
    return encoded.selectExpr(
        "row_id", *(f"{name} AS {name}_code" for name in string_columns)
    )


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the numeric scraped features with the column mean."""
    scraped = Tables(spark, folder).read("scraped_features")
    _, numeric_columns = cleaning.split_columns_by_type(
        scraped, cleaning.get_feature_columns(scraped)
    )
    return cleaning.impute_mean(
        scraped.selectExpr("record_id", *numeric_columns),
        cleaning.compute_column_means(scraped, numeric_columns),
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a numeric feature matrix from the labelled catalog, excluding columns suspected of label leakage."""
    catalog = cleaning.drop_leaky_features(Tables(spark, folder).read("url_catalog"))
    labelled = cleaning.select_features_and_label(filter_labelled(catalog), ["row_id"])
    return TrainingTable(labelled, ["row_id"]).coding.apply(labelled, ["row_id"])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute correlation of each pair of features; null if either is constant."""
    table = _load_training_table(spark, folder, split=False)
    rows = [
        (*pair, table.correlations.get(pair))
        for pair in combinations(table.features, 2)
    ]
    return create_local_table(
        spark, rows, "feature_a string, feature_b string, abs_corr double"
    )


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Report which features are dropped for being highly correlated with an earlier feature."""
    table = _load_training_table(spark, folder, split=False)
    max_corr = statistics.max_earlier_correlation(table.features, table.correlations)
    retained = statistics.prune_correlated(table.features, table.correlations)
    rows = [
        (name, position, max_corr[name], name not in retained)
        for position, name in enumerate(table.features, 1)
    ]
    return create_local_table(
        spark, rows, "feature string, position int, max_corr double, dropped boolean"
    )


def anova_f(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's ANOVA F-statistic on the training split."""
    return create_local_table(
        spark,
        _load_training_table(spark, folder).f_scores.items(),
        "feature string, f_score double",
    )


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """Select the top 20 features after correlation pruning, with their rank and position in the model input."""
    scores = _load_training_table(spark, folder).candidate_scores()
    ranking = statistics.rank_by_score(scores)
    selected = statistics.select_k_best(scores)
    rows = [
        (name, scores[name], ranking.index(name) + 1, slot)
        for slot, name in enumerate(selected, 1)
    ]
    return create_local_table(
        spark, rows, "feature string, f_score double, f_rank int, slot int"
    )


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the features of all three splits using the training split's mean and standard deviation."""
    table = _load_training_table(spark, folder)
    return statistics.standardize(table.matrix, table.scaling)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the model input for each labelled catalog row: the selected features' raw values, then z-scores."""
    return _load_training_table(spark, folder).assembled()


def select_merged_features(spark: SparkSession, folder: str) -> DataFrame:
    """Report the selection outcome of the 95 scraped and catalog features: suspect, correlated, weak or selected."""
    return (
        training_table(prepare_dataset(spark, folder)).feature_report().drop("is_text")
    )


def rank_page_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the numeric features from raw pages and rank them by ANOVA F-statistic."""
    tables = Tables(spark, folder)
    features = crawl.featurize_catalog(
        filter_labelled(tables.read("url_catalog")), tables.crawl()
    ).filter("status = 'ok'")
    _, numeric_columns = cleaning.split_columns_by_type(
        features, cleaning.get_feature_columns(features)
    )
    moments = statistics.compute_grouped_moments(features, numeric_columns, ["label"])
    means = [
        (
            dict(zip(numeric_columns, moments[label,].mean, strict=True))
            if (label,) in moments
            else {}
        )
        for label in (0, 1)
    ]
    scores = statistics.anova_f(numeric_columns, moments.values())
    ranking = enumerate(statistics.rank_by_score(scores), 1)
    return create_local_table(
        spark,
        [
            (name, means[0].get(name), means[1].get(name), scores[name], rank)
            for rank, name in ranking
        ],
        "feature string, mean_class_0 double, mean_class_1 double, f_score double, f_rank int",
    )


def _load_training_table(
    spark: SparkSession, folder: str, split: bool = True
) -> TrainingTable:
    return TrainingTable(
        Tables(spark, folder).read("url_catalog"), ["row_id"], split=split
    )
