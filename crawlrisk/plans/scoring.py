"""Score pages for phishing using only page features, without any catalog columns."""

from pyspark.sql import DataFrame, SparkSession

from crawlrisk import schemas
from crawlrisk.ml.classifier import Classifier
from crawlrisk.ml.ensemble import DEFAULT_SETTINGS, ModelSettings
from crawlrisk.ml.preparation import TrainingTable
from crawlrisk.operators.crawl import extract_features
from crawlrisk.session import WIDE_TABLE_SETTINGS, default_settings
from crawlrisk.sources.outputs import OutputFolder, StoredTable
from crawlrisk.sources.tables import Tables


def train_page_classifier(
    features: DataFrame, model_path: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> None:
    """Fit a classifier on all labelled rows with no null features, and save it to `model_path`."""
    spark = features.sparkSession
    # Unlike `dropna`, per-column predicates are pushed down to the scan and keep constraint inference cheap.
    complete_rows = features.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in schemas.FEATURES)
    )
    classifier = Classifier.fit(
        TrainingTable(
            complete_rows, ["record_id"], list(schemas.FEATURES), split=False
        ),
        settings,
    )
    with OutputFolder(spark, model_path).new_version() as version:
        classifier.save(spark, version.folder)


def load_page_classifier(spark: SparkSession, model_path: str) -> Classifier:
    """Load the latest classifier saved at `model_path`."""
    version = OutputFolder(spark, model_path).current()
    if version is None:
        raise FileNotFoundError(f"no model has been saved at {model_path}")
    return Classifier.load(spark, version.folder)


def score_pages(page_features: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each page's `score` and `prediction`; both are null for a page with a parse error."""
    return classifier.score(
        page_features, ["fetch_id"], keep=["url", "parse_error"]
    ).selectExpr(
        "fetch_id",
        "url",
        "parse_error",
        "IF(parse_error, NULL, score) AS score",
        "IF(parse_error, NULL, prediction) AS prediction",
    )


def score_stored_pages(tables: Tables, model_path: str, output: str) -> DataFrame:
    """Score every stored page with the classifier saved at `model_path`, then write and return the scores."""
    features = extract_features(
        tables.read("page_snapshots"), tables.read("cert_snapshots")
    )
    scores = score_pages(features, load_page_classifier(tables.spark, model_path))
    with default_settings(tables.spark, WIDE_TABLE_SETTINGS):
        return StoredTable(tables.spark, output).replace(scores)
