"""The full four-stage pipeline, from the catalog and a stored crawl to an evaluated ensemble."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict

from crawlrisk import schemas
from crawlrisk.ml.ensemble import DEFAULT_SETTINGS, ModelSettings
from crawlrisk.operators.catalog import enrich_with_catalog
from crawlrisk.operators.cleaning import ID_COLUMNS, fill_zero
from crawlrisk.operators.robots import USER_AGENT
from crawlrisk.operators.sampling import SAMPLE_SIZE
from crawlrisk.plans.feature_table import build_feature_table
from crawlrisk.plans.training import train_and_evaluate
from crawlrisk.sources.outputs import OutputFolder, StoredTable, Version
from crawlrisk.sources.tables import Tables, conform_to_schema

_log = logging.getLogger(__name__)


def run_study(
    tables: Tables,
    output: str,
    sample_size: int = SAMPLE_SIZE,
    user_agent: str = USER_AGENT,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> Version:
    """Run or resume the pipeline, and return the output of `train_and_evaluate`.

    Each stage reads the previous stage's output under `output`: `features`, `merged`, `filled`, `evaluation`.
    An interrupted stage commits nothing, so it is rerun along with all downstream stages.
    """
    spark = tables.spark
    _validate_study_parameters(
        tables,
        output,
        {"sample_size": sample_size, "user_agent": user_agent, **asdict(settings)},
    )

    def featurize(location: str) -> None:
        build_feature_table(tables, location, sample_size, settings.seed, user_agent)

    def merge(location: str) -> None:
        sampled = OutputFolder(spark, f"{output}/features").current().read("features")
        renamed = sampled.withColumnRenamed("row_id", "record_id")
        features = conform_to_schema(
            renamed, schemas.TABLES["scraped_features"], "the feature table"
        )
        StoredTable(spark, location).replace(
            enrich_with_catalog(features, tables.read("url_catalog"))
        )

    def fill(location: str) -> None:
        merged = StoredTable(spark, f"{output}/merged").read()
        schemas.require_columns(
            merged,
            [*ID_COLUMNS, *schemas.FEATURES, *schemas.CATALOG_RECORD],
            "the merged table",
        )
        StoredTable(spark, location).replace(fill_zero(merged))

    def evaluate(location: str) -> None:
        train_and_evaluate(
            StoredTable(spark, f"{output}/filled").read(), location, settings
        )

    stages: dict[str, Callable[[str], None]] = {
        "features": featurize,
        "merged": merge,
        "filled": fill,
        "evaluation": evaluate,
    }
    up_to_date = True
    for name, run_stage in stages.items():
        up_to_date = (
            up_to_date and OutputFolder(spark, f"{output}/{name}").current() is not None
        )
        _log.info("stage %s: %s", name, "already finished" if up_to_date else "running")
        if not up_to_date:
            run_stage(f"{output}/{name}")
    return OutputFolder(spark, f"{output}/evaluation").current()


def _validate_study_parameters(tables: Tables, output: str, parameters: dict) -> None:
    """Save a new study's parameters, or raise ValueError if an existing study was started with different ones."""
    requested = {
        **parameters,
        "tables": tables.folder,
        "locations": dict(tables.locations),
    }
    parameters_folder = OutputFolder(tables.spark, f"{output}/parameters")
    existing = parameters_folder.current()
    if existing is None:
        with parameters_folder.new_version(**requested):
            _log.info("starting a new study in %s", output)
    elif existing.notes != requested:
        raise ValueError(
            f"{output} holds a study with other parameters: {json.dumps(existing.notes)}"
        )
