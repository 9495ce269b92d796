"""Run a job from the command line. Locations may be anything that Spark can read or write."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from crawlrisk.ml.ensemble import ModelSettings
from crawlrisk.operators.catalog import enrich_with_catalog
from crawlrisk.operators.crawl import PageLimit
from crawlrisk.operators.robots import USER_AGENT
from crawlrisk.operators.sampling import SAMPLE_SIZE, SEED
from crawlrisk.plans import (
    csv_stages,
    dataset,
    deliveries,
    feature_table,
    scoring,
    study,
    training,
)
from crawlrisk.queries.index import QUERIES
from crawlrisk.session import build_session
from crawlrisk.sources.csv_files import read_chunks
from crawlrisk.sources.files import list_files
from crawlrisk.sources.outputs import OutputFolder, StoredTable
from crawlrisk.sources.tables import Tables, open_with_schema, open_table
from crawlrisk.streaming import jobs
from crawlrisk.streaming.runner import TriggerConfig

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crawlrisk").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(build_session(options.master), options)


def _run_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage one: featurize a stratified sample of the catalog."""
    tables = _tables_from_args(spark, options)
    result = feature_table.build_feature_table(
        tables, options.output, options.sample_size, options.seed, options.agent
    )
    result.read("features").groupBy("status").count().show()
    print(f"Feature table: {result.path('features_csv')}")


def _run_features_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Featurize every catalog row."""
    limit = PageLimit(*options.page_limit) if options.page_limit else None
    df = feature_table.featurize_whole_catalog(
        _tables_from_args(spark, options), options.output, options.agent, limit
    )
    df.groupBy("status").count().show()


def _run_features_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the catalog URLs that are missing from a feature table."""
    df = feature_table.resume_feature_table(
        _tables_from_args(spark, options), options.output, options.agent
    )
    df.groupBy("source").count().show()


def _run_features_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Featurize every catalog row from a folder of saved pages and a table of their file names and URLs."""
    tables = _tables_from_args(spark, options)
    file_list = open_table(spark, options.file_list, feature_table.FILE_LIST)
    df = feature_table.featurize_page_folder(
        tables, options.input, file_list, options.output, options.agent
    )
    df.groupBy("status").count().show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stages two and three: join a feature table with the catalog and fill missing values with zeros."""
    features_df = open_with_schema(spark, options.features, "scraped_features")
    catalog_df = open_with_schema(spark, options.catalog, "url_catalog")
    if options.keep_gaps:
        StoredTable(spark, options.output).replace(
            enrich_with_catalog(features_df, catalog_df)
        )
    else:
        dataset.prepare_dataset(features_df, catalog_df, options.output)


def _run_fill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage three for CSV input: rewrite a folder of CSV files, filling empty fields with 0."""
    csv_stages.fill(spark, options.input, options.output)
    print(f"Filled files: {OutputFolder(spark, options.output).current().folder}")


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage four: train and evaluate the ensemble on any table with url and label columns."""
    df = open_table(spark, options.input)
    report_flags = (options.learning_curve, options.top_features)
    result = training.train_and_evaluate(
        df, options.output, _model_settings_from_args(options), *report_flags
    )
    result.read("features").orderBy("position").show(len(df.columns), truncate=False)
    result.read("report").orderBy("split", "row_name").show()
    print(f"Model, scores and reports: {result.folder}")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all four stages, skipping any completed by a previous run."""
    tables = _tables_from_args(spark, options)
    result = study.run_study(
        tables,
        options.output,
        options.sample_size,
        options.agent,
        _model_settings_from_args(options),
    )
    result.read("summary").show()
    print(f"Model, scores and reports: {result.folder}")


def _run_fit_pages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save a classifier that needs only the 42 page features."""
    features_df = open_with_schema(spark, options.input, "scraped_features")
    scoring.train_page_classifier(
        features_df, options.output, _model_settings_from_args(options)
    )


def _run_score_pages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score every stored page with a saved page classifier."""
    scores_df = scoring.score_stored_pages(
        _tables_from_args(spark, options), options.model, options.output
    )
    scores_df.groupBy("prediction").count().show()


def _run_import_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a CSV, Parquet or updated catalog with its declared schema and a row_id on every row."""
    StoredTable(spark, options.output).replace(
        open_with_schema(spark, options.input, "url_catalog")
    )


def _run_update_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a folder of delivered CSV files into a stored copy of the catalog. Newer files take precedence."""
    catalog_df = open_with_schema(spark, options.catalog, "url_catalog")
    merged_df = deliveries.merge_deliveries(
        read_chunks(list_files(spark, options.input)), catalog_df, options.output
    )
    merged_df.groupBy("outcome").count().show()


def _run_export_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table as CSV files."""
    dataset.export_csv(open_table(spark, options.input), options.output)
    print(f"CSV files: {OutputFolder(spark, options.output).current().folder}")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table as page snapshots arrive."""
    tables = _tables_from_args(spark, options)
    trigger = TriggerConfig(options.interval, options.max_batch_bytes)
    if options.job == "features":
        jobs.extract_features_incremental(
            tables, options.output, options.agent, trigger
        )
    elif options.job == "current-features":
        jobs.upsert_features(tables, options.output, trigger)
    elif options.job == "progress":
        jobs.crawl_progress(tables, options.output, trigger)
    else:
        jobs.score_arriving_pages(
            tables,
            options.model or f"{options.output}/_model",
            options.output,
            pace=trigger,
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or store its result."""
    result_df = QUERIES[options.name](spark, options.folder)
    (
        StoredTable(spark, options.store).replace(result_df)
        if options.store
        else result_df
    ).show()


def _tables_from_args(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return Tables(spark, options.tables, dict(options.table))


def _model_settings_from_args(options: argparse.Namespace) -> ModelSettings:
    return ModelSettings(
        **{
            setting.name: getattr(options, setting.name)
            for setting in fields(ModelSettings)
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlrisk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_parent(name: str, **kwargs) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(name, **kwargs)
        return parent

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    tables = make_parent(
        "--tables",
        required=True,
        help="folder that holds each input table as NAME.parquet",
    )
    tables.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "LOCATION"),
        help="a table kept elsewhere",
    )
    source = make_parent("--input", required=True, help="location to read")
    output = make_parent(
        "--output",
        required=True,
        help="location to write; a rerun replaces its content",
    )
    catalog = make_parent(
        "--catalog", required=True, help="location of the URL catalog"
    )
    agent = make_parent(
        "--user-agent",
        dest="agent",
        default=USER_AGENT,
        help="the crawler whose robots rules apply",
    )
    sample_size = make_parent("--sample-size", type=int, default=SAMPLE_SIZE)
    seed = make_parent("--seed", type=int, default=SEED)
    model_settings = argparse.ArgumentParser(add_help=False)
    for setting in fields(ModelSettings):
        model_settings.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=setting.type,
            default=setting.default,
        )

    add_command("features", _run_features, tables, output, sample_size, seed, agent)
    add_command("features-all", _run_features_all, tables, output, agent).add_argument(
        "--page-limit",
        type=int,
        nargs=2,
        metavar=("CHARACTERS", "TAGS"),
        help="leave larger pages without features",
    )
    add_command("features-resume", _run_features_resume, tables, output, agent)
    file_list = make_parent(
        "--file-list",
        required=True,
        help="table with the file_name and url of each saved page",
    )
    add_command(
        "features-folder",
        _run_features_folder,
        tables,
        source,
        file_list,
        output,
        agent,
    )
    merge = add_command(
        "merge", _merge, make_parent("--features", required=True), catalog, output
    )
    merge.add_argument("--keep-gaps", action="store_true", help="stop after the merge")
    add_command("fill", _run_fill, source, output)
    train = add_command("train", _run_train, source, output, model_settings)
    train.add_argument(
        "--learning-curve",
        action="store_true",
        help="also write the learning curve (25 more fits)",
    )
    train.add_argument(
        "--top-features",
        action="store_true",
        help="also write the ten most important features",
    )
    add_command("study", _run_study, tables, output, sample_size, agent, model_settings)
    add_command("fit-pages", _run_fit_pages, source, output, model_settings)
    add_command(
        "score-pages",
        _run_score_pages,
        tables,
        make_parent("--model", required=True),
        output,
    )
    add_command("import-catalog", _run_import_catalog, source, output)
    add_command("update-catalog", _run_update_catalog, source, catalog, output)
    add_command("export-csv", _run_export_csv, source, output)
    stream = add_command("stream", _stream, tables, output, agent)
    stream.add_argument(
        "job", choices=["features", "current-features", "progress", "scores"]
    )
    stream.add_argument(
        "--interval",
        help="keep running and look for new files this often, as in '1 minute'",
    )
    stream.add_argument("--max-batch-bytes", type=int)
    stream.add_argument(
        "--model",
        help="saved page classifier for the scores job; fitted first if there is none",
    )
    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument(
        "folder", help="folder that holds each input table as NAME.parquet"
    )
    query.add_argument("--store", help="location at which to store the whole result")
    return parser
