"""Build a tokenized training mix from raw documents: quality filtering, deduplication, source mixing and encoding.

Each stage takes a session, the previous stage's output, and the input table directory. Its result is written to
Parquet and read back, so losing an executor never recomputes an earlier stage.

Texts are never truncated. Empty input produces empty output. Every stage except the last preserves its input
columns, including any extra ones.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.llm import bpe, fertility, queries, simhash, suffix_dedup
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from crawlrisk.llm.words import word_count
from crawlrisk.session import build_session, new_work_folder, spread, write_parquet

# Minimum length of a duplicate substring to remove: 50 three-letter words, each followed by a space.
MIN_DUPLICATE_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or tokenizer fertility outliers for their language.

    Null and empty texts count as too short. Documents with a null `lang` are evaluated by writing script.
    Duplicate rows are kept or dropped together.
    """
    return fertility.filter_documents(
        spread(docs), fertility.load_public_vocabularies()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts with no words, including nulls, are duplicates of each other. A duplicate row is kept at most once, and
    rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(
        spread(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of duplicate substrings of at least `MIN_DUPLICATE_BYTES`, and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty. Null texts and texts with a null id are unchanged.
    Duplicate rows count as separate occurrences of their text.
    """
    deduped_df = suffix_dedup.remove_repeated_text(spread(docs), MIN_DUPLICATE_BYTES)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into the training mix, returning each one zero, one or two times.

    A null `source` is treated as a separate source, and null text has zero words. Within a source, rows with the
    same id, or with a null id, are sampled the same number of times.
    """
    return queries.build_training_mix(spread(docs), word_count(F.col("text"))).apply(
        docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning its `token_ids`, token count, and digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    vocabulary = bpe.BpeVocabulary(resolve_tokenizer_file(queries.BPE_FILE))
    return queries.compute_token_digests(
        bpe.encode_documents(spread(docs), vocabulary, with_decoded=True), "token_ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to a subdirectory of `output`, a new directory that defaults to one in the shared directory.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of every stage")
    options = parser.parse_args(argv)
    encoded_df = run(build_session(), options.tables, options.output)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
