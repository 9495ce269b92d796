"""Queries that run each training-data operator with production settings on a full table from a folder.

Text and token-list outputs are returned as digests, which are easier to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.llm import (
    bpe,
    classifier,
    fertility,
    mixing,
    neighbours,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from crawlrisk.llm.frames import hint_hash_join, checkpoint
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from crawlrisk.llm.window_dedup import remove_repeated_windows
from crawlrisk.llm.words import word_count, word_list
from crawlrisk.session import estimate_size_bytes, new_work_folder, spread

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 400
BPE_FILE = "word_bpe_49k.json"
N_SHARDS = 24
SHARD_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table with enough partitions to use all cores."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def build_training_mix(docs: DataFrame, size: Column) -> mixing.DataMix:
    """Plan a mix of 1.5x the corpus size, with round-robin weights 3, 1, 2 and at most two passes per source."""
    return mixing.plan_mixes(
        docs,
        size,
        mixing.assign_cyclic_weights(docs, [3, 1, 2]),
        shares=[1.5],
        max_passes=2,
    )[0]


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 24 shards in the shared folder, read them back, and return each document's location.

    Shards are balanced by byte size and clustered by language, source and length.
    """
    size = sharding.stored_size(F.col("text"))
    docs = read_table(spark, folder, "documents").withColumn("size", size)
    path = new_work_folder(spark, "shards")
    order = sharding.HilbertOrder(["lang", "source", "size"])
    files_per_shard = 1 + estimate_size_bytes(docs) // (N_SHARDS * SHARD_FILE_BYTES)
    sharding.write_shards(
        docs, path, order, N_SHARDS, F.col("size"), files_per_shard, with_index=True
    )

    sharded = sharding.with_slots(sharding.read_shards(spark, path, {}))
    return sharded.withColumns(
        {"size": size, "text_crc32": F.expr("crc32(coalesce(text, ''))")}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus, and return per-document counts and a digest of the result."""
    deduped = remove_repeated_windows(read_table(spark, folder, "documents"), width=20)
    text_digest = F.sha2(F.concat_ws(" ", word_list(F.col("text"))), 256)
    return deduped.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and tokenizer metrics, and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    evaluated = fertility.evaluate_quality_rules(
        fertility.compute_document_metrics(
            docs, fertility.load_public_vocabularies()
        ).drop("text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        "out_of_band",
        "fertility",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mixed = build_training_mix(doc_sizes, F.col("size")).with_copies(doc_sizes)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur elsewhere in the corpus, and return per-document counts and a digest."""
    deduped = suffix_dedup.remove_repeated_bytes(
        read_table(spark, folder, "documents"), MIN_REPEAT_BYTES
    )
    return deduped.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    vocabulary = bpe.BpeVocabulary(resolve_tokenizer_file(BPE_FILE))
    return compute_token_digests(
        bpe.encode_documents(
            read_table(spark, folder, "documents"), vocabulary, with_decoded=True
        )
    )


def compute_token_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the `bpe_round_trip` columns from encoded and decoded documents, followed by `extra_cols`."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_cols,
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder, deduplicating payloads, and read the records back."""
    archive_path = new_work_folder(spark, "archive")
    warc.write_archive(
        read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0
    )
    records = warc.read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier with a third of the IDs held out, and return each document's probability of good quality."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    statistics = classifier.compute_document_statistics(F.col("text")).alias(
        "statistics"
    )
    features = checkpoint(
        read_table(spark, folder, "documents").select("doc_id", statistics)
    )
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = classifier.fit_quality_model(
        features.join(hint_hash_join(train_labels), "doc_id")
    )
    score = model.probability(F.col("statistics"))
    scored = features.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))
