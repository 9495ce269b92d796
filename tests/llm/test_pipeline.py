"""Tests that each pipeline stage is applied correctly, and that queries and stages handle empty or dirty input."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crawlrisk.llm import queries
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from crawlrisk.session import write_parquet
from tests.llm import brute_force, corpus
from tests.support import group_by_key, rows_of


def test_each_stage_transforms_previous_stage_output(spark, awkward_corpus, tmp_path):
    stage_dfs = [spark.read.parquet(f"{awkward_corpus}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_parquet(
                stage(spark, stage_dfs[-1], awkward_corpus), str(tmp_path / name)
            )
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, trimmed, mixed, encoded = map(rows_of, stage_dfs)

    assert len(filtered) > len(raw) / 2
    assert all(
        doc in raw and not brute_force.base_counts(doc["text"])["base_failed"]
        for doc in filtered
    )

    _, components = brute_force.simhash_components(filtered)
    assert sorted(doc["doc_id"] for doc in deduplicated) == sorted(
        set(components.values())
    )
    assert len(deduplicated) < len(filtered) and all(
        doc in filtered for doc in deduplicated
    )

    spans = brute_force.find_repeated_byte_spans(
        deduplicated, corpus_pipeline.MIN_DUPLICATE_BYTES
    )
    assert any(spans.values()) and len(trimmed) == len(deduplicated)
    for doc in deduplicated:
        text = brute_force.remove_spans(
            doc["text"].encode(), spans[doc["doc_id"]]
        ).decode()
        assert doc | {"text": text, "n_chars": len(text)} in trimmed

    def group_sizes_by_source(docs):
        return dict(
            group_by_key(
                (doc["source"], len(corpus.split_words(doc["text"]))) for doc in docs
            )
        )

    available = group_sizes_by_source(trimmed)
    sampled = group_sizes_by_source(mixed)
    assert all(doc in trimmed for doc in mixed)
    for source, target in brute_force.mix_targets(
        {source: sum(sizes) for source, sizes in available.items()}
    ).items():
        assert (
            abs(sum(sampled.get(source, [])) - target)
            <= max(available[source]) / 2 + 0.5
        )

    reference = Tokenizer.from_file(str(resolve_tokenizer_file(queries.BPE_FILE)))
    expected = Counter(
        (doc["doc_id"], *reference.encode(doc["text"], add_special_tokens=False).ids)
        for doc in mixed
    )
    assert Counter((row["doc_id"], *row["token_ids"]) for row in encoded) == expected


def test_removes_duplicate_passage_of_just_over_fifty_short_words(spark):
    # Synthetic passage: 51 words in 203 bytes.
    passage = " ".join(f"w{i:02d}" for i in range(51))
    unique_text = " ".join(f"c{i:03d}" for i in range(100))
    docs_df = corpus.frame(
        spark,
        corpus.make_documents([f"one({passage})", f"two[{passage}]", unique_text]),
    )
    trimmed = corpus_pipeline.cut_repeated_passages(spark, docs_df, "").collect()
    assert sorted((row.text, row.n_chars) for row in trimmed) == [
        (unique_text, len(unique_text)),
        ("one()", 5),
        ("two[]", 5),
    ]


def test_pipeline_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    docs = corpus.make_documents([corpus.random_text(seed, 100) for seed in range(30)])
    dirty_docs = [*docs, *docs[:10], dict.fromkeys(docs[0]), docs[0] | {"doc_id": None}]
    corpus_pipeline.main(
        [corpus.write_tables(tmp_path, {"documents": dirty_docs}), f"{tmp_path}/out"]
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/out/bpe_encoding")
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert all(row.n_tokens >= 100 for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.hilbert_shards,
        queries.repeated_word_windows,
        queries.tokenizer_fertility,
        queries.source_mix,
        queries.repeated_byte_strings,
        queries.bpe_round_trip,
        queries.nearest_embeddings,
        queries.simhash_groups,
        queries.warc_round_trip,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
