"""Tests for quality rules: counts against brute force, metrics against the tokenizers, and filtering of injected junk."""

import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from crawlrisk.llm import fertility, queries
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import frame, random_text, split_words
from tests.support import load, select_fields, rows_of

TEXTS_SCHEMA = "doc_id bigint, lang string, text string"


def test_counts_and_metrics_match_brute_force(spark, corpus_folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file("piece_bpe_32k.model"))
    )
    rows = {
        row["doc_id"]: row
        for row in rows_of(queries.tokenizer_fertility(spark, corpus_folder))
    }
    docs = load(corpus_folder, "documents")
    assert len(rows) == len(docs)
    for doc in docs:
        row, counts = rows[doc["doc_id"]], brute_force.base_counts(doc["text"])
        assert select_fields(row, *counts) == counts
        assert row["kept"] == (not row["base_failed"] and not row["out_of_band"])

        tokens = tokenizer.encode(" ".join(split_words(doc["text"])))
        n = max(len(tokens), 1)
        expected = {
            "n_tokens": len(tokens),
            "chars_per_token": counts["word_chars"] / n,
            "fallback_share": sum(map(tokenizer.is_byte, tokens)) / n,
            "token_entropy": sum(
                count / n * math.log2(n / count) for count in Counter(tokens).values()
            ),
        }
        assert select_fields(row["fertility"][0], *expected) == pytest.approx(expected)


def test_rank_vocabulary_tokenizes_words_independently():
    vocabulary = fertility.load_public_vocabularies()[1]
    words = ["the", " ", " x ", "it's", "𓀀"]
    batch_ids = vocabulary.tokenize(words).to_lists().to_pylist()
    assert batch_ids == [vocabulary.tokenize([word]).values.tolist() for word in words]
    assert len(batch_ids[0]) == 1 and not vocabulary.is_fallback[batch_ids[0]].any()
    assert vocabulary.is_fallback[batch_ids[-1]].any()


def test_million_character_word_is_not_truncated():
    for vocabulary in fertility.load_public_vocabularies():
        short_count, long_count = vocabulary.tokenize(
            ["qz" * 500, "qz" * 500_000]
        ).lengths
        assert long_count == pytest.approx(1000 * short_count, rel=0.01)


def test_drops_labelled_junk_and_keeps_labelled_prose(spark, given_folder):
    labels = {row["doc_id"]: row["quality"] for row in load(given_folder, "labels")}
    rows = [
        row
        for row in rows_of(queries.tokenizer_fertility(spark, given_folder))
        if not row["base_failed"]
    ]
    prose_kept, junk_kept = (
        [row["kept"] for row in rows if labels.get(row["doc_id"]) == label]
        for label in (1, 0)
    )
    assert sum(prose_kept) >= 0.99 * len(prose_kept) > 0
    assert sum(junk_kept) <= 0.2 * len(junk_kept) > 0


def test_bands_are_fitted_per_language_or_script(spark):
    rng = random.Random(3)

    def random_script_text(min_codepoint, max_codepoint):
        return " ".join(
            "".join(chr(rng.randint(min_codepoint, max_codepoint)) for _ in range(4))
            for _ in range(150)
        )

    # All texts are synthetic: Latin-script prose, random Ethiopic letters, base64 noise and a delimited list.
    rows = [(n, "en", random_text(n, 150)) for n in range(60)]
    rows += [(100 + n, None, random_script_text(0x1200, 0x1248)) for n in range(60)]
    rows += [
        (200, "rare", random_text(200, 150)),
        (201, None, random_script_text(0x10D0, 0x10F0)),
    ]
    junk = {
        300: ("en", random_script_text(0x1200, 0x1248), "fallback_share"),
        301: (
            "en",
            " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(150)),
            "chars_per_token",
        ),
        302: ("rare", random_text(302, 150).replace(" ", " | "), "relative_entropy"),
    }
    # Duplicates of a single text must not shift the bands, even when they outnumber the other documents.
    rows += [(doc_id, lang, text) for doc_id, (lang, text, _) in junk.items()] * 100
    docs_df = frame(spark, rows, TEXTS_SCHEMA)
    vocabularies = fertility.load_public_vocabularies()

    evaluated_df = fertility.evaluate_quality_rules(
        fertility.compute_document_metrics(docs_df, vocabularies)
    )
    reasons = dict(
        evaluated_df.filter("NOT kept").select("doc_id", "out_of_band").collect()
    )
    assert reasons.keys() == junk.keys()
    assert all(metric in reasons[doc_id] for doc_id, (_, _, metric) in junk.items())
    filtered_rows = fertility.filter_documents(docs_df, vocabularies).collect()
    assert sorted(map(tuple, filtered_rows)) == [
        row for row in rows if row[0] not in junk
    ]


@pytest.mark.parametrize("n_junk", [40, 54])
def test_distinct_junk_from_one_large_source_does_not_widen_bands(spark, n_junk):
    rng = random.Random(4)
    # All texts are synthetic. Junk from one source makes up at least a third of each language's 120 documents.
    junk_generators = {
        "en": lambda n: " ".join(
            base64.b64encode(rng.randbytes(12)).decode() for _ in range(150)
        ),
        "de": lambda n: random_text(n, 150).replace(" ", " | "),
        "fr": lambda n: " ".join(
            word + chr(rng.randint(0x13000, 0x13100))
            for word in split_words(random_text(n, 150))
        ),
    }
    clean_rows = [
        (lang, "books", random_text(n, 150))
        for lang in junk_generators
        for n in range(n_junk, 120)
    ]
    junk_rows = [
        (lang, "spam", make_text(n))
        for lang, make_text in junk_generators.items()
        for n in range(n_junk)
    ]
    docs_df = frame(
        spark, clean_rows + junk_rows, "lang string, source string, text string"
    )
    vocabularies = fertility.load_public_vocabularies()

    evaluated_df = fertility.evaluate_quality_rules(
        fertility.compute_document_metrics(docs_df, vocabularies)
    )
    for filtered_df in (
        evaluated_df.filter("kept"),
        fertility.filter_documents(docs_df, vocabularies),
    ):
        assert Counter(row.source for row in filtered_df.collect()) == {
            "books": len(clean_rows)
        }


@pytest.mark.parametrize(("quartile_steps", "reach"), [(1, 50), (3, 75), (6, 100)])
def test_band_widens_with_group_spread_up_to_max_width(spark, quartile_steps, reach):
    band = fertility.ToleranceBand(
        below=50, above=None, relative=False, quartile_steps=quartile_steps
    )
    (limits,) = spark.sql(f"SELECT {band.limits('sequence(0, 100)')}").first()
    assert (limits.low, limits.high) == (50 - reach, None)


def test_small_groups_fall_back_to_fixed_bands(spark):
    rng = random.Random(5)
    # All texts are synthetic. The Latin-script group is one document below the minimum size for fitted bands.
    sentences = {
        "vi": "Chuyến tàu buổi sáng rời ga trước khi mặt trời mọc, và hầu hết hành khách vẫn còn ngủ rất say.",
        "ru": "Утренний поезд отошёл от станции до восхода солнца, и большинство пассажиров ещё спали. "
        "Молодая учительница смотрела в окно на поля, реки и маленькие деревни.",
        "gu": "સવારની ટ્રેન સૂર્યોદય પહેલાં સ્ટેશનથી ઊપડી અને મોટા ભાગના મુસાફરો હજી ઊંઘતા હતા. "
        "એક યુવાન શિક્ષિકા બારીમાંથી ખેતરો, નદીઓ અને નાનાં ગામો જોતી હતી.",
    }
    clean_rows = [*(("en", random_text(n, 150)) for n in range(46)), *sentences.items()]
    junk = {
        100: (
            "en",
            " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(150)),
            "chars_per_token",
        ),
        101: (None, random_text(101, 150).replace(" ", " | "), "relative_entropy"),
        102: (
            None,
            " ".join("".join(rng.choices("#$%&*@!~^|<>", k=5)) for _ in range(150)),
            "fallback_share",
        ),
        103: (
            "ru",
            " ".join("да" + chr(rng.randint(0x13000, 0x13100)) for _ in range(150)),
            "fallback_share",
        ),
    }
    clean_rows = [
        (doc_id, lang, text) for doc_id, (lang, text) in enumerate(clean_rows)
    ]
    docs_df = frame(
        spark,
        clean_rows + [(doc_id, lang, text) for doc_id, (lang, text, _) in junk.items()],
        TEXTS_SCHEMA,
    ).coalesce(1)
    vocabularies = fertility.load_public_vocabularies()

    evaluated_df = fertility.evaluate_quality_rules(
        fertility.compute_document_metrics(docs_df, vocabularies)
    )
    reasons = dict(
        evaluated_df.filter("NOT kept").select("doc_id", "out_of_band").collect()
    )
    assert reasons.keys() == junk.keys()
    assert all(metric in reasons[doc_id] for doc_id, (_, _, metric) in junk.items())
    assert (
        sorted(map(tuple, fertility.filter_documents(docs_df, vocabularies).collect()))
        == clean_rows
    )
    assert fertility.QualityRules().fixed_bands.keys() == {
        *fertility.SCRIPTS,
        fertility.OTHER_SCRIPT,
    }
