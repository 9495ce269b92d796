"""Tests that BPE encoding with the pair index matches the `tokenizers` library."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlrisk.llm import bpe, queries
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from tests.llm.brute_force import sha256
from tests.llm.corpus import edge_case_texts, frame
from tests.support import assert_same_rows, load, rows_of

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "a",
    "aaaaa",
    "!!!!",
    "'s",
    "Σ",
    "é",
    "7",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = resolve_tokenizer_file(request.param)
    return bpe.BpeVocabulary(path), Tokenizer.from_file(str(path))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=8).map(
            "".join
        ),
        max_size=6,
    )
)
def test_encode_and_decode_match_reference_tokenizer(tokenizers, words):
    vocabulary, reference = tokenizers
    ids = vocabulary.encode_words([words[:2], words[2:]])
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.to_lists().to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_splitting_on_whitespace_preserves_token_ids(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 5000)
    vocabulary, reference = tokenizers
    texts = [(f"x{a}{b}{c}y",) for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    for row in rows_of(
        bpe.encode_documents(frame(spark, texts, "text string"), vocabulary)
    ):
        assert (
            row["token_ids"]
            == reference.encode(row["text"], add_special_tokens=False).ids
        )


def test_query_matches_reference_tokenizer(spark, corpus_folder):
    reference = Tokenizer.from_file(str(resolve_tokenizer_file(queries.BPE_FILE)))
    expected = []
    for doc in load(corpus_folder, "documents"):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        digests = {
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(reference.decode(ids, skip_special_tokens=False)),
        }
        expected.append({"doc_id": doc["doc_id"], "n_tokens": len(ids), **digests})
    assert_same_rows(queries.bpe_round_trip(spark, corpus_folder), expected, ["doc_id"])


def test_lossless_vocabulary_round_trips_all_texts(spark):
    vocabulary = bpe.BpeVocabulary(resolve_tokenizer_file("byte_bpe_50k.json"))
    encoded_df = bpe.encode_documents(
        frame(spark, [(text,) for text in edge_case_texts()], "text string"), vocabulary
    )
    invalid_ids_df = frame(
        spark,
        [("", None), ("!", [None, -1, 0, 1 << 30])],
        "text string, token_ids array<int>",
    )
    rows = rows_of(bpe.decode_documents(encoded_df.union(invalid_ids_df), vocabulary))
    assert len(rows) == len(edge_case_texts()) + 2
    assert [row["decoded"] for row in rows] == [row["text"] or "" for row in rows]


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(resolve_tokenizer_file("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain bytes"):
        bpe.BpeVocabulary(tmp_path / "prefixed.json")
    with pytest.raises(ValueError, match="come after"):
        bpe.MergeTable([(5, 1, 6), (0, 1, 5)])
