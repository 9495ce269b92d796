"""Small test corpora. All texts, URLs and vectors are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from crawlrisk.session import create_local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
}
# Column names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "spans",
    "Fields",
    "kept",
    "size",
    "hash",
    "weight",
    "copies",
    "shard",
    "fingerprint",
    "component_id",
    "n_words",
    "measures",
    "data",
    "piece",
    "leaf",
    "vector",
    "digest",
    "payload",
    "label",
    "a.b",
    "odd `name`",
]

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_texts():
    passage = random_text("passage", 120)
    base_text = random_text("family", 600)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "two words",
        "a\x0bb\x0cc\x1cd e  f\x85g",
        "nul\x00byte here",
        None,
        "",
    ]
    texts += [random_text(seed, 15 + 7 * seed) for seed in range(60)]
    texts += [
        f"{random_text(seed, seed % 5 * 20)} {passage}\n{random_text(-seed, seed % 3 * 30)}"
        for seed in range(100, 112)
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n  "),
        *(f"{base_text} {n}" for n in range(8)),
    ]
    texts += [
        "ha " * 500,
        "x" * 1500,
        "é" * 450,
        "è" + "日本語" * 60 + "é",
        "é" + "日本語" * 60 + "è",
        "y" * 400,
    ]
    texts += [
        "line one\nline two\n \nline one\r\nline one\n \n\nline two",
        "#$% <b>a|b</b> & *" * 20,
    ]
    texts += [
        "It's ΟΔΟΣ İstanbul é ﬁ ²Ⅷ 12.5 🙂<|endoftext|>x <|startoftext|> <|ENDOFTEXT|> 'll''s"
    ]
    texts += [f"{random_text('long', 30_000)} {passage} {random_text('long', 300)}"]
    return texts


def make_documents(texts):
    """Build document rows with non-sequential IDs, skewed sources, and some null languages and sources."""
    ids = random.Random(1).sample(range(-50, 10 * len(texts)), len(texts))
    sources = ["hot", "b", "hot", None, "É", "hot", "a", "Z"]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", "en", "en", "de", None][i % 5],
            "source": sources[i % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_table(
        spark,
        [tuple(row.values()) if isinstance(row, dict) else row for row in rows],
        schema,
    )


def edge_case_tables():
    docs = make_documents(edge_case_texts())
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((600, 8)) * rng.uniform(0.2, 3, (600, 1))).tolist()
    vectors[200:400] = [vectors[200]] * 200
    vectors[20:101:20] = [
        None,
        [0.0] * 8,
        [1.0, None] * 4,
        [float("nan")] * 8,
        [float("inf")] + [1.0] * 7,
    ]
    urls = [
        "https://a.test/",
        None,
        "https://a.test/x y\r\nWARC-Type: revisit",
        "https://bücher.test/",
        "",
    ]
    pages = [*edge_case_texts(), "WARC/1.1\r\n\r\n\r\n\r\n"]
    return {
        "documents": docs,
        "embeddings": [
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)
        ],
        "pages": [
            {"page_id": 50 - n, "url": urls[n % 5], "html": html}
            for n, html in enumerate(pages)
        ],
        "labels": [
            {"doc_id": doc["doc_id"], "quality": [1, 1, 0, None][n % 4]}
            for n, doc in enumerate(docs[::2])
        ],
    }


def write_tables(folder, tables):
    """Write each table to Parquet with `CONFLICTING_COLUMNS` appended. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        for extra_column in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)
