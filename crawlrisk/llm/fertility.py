"""Quality rules based on tokenizer fertility, which measures how well public vocabularies fit a text.

The vocabularies were trained on natural text. Encoded data, mojibake and symbol spam fragment into short tokens or
single bytes, while lists and repetitive text use few distinct tokens. Typical values vary by language, so each metric
is checked against a tolerance band around the median for the document's language, or for its script if the language
is rare. If the script is also rare, wide fixed bands for that script apply.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import let, literal, literals, quoted, struct
from crawlrisk.llm.blocks import (
    to_struct_array,
    batch_udf,
    iter_cache_blocks,
    rebatch_by_size,
)
from crawlrisk.llm.frames import hint_hash_join, checkpoint, expand_struct
from crawlrisk.llm.ragged import Ragged
from crawlrisk.llm.text_counts import (
    SYMBOLS,
    count_bytes,
    count_duplicate_lines,
    count_repeated_words,
)
from crawlrisk.llm.tokenizer_files import resolve_tokenizer_file
from crawlrisk.llm.words import iter_string_batches, dictionary_encode_words
from crawlrisk.session import materialize_as_table

# Supported Unicode scripts. A word is assigned the script of its first letter that belongs to one of these.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Latin",
    "Myanmar",
    "Tamil",
    "Telugu",
    "Thai",
)
OTHER_SCRIPT = "Other"

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each distinct word is tokenized once per block of this many bytes of text.
_BLOCK_BYTES = 16 << 20
# tiktoken's runtime can be quadratic in word length, so longer words are tokenized in chunks.
_MAX_CHUNK_CHARS = 512
# A uniform distribution over about this many tokens has the same entropy as a long natural text.
_TYPICAL_DISTINCT_TOKENS = 256
# Percentiles that summarize the distribution of a metric within a group.
_PERCENTILES = [percent / 100 for percent in range(101)]

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS = ("chars_per_token", "fallback_share", "token_entropy", "relative_entropy")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _BASE_COUNTS),
        "script string",
        f"fertility array<struct<n_tokens:bigint,{','.join(f'{name}:double' for name in _METRICS)}>>",
    ]
)


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: Path):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.is_fallback = np.array(self._model.is_byte(list(range(len(self._model)))))

    def tokenize(self, words: list[str]) -> Ragged:
        return Ragged.from_lists(self._model.encode(words, num_threads=1))


class TiktokenVocabulary:
    """A byte-level vocabulary in tiktoken format. Tokens that are not valid UTF-8 on their own count as fallback."""

    def __init__(self, path: Path):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        # Words never contain tabs or newlines, so as special tokens they let one call encode many chunks independently.
        self._word_end = max(ranks.values()) + 1
        separators = {"\t": self._word_end, "\n": self._word_end + 1}
        self._encoding = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separators,
        )
        self.is_fallback = np.zeros(self._word_end, bool)
        self.is_fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def tokenize(self, words: list[str]) -> Ragged:
        chunked = (
            word if len(word) <= _MAX_CHUNK_CHARS else "\n".join(_chunk_word(word))
            for word in words
        )
        tokens = self._encoding.encode_to_numpy(
            "".join([f" {word}\t" for word in chunked]), allowed_special="all"
        )
        word_ends = np.flatnonzero(tokens == self._word_end)
        separators = np.flatnonzero(tokens >= self._word_end)
        return Ragged(tokens.astype(np.int32), np.append(0, word_ends + 1)).without(
            separators, separators + 1
        )


Vocabulary = SentencePieceVocabulary | TiktokenVocabulary


@dataclass(frozen=True)
class ToleranceBand:
    """Minimum tolerances `below` and `above` a metric's group median. None leaves that side unbounded.

    If `relative`, tolerances are fractions of the median. Values beyond these tolerances from the full group's median
    are excluded from the band's own median and quartiles, so a minority of outliers neither shifts nor widens it.
    If the remaining values vary widely, each side widens to `quartile_steps` times the distance from the median to that
    side's quartile (6 is four standard deviations), capped at `max_widening` times its minimum tolerance.
    """

    below: float | None
    above: float | None
    relative: bool = True
    quartile_steps: float = 6.0
    max_widening: float = 2.0

    def limits(self, percentiles: str) -> str:
        """Build SQL for the `low` and `high` limits from a group's evenly spaced percentiles; null means unbounded."""

        def quantile(values: str, fraction: float) -> str:
            return f"{values}[int(round((size({values}) - 1) * {fraction}))]"

        def min_margin(tolerance: float | None, median: str) -> str:
            return (
                "double(NULL)"
                if tolerance is None
                else f"{tolerance} * {median if self.relative else 1}"
            )

        def margin(tolerance: float | None, quartile: float) -> str:
            if tolerance is None:
                return "NULL"
            minimum = min_margin(tolerance, median)
            spread = (
                f"{self.quartile_steps} * abs({quantile('core', quartile)} - {median})"
            )
            return (
                f"greatest({minimum}, least({spread}, {self.max_widening} * {minimum}))"
            )

        center = quantile(percentiles, 0.5)
        median = quantile("core", 0.5)
        low = f"{center} - {min_margin(self.below, center)}"
        high = f"{center} + {min_margin(self.above, center)}"
        inliers = f"filter({percentiles}, value -> (value < {low} OR value > {high}) IS NOT TRUE)"
        below = margin(self.below, 0.25)
        above = margin(self.above, 0.75)
        return let(
            "core",
            inliers,
            struct({"low": f"{median} - {below}", "high": f"{median} + {above}"}),
        )


@dataclass(frozen=True)
class FixedBands:
    """Lower and upper bounds on each metric's mean across vocabularies. None leaves that side unbounded."""

    chars_per_token: tuple[float | None, float | None]
    fallback_share: tuple[float | None, float | None]
    relative_entropy: tuple[float | None, float | None]
    token_entropy: tuple[float | None, float | None] = (2.0, None)


# Wide bands around typical values for prose with `load_public_vocabularies`, from best to worst script coverage.
_FIXED_BANDS = {
    ("Latin",): FixedBands((1.3, 8.0), (None, 0.2), (0.8, None)),
    ("Cyrillic",): FixedBands((0.9, 6.0), (None, 0.35), (0.7, None)),
    ("Arabic", "Greek", "Hebrew", "Tamil", "Thai"): FixedBands(
        (0.65, 4.0), (None, 0.4), (0.5, None)
    ),
    ("Han", "Hangul", "Hiragana", "Katakana"): FixedBands(
        (0.55, 4.0), (None, 0.55), (0.6, None)
    ),
    ("Armenian", "Bengali", "Devanagari", "Georgian", "Khmer"): FixedBands(
        (0.4, 3.0), (None, 0.85), (0.4, None)
    ),
    ("Ethiopic", "Myanmar", "Telugu"): FixedBands(
        (0.25, 3.0), (None, None), (0.35, None)
    ),
    # Prose in any other script is mostly encoded as byte-fallback tokens, unlike text with only symbols and digits.
    (OTHER_SCRIPT,): FixedBands((0.2, 3.0), (0.25, None), (0.3, None)),
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, per-metric tolerance bands, and the distinct document count a group needs to fit bands.

    Documents without a large enough group are checked on the same metrics against the `fixed_bands` for their script.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_group_size: int = 50
    bands: Mapping[str, ToleranceBand] = field(
        default_factory=lambda: {
            "chars_per_token": ToleranceBand(below=0.3, above=1.0),
            "fallback_share": ToleranceBand(below=None, above=0.15, relative=False),
            "relative_entropy": ToleranceBand(below=0.08, above=None),
        }
    )
    fixed_bands: Mapping[str, FixedBands] = field(
        default_factory=lambda: {
            script: bands
            for scripts, bands in _FIXED_BANDS.items()
            for script in scripts
        }
    )


def load_public_vocabularies(directory: str | None = None) -> list[Vocabulary]:
    """Load a SentencePiece vocabulary with byte fallback and a multilingual byte-level vocabulary."""
    return [
        SentencePieceVocabulary(
            resolve_tokenizer_file("piece_bpe_32k.model", directory)
        ),
        TiktokenVocabulary(
            resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", directory)
        ),
    ]


def compute_document_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add counts and tokenizer metrics computed over the full `text`. All are 0 for text with no words.

    * `n_words`; `word_chars`, the total characters in those words; `n_symbols`, `n_dup_lines` and `n_repeat_words`, as
      defined in `text_counts`; and `script`, the most frequent script by word count, with ties broken alphabetically.
    * `fertility`, with one entry per vocabulary. Each word is tokenized as if preceded by a single space. The fields
      are `n_tokens`, `chars_per_token`, `fallback_share`, `token_entropy` in bits, and `relative_entropy`, which is
      the entropy divided by the typical entropy for that token count.
    """
    return expand_struct(docs, _metrics_column(F.col("text"), vocabularies))


def evaluate_quality_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `base_failed` and `kept` flags and `out_of_band`, the names of the metrics outside their bands.

    The input is checkpointed first, so drop `text` if it is not needed. Bands are fitted on all rows that pass the base
    rules, after deduplication. A document with a null or rare `lang` falls back to the bands fitted for its script, or
    to that script's fixed bands if the script is also rare.
    """
    metrics = F.struct("n_words", "n_repeat_words", "script", "fertility").alias(
        "measures"
    )
    evaluated_df = _judged(
        checkpoint(metrics_df.select(F.struct("*").alias("row"), "lang", metrics)),
        rules,
    )
    new_cols = ["base_failed", "out_of_band", "kept"]
    return evaluated_df.selectExpr(
        *(f"row.{quoted(name)}" for name in metrics_df.drop(*new_cols).columns),
        *new_cols,
    )


def filter_documents(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, unchanged. Texts are measured once and never shuffled."""
    metrics = _metrics_column(F.col("text"), vocabularies).alias("measures")
    metrics_df = materialize_as_table(
        docs.select(F.struct("*").alias("row"), "lang", metrics)
    )
    return _judged(metrics_df, rules).filter("kept").select("row.*")


def _judged(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    df = metrics_df.selectExpr("row", "string(lang) AS lang", "measures.*").withColumn(
        "base_failed",
        F.expr(
            f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        ),
    )
    structs_sql = ", ".join(
        struct({"vocabulary": "i", "measure": literal(m), "value": f"f.{m}"})
        for m in rules.bands
    )
    df = df.selectExpr(
        "*",
        f"sort_array(flatten(transform(fertility, (f, i) -> array({structs_sql})))) AS readings",
    )
    bands_df = checkpoint(_fit_bands(df.filter("NOT base_failed"), rules))
    n_bytes = (
        bands_df.selectExpr("sum(octet_length(name) + 64 * size(bands))").first()[0]
        or 0
    )
    for kind in ("lang", "script"):
        lookup_df = bands_df.filter(F.col("kind") == kind).selectExpr(
            f"name AS {kind}", f"bands AS {kind}_bands"
        )
        df = df.join(hint_hash_join(lookup_df, n_bytes), kind, "left")
    fitted_violations = """zip_with(readings, coalesce(lang_bands.limits, script_bands.limits),
        (reading, limits) -> IF(reading.value < limits.low OR reading.value > limits.high, reading.measure, NULL))"""
    violations = f"coalesce({fitted_violations}, {_fixed_band_violations_sql(rules)})"
    result_df = df.selectExpr(
        "row",
        "base_failed",
        f"array_distinct(array_compact({violations})) AS out_of_band",
    )
    return result_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(out_of_band) = 0")
    )


def _fixed_band_violations_sql(rules: QualityRules) -> str:
    """Build a SQL array holding each metric's name if it violates the fixed band for the row's script, else null."""

    def limit_sql(metric: str, side: int) -> str:
        limits = {
            script: getattr(bands, metric)[side]
            for script, bands in rules.fixed_bands.items()
        }
        cases = [
            f"WHEN {literal(script)} THEN {literal(lim)}"
            for script, lim in limits.items()
            if lim is not None
        ]
        return f"CASE script {' '.join(cases)} END" if cases else "NULL"

    def violation_sql(metric: str) -> str:
        mean = f"aggregate(fertility.{metric}, 0D, (total, value) -> total + value) / size(fertility)"
        is_outside = f"mean < {limit_sql(metric, 0)} OR mean > {limit_sql(metric, 1)}"
        return let("mean", mean, f"IF({is_outside}, {literal(metric)}, NULL)")

    return f"array({', '.join(map(violation_sql, sorted(rules.bands)))})"


def _fit_bands(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `kind`, `name` and `bands` (ordered like `readings`) for each language and script with enough data."""
    groups_sql = "inline(array(('lang' AS kind, lang AS name), ('script' AS kind, script AS name)))"
    members_df = (
        df.select("lang", "script", "readings")
        .distinct()
        .selectExpr(groups_sql, "readings")
    )
    values_df = members_df.filter("name IS NOT NULL").selectExpr(
        "kind", "name", "inline(readings)"
    )
    # Rounding keeps the histograms behind these exact percentiles small.
    percentiles_df = values_df.groupBy("kind", "name", "vocabulary", "measure").agg(
        F.expr(
            f"percentile(rint(value * 1000) / 1000, array({literals(_PERCENTILES)})) AS p"
        ),
        F.count("*").alias("n"),
    )
    cases = (
        f"WHEN {literal(name)} THEN {band.limits('p')}"
        for name, band in rules.bands.items()
    )
    band_sql = (
        f"struct(vocabulary, measure, CASE measure {' '.join(cases)} END AS limits)"
    )
    eligible_df = percentiles_df.filter(F.col("n") >= rules.min_group_size)
    return eligible_df.groupBy("kind", "name").agg(
        F.expr(f"sort_array(collect_list({band_sql})) AS bands")
    )


def _metrics_column(text: Column, vocabularies: Sequence[Vocabulary]) -> Column:
    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for block in rebatch_by_size(batches, _BLOCK_BYTES):
            yield from _compute_block_metrics(block, vocabularies)

    return batch_udf(compute_metrics, _METRICS_SCHEMA, text.cast("binary"))


def _compute_block_metrics(
    block: pa.RecordBatch, vocabularies: Sequence[Vocabulary]
) -> Iterator[pa.Array]:
    codes_by_part, distinct_words = dictionary_encode_words(iter_cache_blocks(block))
    word_stats, tokens = [], [[] for _ in vocabularies]
    for words in iter_string_batches(distinct_words):
        (n_symbols,) = count_bytes(
            Ragged.from_arrow(pa.array(words, pa.binary())), [SYMBOLS]
        )
        word_stats.append(
            [
                np.fromiter(map(len, words), np.int64),
                n_symbols,
                _detect_script_ids(words),
            ]
        )
        for token_batches, vocabulary in zip(tokens, vocabularies, strict=True):
            token_batches.append(vocabulary.tokenize(words))
    (n_chars, n_symbols, script_ids), tokens = np.hstack(word_stats), list(
        map(Ragged.stacked, tokens)
    )

    for texts, codes in zip(iter_cache_blocks(block), codes_by_part, strict=True):
        word_chars = codes.sums(n_chars[codes.values])
        entries = [
            _compute_fertility(
                codes.expand(word_tokens), word_chars, vocabulary.is_fallback
            )
            for word_tokens, vocabulary in zip(tokens, vocabularies, strict=True)
        ]
        by_vocabulary = pa.concat_arrays(entries)
        by_text = by_vocabulary.take(
            np.arange(len(by_vocabulary)).reshape(len(entries), -1).T.ravel()
        )
        yield to_struct_array(
            {
                "n_words": codes.lengths,
                "word_chars": word_chars,
                "n_symbols": codes.sums(n_symbols[codes.values]),
                "n_dup_lines": count_duplicate_lines(texts),
                "n_repeat_words": count_repeated_words(codes),
                "script": _detect_dominant_scripts(
                    Ragged(script_ids[codes.values], codes.offsets)
                ),
                "fertility": pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * len(entries), by_text
                ),
            }
        )


def _compute_fertility(
    tokens: Ragged, word_chars: np.ndarray, is_fallback: np.ndarray
) -> pa.Array:
    n_tokens = np.maximum(tokens.lengths, 1)
    rows, counts = tokens.value_counts()
    probabilities = counts / n_tokens[rows]
    entropy = np.bincount(
        rows, probabilities * np.log2(1 / probabilities), len(tokens)
    ).astype(np.float64)
    typical_entropy = np.log2(
        n_tokens * _TYPICAL_DISTINCT_TOKENS / (n_tokens + _TYPICAL_DISTINCT_TOKENS)
    )
    metrics = {
        "n_tokens": tokens.lengths,
        "chars_per_token": word_chars / n_tokens,
        "fallback_share": tokens.count(is_fallback.take(tokens.values)) / n_tokens,
        "token_entropy": entropy,
        "relative_entropy": entropy / np.maximum(typical_entropy, 1),
    }
    return to_struct_array(metrics)


def _chunk_word(word: str) -> list[str]:
    return [
        word[start : start + _MAX_CHUNK_CHARS]
        for start in range(0, len(word), _MAX_CHUNK_CHARS)
    ]


def _detect_script_ids(words: list[str]) -> np.ndarray:
    """Return the 1-based index in `SCRIPTS` of each word's script, or 0 if it has no letter from those scripts."""
    find_first_letter = regex.compile(
        "|".join(rf"(\p{{{script}}})" for script in SCRIPTS)
    ).search
    return np.array(
        [match.lastindex if match else 0 for match in map(find_first_letter, words)],
        np.int64,
    )


def _detect_dominant_scripts(scripts: Ragged) -> pa.Array:
    names = [OTHER_SCRIPT, *SCRIPTS]
    counts = np.bincount(
        scripts.row_numbers() * len(names) + scripts.values,
        minlength=len(scripts) * len(names),
    )
    counts = counts.reshape(-1, len(names))
    counts[:, 0] = 0
    return pa.array(names).take(counts.argmax(axis=1))
