"""Tokenize text into words on ASCII whitespace, for both Spark columns and in-memory blocks of texts."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlrisk.llm.ragged import Ragged, concat_ranges

_WORD = r"[^\x20\x09-\x0D]+"
_STRING_BATCH_SIZE = 1 << 14


def word_list(text: Column) -> Column:
    """Split a text column into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.size(word_list(text)).cast("bigint")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def split_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return the bytes of every word in a block and, for each text, the block-relative start offsets of its words."""
    in_word = ~is_space(texts.values)
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    word_bytes = Ragged.from_lengths(
        texts.values.compress(in_word), inclusive_ends + 1 - starts
    )
    return word_bytes, Ragged(starts, np.searchsorted(starts, texts.offsets))


def dictionary_encode_words(
    blocks: Iterable[Ragged],
    tokenize: Callable[[Ragged], tuple[Ragged, Ragged]] = split_words,
) -> tuple[list[Ragged], pa.Array]:
    """Return each block's texts as rows of word codes, along with the shared vocabulary that the codes index into."""
    word_arrays, offsets = zip(
        *(
            (words.to_binary(), starts.offsets)
            for words, starts in map(tokenize, blocks)
        )
    )
    encoded = pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
    codes = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(words) for words in word_arrays[:-1]], dtype=int),
    )
    return list(map(Ragged, codes, offsets)), encoded.dictionary


def iter_string_batches(words: pa.Array) -> Iterator[list[str]]:
    """Yield decoded words in one or more small batches, since Python strings use far more memory than raw bytes."""
    for start in range(0, max(len(words), 1), _STRING_BATCH_SIZE):
        yield [
            word.decode(errors="replace")
            for word in words.slice(start, _STRING_BATCH_SIZE).to_pylist()
        ]


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Return the start positions of all sliding windows of `width` values within each row."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged.from_lengths(concat_ranges(rows.offsets[:-1], counts), counts)
