"""Character, line and repetition counts for a block of texts, shared by the quality rules and the classifier."""

from collections.abc import Sequence

import numpy as np

from crawlrisk.llm.ragged import Ragged, merge_windows, find_duplicate_positions
from crawlrisk.llm.rolling import RollingHash, splitmix64
from crawlrisk.llm.words import window_starts

# Characters that are rare in prose but common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
# Length of the word n-grams that count as repetition when they occur more than once in a text.
REPEAT_WINDOW_WORDS = 8


def count_bytes(texts: Ragged, byte_classes: Sequence[bytes]) -> np.ndarray:
    """Count the bytes of each class in each text, returning one row per class. The classes must be disjoint."""
    byte_to_class = np.full(256, len(byte_classes), np.uint8)
    for class_id, members in enumerate(byte_classes):
        byte_to_class[list(members)] = class_id
    n_columns = len(byte_classes) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_columns, texts.lengths)
    bin_indices += byte_to_class.take(texts.values)
    return (
        np.bincount(bin_indices, minlength=len(texts) * n_columns)
        .reshape(-1, n_columns)
        .T[:-1]
    )


def count_duplicate_lines(texts: Ragged) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line. Lines are split on LF only."""
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.to_binary().to_pylist()
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def count_repeated_words(word_ids: Ragged) -> np.ndarray:
    """Count the words in each row covered by an n-gram that repeats within the row, including its first occurrence."""
    windows = window_starts(word_ids, REPEAT_WINDOW_WORDS)
    rows = windows.row_numbers()
    hashes = RollingHash(REPEAT_WINDOW_WORDS)(splitmix64(word_ids.values))[
        windows.values
    ] + rows.astype(np.uint64)
    repeated = np.sort(find_duplicate_positions(hashes))
    rows, starts, stops = merge_windows(
        rows[repeated], windows.values[repeated], REPEAT_WINDOW_WORDS
    )
    return np.bincount(rows, stops - starts, len(word_ids)).astype(np.int64)
