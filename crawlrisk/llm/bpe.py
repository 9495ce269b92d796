"""Byte-pair encoding and decoding of full texts, matching the output of the `tokenizers` library.

Instead of merging word by word, each task indexes the positions of all adjacent pairs across the distinct words in a
large block of its partition. It then processes merge ranks in ascending order, merging all occurrences of a pair at
once and indexing the resulting pairs. Each distinct word is therefore merged once, regardless of its frequency.

The library is used only to normalize and pre-tokenize distinct words, so that its Unicode tables apply.
"""

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlrisk.llm.blocks import (
    to_struct_array,
    batch_udf,
    iter_cache_blocks,
    rebatch_by_size,
)
from crawlrisk.llm.frames import expand_struct
from crawlrisk.llm.ragged import Ragged, find_run_starts
from crawlrisk.llm.words import iter_string_batches, dictionary_encode_words, is_space

# Bytes of text covered by one pair index.
_BLOCK_BYTES = 16 << 20
# Marks an empty slot: a boundary between pieces, or a symbol that was merged into its predecessor.
_SENTINEL = -1
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class MergeTable:
    """BPE merge rules. The rule with rank `r` merges the symbols `lefts[r]` and `rights[r]` into `results[r]`."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.lefts, self.rights, self.results = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        rank_by_result = {result: rank for rank, (_, _, result) in enumerate(merges)}
        if any(
            rank_by_result.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )
        keys = np.append(self.lefts << 32 | self.rights, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or -1 if it has no merge rule."""
        keys = lefts.astype(np.int64) << 32 | rights
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


class PairIndex:
    """Stores pieces as linked lists of symbols and indexes the positions of mergeable pairs by rank."""

    def __init__(self, pieces: Ragged, merges: MergeTable):
        self._merges = merges
        self._symbols = np.insert(pieces.values, pieces.offsets, _SENTINEL)
        self._borders = pieces.offsets + np.arange(len(pieces.offsets))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(positions), 1 << 18):
            self._file(positions[:-1][start : start + (1 << 18)])

    def merge_all(self) -> Ragged:
        """Return the tokens of each piece. Merges only create higher-rank pairs, so each rank is processed once."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._symbols != _SENTINEL)
        return Ragged(
            self._symbols[remaining], np.searchsorted(remaining, self._borders)
        )

    def _merge(self, rank: int) -> None:
        symbols, next_pos = self._symbols, self._after
        left = self._merges.lefts[rank]
        right = self._merges.rights[rank]
        left_pos = np.concatenate(self._occurrences.pop(rank))
        # Occurrence lists are not updated when a merge invalidates a pair, so filter out stale entries here.
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            left_pos = np.unique(left_pos)
            indices = np.arange(len(left_pos))
            is_run_start = np.append(True, next_pos[left_pos[:-1]] != left_pos[1:])
            left_pos = left_pos[
                (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
            ]
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = self._merges.results[rank], _SENTINEL
        next_pos[left_pos] = successors = next_pos[right_pos]
        self._before[successors] = left_pos
        self._file(np.concatenate([self._before[left_pos], left_pos]))

    def _file(self, left_pos: np.ndarray) -> None:
        """Index the pairs starting at the given positions by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[left_pos], self._symbols[self._after[left_pos]]
        )
        entries = np.sort((ranks << 32 | left_pos).compress(ranks >= 0))
        ranks = entries >> 32
        left_pos = entries.astype(np.int32)
        starts = find_run_starts(ranks)
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), None]
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(left_pos[start:stop])


class BpeVocabulary:
    """A GPT-2- or CLIP-style byte-level BPE tokenizer, loaded from a `tokenizers` JSON file.

    Both styles start a new piece at the last whitespace before a word, so texts are split into words at that point.
    Truncation, padding and post-processor settings in the file are ignored.
    """

    def __init__(self, path: Path):
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        ids = config["model"]["vocab"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._surely_begins_word = ~is_space(np.arange(256))
        self._surely_begins_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._added_ids),
            ]
        ] = False
        self._merges = MergeTable(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ]
        )

        # Lookup tables from a byte-level character's code point to its symbol id, inside a piece and at its end.
        self._inner_symbols, self._final_symbols = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32
        )
        for character in _CHAR_TO_BYTE:
            self._inner_symbols[ord(character)] = ids[character]
            self._final_symbols[ord(character)] = ids[
                character + (model["end_of_word_suffix"] or "")
            ]

        self._restores_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        tokens = map(
            tokenizer.id_to_token, range(max((ids | self._added_ids).values()) + 1)
        )
        self._spellings = pa.array(
            [to_bytes(token or "") for token in tokens], pa.binary()
        )

    def split_before_words(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Split like `split_words`, but losslessly: break before whitespace that is guaranteed to precede a word."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        spaces = np.flatnonzero(is_space(texts.values[:-1]))
        is_boundary[spaces] = self._surely_begins_word.take(texts.values[spaces + 1])
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(texts.values, boundaries), Ragged(
            boundaries[:-1], np.searchsorted(boundaries, texts.offsets)
        )

    def encode_words(self, word_batches: Iterable[list[str]]) -> Ragged:
        """Return the token ids of each word in the batches. Added tokens, such as end markers, map to their own ids."""
        pieces, n_pieces = zip(*map(self._unmerged, word_batches), strict=True)
        tokens = PairIndex(Ragged.stacked(pieces), self._merges).merge_all()
        return Ragged(
            tokens.values, tokens.offsets[np.cumsum(np.concatenate([[0], *n_pieces]))]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. If the file defines no decoder, tokens are joined with spaces."""
        is_known = (ids.values >= 0) & (ids.values < len(self._spellings))
        if not is_known.all():
            ids = Ragged.from_lengths(
                ids.values[is_known].astype(np.int32), ids.count(is_known)
            )
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        texts = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _unmerged(self, words: list[str]) -> tuple[Ragged, np.ndarray]:
        """Pre-tokenize the words and return the unmerged symbols of each piece and the piece count per word."""
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        pieces = []
        piece_offsets = [0]
        added_id_by_piece = {}
        for word in words:
            for index, part in enumerate(self._added.split(word)):
                if index % 2:
                    added_id_by_piece[len(pieces)] = self._added_ids[part]
                    pieces.append("?")
                else:
                    pieces += [piece for piece, _ in pre_tokenize(normalize(part))]
            piece_offsets.append(len(pieces))

        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        symbols = Ragged.from_lengths(
            self._inner_symbols.take(code_points),
            np.fromiter(map(len, pieces), np.int64),
        )
        last_pos = symbols.offsets[1:] - 1
        symbols.values[last_pos] = self._final_symbols[code_points[last_pos]]
        symbols.values[last_pos[list(added_id_by_piece)]] = list(
            added_id_by_piece.values()
        )
        return symbols, np.diff(piece_offsets)


def encode_documents(
    docs: DataFrame, vocabulary: BpeVocabulary, with_decoded: bool = False
) -> DataFrame:
    """Add a `token_ids` column encoding the full `text`, without a shuffle. Null text yields no tokens.

    `with_decoded` also adds the `decoded` column of `decode_documents`, avoiding a second round trip to Python.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for block in rebatch_by_size(batches, _BLOCK_BYTES):
            codes_by_part, words = dictionary_encode_words(
                iter_cache_blocks(block), vocabulary.split_before_words
            )
            word_tokens = vocabulary.encode_words(iter_string_batches(words))
            for codes in codes_by_part:
                ids = codes.expand(word_tokens)
                decoded = {"decoded": vocabulary.decode(ids)} if with_decoded else {}
                yield to_struct_array({"token_ids": ids.to_lists(), **decoded})

    schema = (
        "token_ids array<int>, decoded string"
        if with_decoded
        else "token_ids array<int>"
    )
    return expand_struct(docs, batch_udf(encode, schema, F.col("text").cast("binary")))


def decode_documents(rows: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null and unknown ids are skipped; a null array yields empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for block in rebatch_by_size(batches):
            yield vocabulary.decode(Ragged.from_arrow(block.column(0)))

    return rows.withColumn("decoded", batch_udf(decode, "string", F.col("token_ids")))


def _token_to_bytes(token: str) -> bytes:
    if all(character in _CHAR_TO_BYTE for character in token):
        return bytes(_CHAR_TO_BYTE[character] for character in token)
    return token.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    checks = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(map(model.get, unsupported_options)),
        "pieces that are not plain bytes": last_step["type"] != "ByteLevel"
        or last_step["add_prefix_space"],
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "loosely matched added tokens": any(
            token[flag] for token in config["added_tokens"] for flag in match_flags
        ),
    }
    if unsupported := [feature for feature, is_present in checks.items() if is_present]:
        raise ValueError(f"the tokenizer has {' and '.join(unsupported)}")
