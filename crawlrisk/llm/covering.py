"""A covering code for 64-bit fingerprints, built as the direct sum of three binary Golay codes.

The Golay code has 4096 codewords of 23 bits, and every 23-bit word is within Hamming distance 3 of exactly one. A
fingerprint is split into three blocks, and an anchor consists of one codeword per block, giving 2^36 anchors. A
fingerprint's home anchor is the one within the covering radius in every block.

If two fingerprints differ in `t` bits of a block, each is within radius plus `t` of the other's home anchor in that
block. Replicating a fingerprint to every anchor within the covering radius plus the threshold, for every split of the
threshold across blocks, therefore covers the home anchors of all its neighbours. For 2 bits that is about 119 anchors.
"""

import itertools

import numpy as np

from crawlrisk.llm.ragged import Ragged

# The Golay code's length, check bits, covering radius and generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_LENGTH = 23
_CHECK_BITS = 11
RADIUS = 3
_GENERATOR = 0b110001110101
# Bit offset and width of each block. Blocks are zero-padded to the code length.
_BIT_BLOCKS = ((0, 22), (22, 21), (43, 21))


class CoveringCode:
    """Maps a fingerprint to anchors that cover all its neighbours within Hamming distance `max_distance`."""

    def __init__(self, max_distance: int):
        self._max_distance = max_distance
        weights_by_excess = [
            range(RADIUS + 1),
            *([RADIUS + excess] for excess in range(1, max_distance + 1)),
        ]
        # Error patterns that correct a word to a codeword, indexed by excess over the radius and then by syndrome.
        self._corrections = [
            _group_patterns_by_syndrome(weights) for weights in weights_by_excess
        ]

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the home (nearest) anchor of each fingerprint."""
        return self._anchors(fingerprints, 0)[1]

    def anchors(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and their anchors within range, including the home anchor."""
        return self._anchors(fingerprints, self._max_distance)

    def _anchors(
        self, fingerprints: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(fingerprints))
        anchors = np.zeros_like(rows)
        remaining_distance = np.full_like(rows, threshold)
        for bit_offset, width in _BIT_BLOCKS:
            words = (fingerprints >> bit_offset) & ((1 << width) - 1)
            syndromes = _compute_syndromes(words)
            candidates = []
            for excess in range(threshold + 1):
                eligible = np.flatnonzero(remaining_distance >= excess)
                patterns = self._corrections[excess].take(syndromes[rows[eligible]])
                eligible = np.repeat(eligible, patterns.lengths)
                # A codeword is uniquely identified by its data bits, which sit above the check bits.
                codewords = (words[rows[eligible]] ^ patterns.values) >> _CHECK_BITS
                extended_anchors = (
                    anchors[eligible] << (_LENGTH - _CHECK_BITS) | codewords
                )
                candidates.append(
                    (
                        rows[eligible],
                        extended_anchors,
                        remaining_distance[eligible] - excess,
                    )
                )
            rows, anchors, remaining_distance = map(
                np.concatenate, zip(*candidates, strict=True)
            )
        return rows, anchors


def generate_bit_patterns(n_bits: int, weights: range | list[int]) -> np.ndarray:
    """Return all `n_bits`-bit patterns whose Hamming weight is in `weights`, as signed 64-bit integers."""
    bits = [1 << bit for bit in range(n_bits)]
    patterns = [
        sum(set_bits)
        for weight in weights
        for set_bits in itertools.combinations(bits, weight)
    ]
    return np.array(patterns, np.uint64).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _group_patterns_by_syndrome(weights: range | list[int]) -> Ragged:
    patterns = generate_bit_patterns(_LENGTH, weights)
    syndromes = _compute_syndromes(patterns)
    return Ragged.from_lengths(
        patterns[np.argsort(syndromes)],
        np.bincount(syndromes, minlength=1 << _CHECK_BITS),
    )
