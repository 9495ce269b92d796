"""Naive reference implementations of the operators, sharing no code with them."""

import hashlib
from collections import Counter

import xxhash

from tests.llm.corpus import split_words


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts, width):
    return {position for start in starts for position in range(start, start + width)}


def find_repeated_word_positions(docs, width):
    """Map each document ID to the word positions covered by n-grams that occurred earlier in the corpus."""
    seen, positions_by_doc = set(), {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        starts = []
        for start, window in enumerate(
            sliding_windows(tuple(split_words(doc["text"])), width)
        ):
            if window in seen:
                starts.append(start)
            seen.add(window)
        positions_by_doc[doc["doc_id"]] = covered_positions(starts, width)
    return positions_by_doc


def find_repeated_byte_spans(docs, length):
    """Map each document ID to the maximal spans covered by `length`-byte substrings that occur more than once."""
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    counts = Counter(
        window for text in texts.values() for window in sliding_windows(text, length)
    )
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, text in texts.items():
        doc_spans = spans[doc_id]
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                doc_spans.append(
                    (
                        (
                            doc_spans.pop()[0]
                            if doc_spans and doc_spans[-1][1] >= start
                            else start
                        ),
                        start + length,
                    )
                )
    return spans


def remove_spans(data, spans):
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(tuple(words), 8)
    counts = Counter(ngrams)
    n_repeated = len(
        covered_positions(
            [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1], 8
        )
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 20 or 100 * n_repeated > 30 * len(words),
    }


def simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {node: min(group) for node, group in groups.items()}


def simhash_components(docs):
    fingerprints = {doc["doc_id"]: simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, components(fingerprints, edges)


def mix_targets(source_sizes):
    """Compute each source's target size for cyclic weights 3, 1, 2, a 150% budget and a cap of two epochs."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2.0 * source_sizes[source]
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
