"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Sequence

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def duplicate_window_mask(
    sequences: dict[int, Sequence], width: int
) -> dict[int, list[bool]]:
    """Flag each item covered by a window that duplicates an earlier one, in doc id order."""
    seen, masks = set(), {}
    for doc_id, items in sorted(sequences.items()):
        masks[doc_id] = [False] * len(items)
        for start in range(len(items) - width + 1):
            window = items[start : start + width]
            if window in seen:
                masks[doc_id][start : start + width] = [True] * width
            seen.add(window)
    return masks


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return {frozenset(members) for members in component_by_node.values()}


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def top_k_matches(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: min(
                max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return sorted(rows)
