"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def find_repeated_positions(texts: list[str | None], window: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs more than once."""
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for doc in ngrams_by_doc for ngram in doc)
    starts_by_doc = (
        [i for i, ngram in enumerate(doc) if counts[ngram] > 1] for doc in ngrams_by_doc
    )
    return [
        {i + offset for i in starts for offset in range(window)}
        for starts in starts_by_doc
    ]


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_similar_pairs(
    rows: list[tuple], percent: int = 80, shingle_size: int = 5
) -> list[tuple]:
    """Return row indices, intersection size and union size for each Jaccard-similar pair."""
    sets = [
        set() if doc_id is None else get_shingles(text, shingle_size)
        for doc_id, text in rows
    ]
    non_empty = [(i, shingles) for i, shingles in enumerate(sets) if shingles]
    pairs = (
        (i, j, len(a & b), len(a | b)) for (i, a), (j, b) in combinations(non_empty, 2)
    )
    return [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]


def connected_components(
    rows: list[tuple], percent: int = 80, shingle_size: int = 5
) -> list[tuple]:
    """Return each row's ID, shingle count and the minimum ID in its connected component."""
    sets = [get_shingles(text, shingle_size) for _, text in rows]
    postings = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(sets):
        if rows[i][0] is None:
            continue
        for other, overlap in Counter(
            j for shingle in shingles for j in postings[shingle]
        ).items():
            is_similar = 100 * overlap >= percent * (
                len(shingles) + len(sets[other]) - overlap
            )
            if is_similar and other not in components[i]:
                merged = components[i] | components[other]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            postings[shingle].append(i)
    return [
        (doc_id, len(shingles), min(rows[member][0] for member in component))
        for (doc_id, _), shingles, component in zip(rows, sets, components)
    ]


def copies(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, keep_id, group_size, kept) per row, grouping by text without whitespace."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (row[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, row in enumerate(sorted(group))
    ]


def top_k_dot_products(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Return (query ID, rank, item ID, score) for each query's top `k` items by dot product."""

    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (n, vector)
            for n, vector in rows
            if None not in (n, vector) and None not in vector
        ]

    top_k = []
    for query_id, query in filter_valid(queries):
        products = (
            (sum(a * b for a, b in zip(query, item)), n)
            for n, item in filter_valid(items)
        )
        clipped = (
            (min(max(product, -(2**63)), 2**63 - 1), n) for product, n in products
        )
        scored = sorted((-product, n) for product, n in clipped if n != query_id)
        top_k += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return top_k


def best_segmentation(
    text: str, scores: dict[str, float], unk_score: float
) -> tuple[int, float]:
    """Return the token count and score of the text's best segmentation, with byte fallback."""
    best = [(0, 0.0)]
    for end in range(1, len(text) + 1):
        candidates = []
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + len(text[end - 1].encode()), best[-1][1] + unk_score)
            )
        for start in reversed(range(max(end - 20, 0), end)):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] + 1, best[start][1] + scores[text[start:end]])
                )
        max_score = max(score for _, score in candidates)
        best.append(
            next(
                candidate for candidate in candidates if candidate[1] > max_score - 1e-9
            )
        )
    return best[-1]
