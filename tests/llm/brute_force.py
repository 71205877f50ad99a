"""Brute-force reference implementations of the corpus operators. Documents are lists of ``(doc_id, text)``."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tokenizers import Tokenizer


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def find_similar_pairs(docs: list[tuple], threshold_pct: int = 75) -> set[tuple]:
    """Return ``(doc_id, other_id, overlap, union)`` for every pair that meets the Jaccard similarity threshold."""
    shingle_sets = sorted(
        ((doc_id, get_shingles(text)) for doc_id, text in docs if doc_id is not None),
        key=lambda doc: doc[0],
    )
    pair_sizes = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, overlap, total - overlap)
        for a, b, overlap, total in pair_sizes
        if overlap
    )
    return {
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= threshold_pct * union
    }


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def remove_duplicate_substrings(
    docs: list[tuple], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def maximal_repeats(strings: list[bytes], min_length: int) -> set[tuple]:
    """Return each maximal repeat as its length and its sorted ``(string_index, offset)`` occurrences."""
    occurrences = defaultdict(list)
    for index, string in enumerate(strings):
        for start, stop in combinations(range(len(string) + 1), 2):
            if stop - start >= min_length:
                before, after = (
                    string[start - 1 : start] or index,
                    string[stop : stop + 1] or index,
                )
                occurrences[string[start:stop]].append(((index, start), before, after))
    candidates = (
        (len(substring), *zip(*matches)) for substring, matches in occurrences.items()
    )
    return {
        (size, positions)
        for size, positions, before, after in candidates
        if len(set(before)) > 1 and len(set(after)) > 1
    }


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and log10 probability of each text."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_text = [
        [counts[token] for token in [*words(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for freqs in freqs_by_text
    ]


def encode_texts(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def top_k_by_dot_product(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``. Inputs are ``(vec_id, components)``."""
    scored = sorted(
        (query_id, -sum(map(math.prod, zip(query, vector))), vec_id)
        for query_id, query in queries
        for vec_id, vector in vectors
        if query_id != vec_id
    )
    by_query = (
        enumerate(matches, 1) for _, matches in groupby(scored, key=lambda row: row[0])
    )
    return [
        (query_id, rank, vec_id, -neg_score)
        for matches in by_query
        for rank, (query_id, neg_score, vec_id) in matches
        if rank <= k
    ]


def weighted_jaccard(left_text: str, right_text: str) -> float:
    left = Counter(words(left_text))
    right = Counter(words(right_text))
    return (left & right).total() / (left | right).total()


def compute_mixture_targets(
    sizes: dict, weights: tuple, budget_ratio: float, max_epochs: int
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets, remaining = {}, budget_ratio * sum(sizes.values())
    while source_weights:
        shares = {
            source: remaining * weight / sum(source_weights.values())
            for source, weight in source_weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del source_weights[source]
    return targets
