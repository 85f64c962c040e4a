"""Brute-force reference implementations of the corpus operators, over lists of `(doc_id, text)`."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import inf, log10

import numpy as np

END_SENTINEL = object()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return (text or "").encode().lower().split()


def nulls_last_key(doc_id):
    return inf if doc_id is None else doc_id


def find_repeated_spans(docs, length):
    """Yield `doc_id, n_bytes, spans, remaining` for each document."""
    first_doc_ids = {}
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, data in sorted(encoded_docs, key=lambda doc: nulls_last_key(doc[0])):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(
                data[start : start + length], nulls_last_key(doc_id)
            )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_ids[data[start : start + length]] < nulls_last_key(doc_id):
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def compute_quality_counts(text):
    """Return `n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_unigram_scores(docs, is_held_out):
    """Yield `doc_id, n_tokens, n_known, train_tokens, base_score` for each document."""
    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), END_SENTINEL]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def compute_source_targets(sizes, weight_cycle=(1, 2, 3), max_repeats=3):
    """Return each source's weighted target size, capped at `max_repeats` times its input size."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: weight_cycle[rank % len(weight_cycle)] for rank, name in enumerate(names)
    }
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name
            for name in weights
            if size_per_weight * weights[name] > max_repeats * sizes[name]
        ]
        if not capped_sources:
            targets |= {
                name: size_per_weight * weight for name, weight in weights.items()
            }
            break
        for name in capped_sources:
            targets[name] = max_repeats * sizes[name]
            del weights[name]
    return {name: float(target) for name, target in targets.items()}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def build_shingles(text, width):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicates(docs, width):
    """Return `doc_id, n_shingles, component_id, kept` for each document. Ids must be unique."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x
        and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def normalize_line(line):
    has_letters = any(map(str.isalpha, line))
    return " ".join(
        re.findall(r"[^\W_]+", line.lower()) if has_letters else line.split()
    )


def edit_distance(a, b):
    code_points = np.array([ord(y) for y in b])
    row = indices = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        candidate_costs = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(x)))
        )
        row = np.minimum.accumulate(candidate_costs - indices) + indices
    return int(row[-1])


def simhash(line, word_hashes):
    fingerprint, unique_words = 0, set(line.split())
    for bit in range(64):
        n_ones = sum(word_hashes[word] >> bit & 1 for word in unique_words)
        fingerprint |= (2 * n_ones > len(unique_words)) << bit
    return fingerprint


def repeated_lines(docs):
    """Yield `doc_id, text, removed_lines` for each document. Ids must be unique."""
    lines = {
        normalize_line(line) for _, text in docs for line in (text or "").split("\n")
    } - {""}
    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if 5 * abs(len(a) - len(b)) <= max(len(a), len(b))
        and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    components = find_connected_components(lines, edges)
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last_key(doc[0])):
        retained_lines, removed_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            component = components.get(normalize_line(line))
            if component is not None and component in seen:
                removed_line_numbers.append(line_number)
            else:
                retained_lines.append(line)
            seen.add(component)
        yield doc_id, (
            None if text is None else "\n".join(retained_lines)
        ), removed_line_numbers
