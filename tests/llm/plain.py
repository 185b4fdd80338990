"""Brute-force reference implementations of the operators. Inputs are (id, text) pairs with unique ids."""

from __future__ import annotations

import re
import string
from collections import Counter
from itertools import combinations, groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in combinations(parent, 2):
        if has_edge(left, right):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    return {node: find_root(node) for node in parent}


def compute_quality_signals(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = Counter(ngrams := windows(words, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def simhash(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_contamination(docs, benchmark_items, window=13):
    """Return each document's word count, matched word count and sorted ids of matching benchmark items."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if words := ALPHANUMERIC.findall((text or "").translate(LOWER)):
            for ngram in windows(words, min(window, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in docs:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return results


def find_repeated_positions(sequences, width):
    """Map each id to the positions in its sequence that are covered by a previously seen window."""
    seen, repeats = set(), {}
    for doc_id, items in sorted(sequences.items()):
        repeats[doc_id] = set()
        for start, window in enumerate(windows(items, width)):
            if window in seen:
                repeats[doc_id].update(range(start, start + width))
            seen.add(window)
    return repeats


def find_repeated_words(docs, min_words):
    return find_repeated_positions(
        {doc_id: WORD.findall(text or "") for doc_id, text in docs}, min_words
    )


def repeated_lines(docs, min_lines, min_words=50):
    seen, repeats = set(), {}
    for doc_id, text in sorted(docs):
        lines = [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]
        repeats[doc_id] = set()
        nonblank_indices = [index for index, line in enumerate(lines) if line]
        for indices in (
            indices
            for width in range(1, min_lines + 1)
            for indices in windows(nonblank_indices, width)
        ):
            run = tuple(lines[index] for index in indices)
            if (
                len(run) not in (min_lines, len(nonblank_indices))
                and len(WORD.findall(" ".join(run))) < min_words
            ):
                continue
            if run in seen:
                repeats[doc_id].update(range(indices[0], indices[-1] + 1))
            seen.add(run)
    return repeats


def find_near_duplicate_paragraph_words(docs, min_words, threshold=0.8):
    """Map each id to the word positions of its near-duplicate paragraphs, excluding the first in each cluster.

    A document whose only duplicates are isolated short lines gets an empty set.
    """
    shingles, short_lines = {}, set()
    for doc_id, text in docs:
        words, line_spans = [], []
        for line in filter(None, map(WORD.findall, (text or "").split("\n"))):
            line_spans.append((len(words), len(words) + len(line)))
            words += line
        for is_short, run in groupby(
            line_spans, lambda span: span[1] - span[0] < min_words
        ):
            spans = list(run)
            if is_short:
                short_lines.update(
                    (doc_id, *span) for span in spans if len(line_spans) > 1
                )
                spans.append((spans[0][0], spans[-1][1]))
            for start, end in spans:
                shingles[doc_id, start, end] = set(
                    windows(words[start:end], min(5, end - start))
                )
    roots = components(
        shingles,
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= threshold,
    )
    duplicates = {
        span for span, root in roots.items() if span[0] != root[0] or span[1] >= root[2]
    }
    duplicate_starts = {(doc_id, start) for doc_id, start, _ in duplicates}
    affected_ids = {
        span[0]
        for span in duplicates
        if span not in short_lines or (span[0], span[2]) in duplicate_starts
    }
    removed = {doc_id: set() for doc_id, _ in docs}
    for doc_id, start, end in duplicates:
        if doc_id in affected_ids:
            removed[doc_id].update(range(start, end))
    return removed
