"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(sequence, width):
    starts = range(max(len(sequence) - width + 1, 1)) if sequence else []
    return {sequence[start : start + width] for start in starts}


def components(edges, nodes):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find(src), find(dst)])
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def find_similar_components(sets, threshold):
    """Cluster sets by Jaccard similarity, comparing every pair that shares an element."""
    inverted_index = defaultdict(list)
    edges = []
    min_similarity = Fraction(str(threshold))
    for key, members in sets.items():
        overlaps = Counter(
            other for member in members for other in inverted_index[member]
        )
        for other, overlap in overlaps.items():
            union_size = len(members) + len(sets[other]) - overlap
            if (
                overlap * min_similarity.denominator
                >= union_size * min_similarity.numerator
            ):
                edges.append((key, other))
        for member in members:
            inverted_index[member].append(key)
    return components(edges, sets)


def near_duplicates(texts, threshold=0.75):
    shingle_sets = {
        doc_id: shingles(tuple(words(ascii_lower(text))), 5)
        for doc_id, text in texts.items()
    }
    roots = find_similar_components(shingle_sets, threshold)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def deduplicate_lines(texts, threshold=0.8):
    """Remove near-duplicate lines across texts, keeping the first line of each component."""
    lines = {
        (doc_id, line_number): line
        for doc_id, text in texts.items()
        for line_number, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        line_id: shingles(line.strip(" \t\r\v\f"), 8) for line_id, line in lines.items()
    }
    retained_lines = {doc_id: [] for doc_id in texts}
    for line_id, root in find_similar_components(shingle_sets, threshold).items():
        if line_id == root:
            retained_lines[line_id[0]].append(lines[line_id])
    return {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in retained_lines.items()
    }


def without_repeats(texts, window):
    """Remove word n-grams that appear in earlier documents.

    Return the word count, removed word count and remaining text for each document.
    """
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = tuple(words(texts[doc_id]))
        ngrams = [
            tokens[start : start + window] for start in range(len(tokens) - window + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        seen.update(ngrams)
        cleaned_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        result[doc_id] = len(tokens), len(removed_positions), cleaned_text
    return result


def find_best_match(pattern, text):
    """Return the pattern's minimum edit distance to any substring and the earliest match end."""
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, expected in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (expected != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best
