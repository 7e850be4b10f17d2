"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict

import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def find_duplicate_positions(sequences, width):
    """Return each sequence's positions covered by a window that repeats anywhere in the input."""

    def sliding_windows(sequence):
        return [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]

    window_counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence)
    )
    duplicate_positions = [set() for _ in sequences]
    for sequence, positions in zip(sequences, duplicate_positions):
        for start, window in enumerate(sliding_windows(sequence)):
            if window_counts[window] > 1:
                positions.update(range(start, start + width))
    return duplicate_positions


def positions_to_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return tuple(zip(starts, ends))


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines),
        sum(count - 1 for count in Counter(lines).values()),
        len(find_duplicate_positions([tuple(words)], 3)[0]),
    )


def simhash(text):
    """Return the unsigned 64-bit SimHash fingerprint of ``text``."""
    words = split_words((text or "").translate(_LOWER_CASE))
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_groups(fingerprints, max_distance):
    def is_within_distance(a, b):
        return ((a ^ b) % 2**64).bit_count() <= max_distance

    edges = (
        (a, b) for a in fingerprints for b in fingerprints if is_within_distance(a, b)
    )
    return connected_groups(fingerprints, edges)


def line_report(documents, indexed_documents, min_chars=40, min_documents=5):
    """Deduplicate lines against ``indexed_documents``; yield (doc_id, n_lines, n_dropped, text)."""

    def normalise(line):
        return line.strip(WHITE_SPACE).translate(_LOWER_CASE)

    doc_ids_by_line = defaultdict(set)
    for document in indexed_documents:
        for line in (document.text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(document.doc_id)

    def should_keep(line, doc_id):
        ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < min_chars
            or len(ids) < min_documents
            or doc_id == max(ids - {None})
        )

    for doc_id, text, *_ in documents:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )
