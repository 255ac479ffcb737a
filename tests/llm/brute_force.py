"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
STRONG_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_base_signals(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width=5):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = WORD_PATTERN.findall(lowercased)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(docs):
    """Cluster near-duplicates by exact Jaccard similarity over all pairs that share a shingle.

    Returns a ``(doc_id, n_shingles, component_id, kept)`` tuple for each document.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def find_strong_secrets(text):
    """Return ``(kind, start, end)`` for each strong secret pattern match, ordered by position."""
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(STRONG_SECRET_PATTERNS)
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
