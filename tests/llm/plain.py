"""Plain Python versions of text-corpus results, one document or one comparison at a time."""

import re
from collections import Counter, defaultdict

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = words(lowered)
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(fingerprints, most_bits=3):
    """The smallest id reachable from each fingerprint, given (id, fingerprint) pairs."""
    smallest = {}
    for doc_id, fp in fingerprints:
        smallest[fp] = min(doc_id, smallest.get(fp, doc_id))
    links = defaultdict(list)
    for one in smallest:
        for other in smallest:
            if (one ^ other).bit_count() <= most_bits:
                links[one].append(other)
    found = {}
    for start in sorted(smallest, key=smallest.get):
        reached = [start] if start not in found else []
        while reached:
            fp = reached.pop()
            if fp not in found:
                found[fp] = smallest[start]
                reached += links[fp]
    return found


def text_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def source_targets(sizes, weights=(5, 2, 1), cap=3):
    """Shares by weight, again and again with full sources taken out."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {s for s in names if sizes[s] == 0}
    while True:
        rest = sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and weight[s] * level > cap * sizes[s]}
        if not over:
            return {s: cap * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over
