import random
from collections import Counter

import xxhash

from margin_engine.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text, n=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [words[i : i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_a_plain_count_of_bits():
    texts = [None, "", " ", "One", "ÄÖ x", "a b\x0bc\x1cd e f", "The cat THE cat the Cat sat", "x " * 70_000]
    for text in texts:
        assert fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def close_prints(seed, centers, copies):
    rng = random.Random(seed)
    prints = set()
    for _ in range(centers):
        center = rng.getrandbits(64)
        for _ in range(copies):
            value = center
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    return sorted(prints)


def test_block_join_finds_exactly_the_close_pairs(spark):
    prints = close_prints(1, 20, 12)
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for block_limit in (4096, 3):  # the second makes nearly all blocks crowded
        found = [tuple(r) for r in close_fingerprints(table, 3, block_limit).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_groups_follow_chains_and_one_document_stays(documents, spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(800)]
    texts = [" ".join(words)]
    for i in range(6):
        words[rng.randrange(800)] = f"new{i}"
        texts.append(" ".join(words))
    rows = [(10 + i, t, "a") for i, t in enumerate(texts)] + [(50, "something else entirely is written here", "a")]
    docs = documents(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    groups = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    expected = {i: min(group) for i, group in groups.items()}
    assert len(set(expected.values())) < len(rows)
    assert {r.id: r.component.id for r in near_duplicates(docs).collect()} == expected
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_odd_rows(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == 10
    assert {r.component.id for r in found if r.fp == 0} == {1}
    left = Counter((r.doc_id, (r.text or "")[:10], r.row) for r in drop_near_duplicates(odd_documents).collect())
    assert left[(7, "twice the ", "kept")] == 1 and left[(None, "no id here", "kept")] == 1
    assert left[(7, "the same i", "kept")] == 1 and left[(1, "", "kept")] == 1 and left[(2, "", "kept")] == 0
    assert near_duplicates(no_documents).count() == 0 and drop_near_duplicates(no_documents).count() == 0
