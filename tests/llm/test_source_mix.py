import random
from collections import Counter, defaultdict

import pytest

from margin_engine.llm.source_mix import mix_sources, mixed_documents
from tests.llm.plain import source_targets


def sources(seed):
    rng = random.Random(seed)
    names = ["big"] * 300 + [f"s{i}" for i in range(6) for _ in range(rng.randint(1, 40))] + [None] * 9
    return [(i, " ".join(["w"] * rng.randint(0, 60)), name) for i, name in enumerate(names)]


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_reach_their_targets(documents, seed):
    rows = sources(seed)
    found = mix_sources(documents(rows)).collect()
    assert Counter((r.key.id, r.size) for r in found) == Counter((i, len(t.split())) for i, t, _ in rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets, taken = source_targets(sizes), defaultdict(int)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60  # one document
    assert sorted(found) == sorted(mix_sources(documents(rows).repartition(5)).collect())


def test_expected_copies_are_fair(documents):
    rows = [(i, "w " * (1 + i % 9), "a" if i % 2 else "b") for i in range(60)]
    drawn = Counter()
    for seed in range(12):
        for r in mix_sources(documents(rows), seed=seed * 100).collect():
            drawn[r.source, r.size > 5] += r.copies
    for source in "ab":
        small, large = (drawn[source, big] / sum((1 + i % 9 > 5) == big and (i % 2 == 1) == (source == "a") for i, _, _ in rows) for big in (False, True))
        assert small == pytest.approx(large, rel=0.35)


def test_odd_rows_and_the_mix_itself(odd_documents, no_documents):
    plan = mix_sources(odd_documents).collect()
    assert len(plan) == 10 and all(r.size * r.copies <= 3 * r.size for r in plan)
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    copies = Counter()
    for r in plan:
        copies[r.key.id, r.size] += r.copies
    assert Counter((r.doc_id, len((r.text or "").split())) for r in mixed.collect()) == +copies
    assert mix_sources(no_documents).count() == 0 and mixed_documents(no_documents).count() == 0


def test_equal_rows_settle_together(documents):
    rows = [(1, "five words in this text", "hot")] * 25_000 + [(i, "w " * (i % 7), "b") for i in range(2, 900)]
    found = mix_sources(documents(rows)).collect()
    hot = [r for r in found if r.source == "hot"]
    assert len(found) == len(rows) and len(hot) == 25_000
    assert abs(sum(r.copies * r.size for r in hot) - hot[0].target) < 5
    assert max(r.copies for r in hot) - min(r.copies for r in hot) <= 1
