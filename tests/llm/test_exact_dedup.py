import hashlib
from collections import Counter, defaultdict

from margin_engine.llm.exact_dedup import drop_duplicates, duplicate_groups


def expected_groups(rows):
    ids = defaultdict(list)
    for doc_id, text, _ in rows:
        ids[text or ""].append(doc_id)
    top = {text: max([i for i in group if i is not None], default=None) for text, group in ids.items()}
    return Counter(
        (i, hashlib.sha256((t or "").encode()).hexdigest(), top[t or ""], len(ids[t or ""])) for i, t, _ in rows
    )


def test_groups_with_one_very_frequent_text(documents):
    rows = [(i, f"text {i % 7}" if i % 3 else "copied everywhere", "a") for i in range(400)]
    rows += [(1000 + i, f"alone {i}", "a") for i in range(300)]
    found = duplicate_groups(documents(rows)).select("id", "digest", "keep_id", "group_size").collect()
    assert Counter(tuple(r) for r in found) == expected_groups(rows)
    left = drop_duplicates(documents(rows))
    largest = {t: max(i for i, other, _ in rows if other == t) for _, t, _ in rows}
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted(largest.items())


def test_odd_rows(odd_documents, no_documents):
    from tests.llm.conftest import ODD_ROWS

    found = duplicate_groups(odd_documents).select("id", "digest", "keep_id", "group_size").collect()
    assert Counter(tuple(r) for r in found) == expected_groups(ODD_ROWS)
    left = drop_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    assert len(left.collect()) == len({t or "" for _, t, _ in ODD_ROWS})
    assert {r.doc_id for r in left.collect() if not r.text} == {2}
    assert duplicate_groups(no_documents).count() == 0 and drop_duplicates(no_documents).count() == 0
