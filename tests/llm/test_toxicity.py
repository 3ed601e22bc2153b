import random

import numpy as np
import pytest

from margin_engine.llm.toxicity import Tagger, fit, forward_backward, run_toxicity, score_documents, train

# Words made up for these tests: the bad ones stand for insults.
BAD = ["grumbolt", "snarfler", "grumbost", "wibblor"]
GOOD = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ren", "tas", "vol", "din") for c in ("a", "is", "um")]


def plain_marginals(odds, starts, first, steps):
    """One word after the other, in probabilities."""
    n = len(odds)
    fits = np.exp(np.stack([np.zeros(n), odds], axis=1))
    forward, backward = np.zeros((n, 2)), np.ones((n, 2))
    for i in range(n):
        forward[i] = fits[i] * (np.exp(first) if starts[i] else forward[i - 1] @ np.exp(steps))
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        if not starts[i + 1]:
            backward[i] = np.exp(steps) @ (fits[i + 1] * backward[i + 1])
            backward[i] /= backward[i].sum()
    both = forward * backward
    return both[:, 1] / both.sum(1)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 997])
def test_marginals_equal_the_plain_recursion(n):
    rng = np.random.default_rng(n)
    odds, starts = rng.normal(0, 8, n), rng.random(n) < 0.1
    starts[:1] = True
    first, steps = rng.normal(size=2), rng.normal(size=(2, 2))
    likely, moves = forward_backward(odds, starts, first, steps)
    assert np.allclose(likely, plain_marginals(odds, starts, first, steps))
    assert np.isclose(moves.sum(), n - starts.sum())


def test_spans_name_the_tagged_words_by_code_points():
    texts = [[random.Random(i).choice(GOOD) for _ in range(9)] + [BAD[i % 4]] for i in range(200)]
    tagger = Tagger(train(texts, [[int(w in BAD) for w in text] for text in texts]))
    text = "  ñandú Karena \U0001f642 Grumbolt, SNARFLER!\nlovolis"
    found = list(tagger.tag([None, text, ""]))
    assert [(n, spans != []) for n, _, spans in found] == [(0, False), (6, True), (0, False)]
    assert [text[s["start"] : s["end"]] for s in found[1][2]] == ["Grumbolt, SNARFLER!"]


@pytest.fixture(scope="module")
def model_and_texts(spark, documents):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(GOOD) for _ in range(rng.randint(5, 60))]
        if toxic := i % 6 == 0:
            for _ in range(rng.randint(1, 4)):
                words.insert(rng.randint(0, len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents(rows)
    table = spark.createDataFrame([*labels[:400], (None, 1), (3, None)], "doc_id long, toxic int")
    return fit(docs.union(docs.filter("doc_id = 0")), table), docs, dict(labels)


def test_held_out_documents_are_told_apart(model_and_texts):
    model, docs, labels = model_and_texts
    rows = score_documents(docs.filter("doc_id >= 400"), model).select("row.doc_id", "score").collect()
    assert len(rows) == 200
    assert sum((r.score >= 0.7) != labels[r.doc_id] for r in rows) <= 4


def test_odd_rows(model_and_texts, odd_documents, no_documents, spark):
    model, docs, _ = model_and_texts
    rows = score_documents(odd_documents, model).select("row.*", "score", "spans").collect()
    assert len(rows) == 10 and all(0 <= r.score < 0.5 and r.spans == [] and r.row == "kept" for r in rows)
    assert score_documents(no_documents, model).count() == 0
    for labels in ([], [(1, 0)], [(1, 1), (2, 1)]):
        alike = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= r.score <= 1 for r in score_documents(odd_documents, alike).select("score").collect())


def test_the_query_never_scores_by_held_out_labels(spark, odd):
    found = run_toxicity(spark, odd)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = found.toPandas()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert ((rows.score >= 0.7) == (rows.predicted == 1)).all() and rows.score.between(0, 1).all()
    labels = spark.read.parquet(f"{odd}/labels.parquet").toPandas()
    held = rows[rows.held_out].merge(labels, on="doc_id")
    assert len(held) > 50 and (held.toxic != held.predicted).mean() < 0.1
