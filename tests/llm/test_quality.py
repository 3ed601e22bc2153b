import random
import re
from collections import Counter

import numpy as np

from margin_engine.llm.additive_model import fit, fit_on_documents, score_documents
from margin_engine.llm.decision_list import judge_documents, keep_good, learn_from, learn_rules
from margin_engine.llm.text_statistics import labelled_ratios, RATIOS, with_statistics


def plain_statistics(text):
    text = text or ""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if split(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_distinct_words": len(set(words)),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def test_statistics_equal_plain_counts(documents):
    rng = random.Random(2)
    texts = ["a b c d e f g h " * 2, "a b c d e f g h", "a b c d e f g", "x\n\nx\r\nx\n \n ", "ä#Ö*É", "\u00a0 \x1c", None, ""]
    for size in (9, 40, 200, 900):
        for kinds in (2, 5, 300):
            texts.append("".join(rng.choice("abcdefghijk"[:kinds]) * (1 + rng.randrange(kinds) // 9) + rng.choice("  \n\t") for _ in range(size)))
    phrase = " ".join(f"w{i}" for i in range(12))
    texts.append(f"{phrase} between {phrase} x {phrase[3:]}")
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    for r in with_statistics(documents(rows)).collect():
        assert r.stats.asDict() == plain_statistics(texts[r.row.doc_id]), texts[r.row.doc_id]


def labelled_corpus(n, seed):
    """Half plain sentences, half symbol junk; every tenth label is missing."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 90))]
        good = i % 2
        rows.append((i, " ".join(words) if good else "#$ ".join(words), "a"))
        labels.append((i, None if i % 10 == 9 else good))
    return rows, labels


def test_learned_rules_reject_junk_and_keep_the_rest(documents, spark, odd_documents, no_documents):
    rows, labels = labelled_corpus(300, 1)
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    left = keep_good(documents(rows), table)
    assert left.columns == documents(rows).columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i, _, _ in rows if i % 2]
    rules = learn_from(documents(rows), table)
    judged = judge_documents(odd_documents, rules).collect()
    assert len(judged) == 10 and not any(r.kept for r in judged if r.stats.n_words < 20)
    assert learn_from(no_documents, table) == [] and judge_documents(no_documents, []).count() == 0


def test_labels_without_a_pattern_give_no_rules():
    rng = np.random.default_rng(0)
    assert learn_rules(rng.random((400, len(RATIOS))), rng.random(400) < 0.5) == []
    assert learn_rules(np.ones((50, len(RATIOS))), np.arange(50) % 2 == 0) == []


def test_model_learns_curves_and_interactions():
    rng = np.random.default_rng(1)
    x = rng.random((6000, len(RATIOS)))
    y = ((np.abs(x[:, 0] - 0.5) < 0.3) ^ ((x[:, 1] > 0.5) & (x[:, 2] > 0.5))).astype(float)
    model = fit(x[:5000], y[:5000])
    assert ((model.score(x[5000:]) > 0.5) == y[5000:]).mean() > 0.85
    assert any({i, j} == {1, 2} for i, j in model.pairs)


def test_scores_separate_held_out_documents(documents, spark, odd_documents, no_documents):
    rows, labels = labelled_corpus(400, 3)
    model = fit_on_documents(documents(rows[:300]), spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.row.doc_id: r.score for r in score_documents(documents(rows[300:]), model).collect()}
    assert all((score > 0.5) == bool(i % 2) for i, score in scores.items())
    assert all(0 <= r.score <= 1 for r in score_documents(odd_documents, model).collect())
    empty = fit_on_documents(no_documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_documents(odd_documents, empty).collect()} == {0.5}
    assert score_documents(no_documents, model).count() == 0


def test_a_labelled_id_counts_once_however_often_it_repeats(spark, documents):
    docs = documents([(1, "one and the same row", "a")] * 500 + [(2, "another row", "a")])
    sample = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "id long, label int")
    assert sorted((r.id, r.label) for r in labelled_ratios(docs, sample).collect()) == [(1, 1), (2, 0)]
