"""The whole pipeline on a table with NULLs, repeated rows and repeated keys; every stage is compared with a plain version of its own input."""

from collections import Counter
from os import environ

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_every_stage_does_its_work(spark, odd, monkeypatch):
    inputs = []

    def recorded(stage):
        def run(spark, docs, data_dir):
            assert docs.columns == COLUMNS
            inputs.append([tuple(r) for r in docs.collect()])
            return stage(spark, docs, data_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, recorded(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, odd).collect()
    documents, good, distinct, apart, mixed = inputs
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{odd}/labels.parquet").to_pylist()}

    # Quality: nothing under the base limits stays, and hardly a good document above them goes.
    def passes(doc):
        n_words, *_, n_repeat = plain.text_counts(doc[1])
        return n_words >= 20 and 100 * n_repeat <= 30 * n_words

    assert not Counter(good) - Counter(filter(passes, documents))
    fine = Counter(doc for doc in documents if passes(doc) and labels.get(doc[0]) == 1)
    assert (fine - Counter(good)).total() <= 0.02 * fine.total()

    # Exact copies: one row of each text, that with the largest id.
    largest = {}
    for doc_id, text, *_ in good:
        largest[text] = max(doc_id, largest.get(text, doc_id))
    assert sorted((text, doc_id) for doc_id, text, *_ in distinct) == sorted(largest.items())
    assert set(distinct) <= set(good)

    # Near copies: one document of each group.
    prints = {doc: plain.fingerprint(doc[1]) for doc in distinct}
    component = plain.components([(doc[0], fp) for doc, fp in prints.items()])
    assert Counter(component[prints[doc]] for doc in apart) == Counter(set(component.values()))
    assert set(apart) <= set(distinct)

    # Mix: whole documents at most three times, each source within one document of its target.
    sizes, taken, longest = Counter(), Counter(), Counter()
    for _, text, _, source, _ in apart:
        n = len(plain.words(text))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    for _, text, _, source, _ in mixed:
        taken[source] += len(plain.words(text))
    assert set(mixed) <= set(apart) and max(Counter(mixed).values()) <= 3
    for source, target in plain.source_targets(sizes).items():
        assert abs(taken[source] - target) <= longest[source]

    # Packing: the pieces hold the token ids of all documents of the mix.
    encode = Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/byte_bpe_50k.json").encode
    expected = Counter()
    for doc_id, text, *_ in mixed:
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 1024 or 1024
        for start, end in zip([0, *range(first, len(ids), 1024)], range(first, len(ids) + 1, 1024)):
            expected[doc_id, start, ids[start:end].tobytes()] += 1
    assert Counter((p.doc_id, p.start, bytes(p.ids)) for p in pieces) == expected
