"""Results over whole tables with NULLs, repeated rows and repeated keys, against plain Python versions."""

import re
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1, sha256
from os import environ
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from margin_engine.llm import (
    additive_model,
    decision_list,
    exact_dedup,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    source_mix,
    url_filter,
    warc,
)
from tests.llm import plain


@pytest.fixture(scope="module")
def docs(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def pages(odd):
    return pq.read_table(f"{odd}/pages.parquet").to_pylist()


def kinds(df):
    return dict(df.dtypes)


def test_secrets_of_known_forms(spark, odd, docs):
    forms = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = secret_scan.run_secret_scan(spark, odd)
    assert kinds(found) == {
        "doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string",
    }
    expected = Counter()
    for doc in docs:
        spans = [
            (m.start(), order, kind, m.end())
            for order, (kind, (form, group, least)) in enumerate(forms.items())
            for m in re.finditer(form, doc["text"] or "", re.ASCII)
            if len(m[group]) >= least
        ]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        n = Counter(kind for _, _, kind, _ in spans)
        expected[doc["doc_id"], n["assign"], n["access"], n["hex"], sha256(written.encode()).hexdigest()] += 1
    rows = found.collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    for r in rows:
        known = [s for s in r.spans.split(",") if s and not s.startswith("entropy")]
        assert sha256(",".join(known).encode()).hexdigest() == r.base_sha256


def test_near_duplicates(spark, odd, docs):
    prints = [(d["doc_id"], plain.fingerprint(d["text"])) for d in docs]
    component = plain.components(prints)
    found = simhash.run_near_duplicates(spark, odd)
    assert kinds(found) == {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}
    assert Counter(map(tuple, found.collect())) == Counter((i, f"{fp:016x}", component[fp]) for i, fp in prints)


def test_exact_duplicates(spark, odd, docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[doc["text"] or ""].append(doc["doc_id"])
    expected = Counter(
        (i, max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    found = exact_dedup.run_exact_duplicates(spark, odd)
    assert kinds(found) == {
        "doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string",
    }
    assert Counter(map(tuple, found.collect())) == expected


def test_source_mix(spark, odd, docs):
    sizes, largest = Counter(), Counter()
    for doc in docs:
        n = len(plain.words(doc["text"]))
        sizes[doc["source"]] += n
        largest[doc["source"]] = max(largest[doc["source"]], n)
    targets = plain.source_targets(sizes)
    found = source_mix.run_source_mix(spark, odd)
    assert kinds(found) == {
        "doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint",
    }
    rows = found.collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((d["doc_id"], len(plain.words(d["text"]))) for d in docs)
    taken = Counter()
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[r.source_size, round(r.target, 3)] += r.taken
    allowed, wanted = Counter(), Counter()
    for source, target in targets.items():
        allowed[sizes[source], round(target, 3)] += largest[source]
        wanted[sizes[source], round(target, 3)] += target
    assert taken.keys() == wanted.keys() and all(abs(taken[k] - wanted[k]) <= allowed[k] for k in wanted)


def test_url_verdicts(spark, odd, pages):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = Counter()
    for page in pages:
        _, marker, rest = (page["url"] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if marker else ""
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        expected[page["page_id"], host, path, max(fits, key=len, default=None)] += 1
    found = url_filter.run_url_filter(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(tuple(r)[:4] for r in found) == expected
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_warc_records(spark, odd, pages):
    largest = defaultdict(int)
    for page in pages:
        payload = (page["html"] or "").encode()
        largest[payload] = max(largest[payload], page["page_id"])
    found = warc.run_warc_archive(spark, odd)
    assert kinds(found) == {
        "page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint",
    }
    rows = found.collect()
    expected = Counter()
    for page in pages:
        payload = (page["html"] or "").encode()
        expected[page["page_id"], len(payload), b32encode(sha1(payload).digest()).decode()] += 1
    assert Counter(tuple(r)[:3] for r in rows) == expected
    responses = Counter(r.payload_digest for r in rows if r.record_type == "response")
    assert set(responses.values()) == {1} and len(responses) == len(largest)
    by_digest = {b32encode(sha1(payload).digest()).decode(): page_id for payload, page_id in largest.items()}
    for r in rows:
        if r.record_type == "response":
            assert r.page_id == by_digest[r.payload_digest] and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.refers_to == by_digest[r.payload_digest]


def test_boilerplate_lines(spark, odd, docs):
    trimmed = lambda line: line.strip(" \t\n\x0b\f\r")
    sites, texts = defaultdict(set), defaultdict(set)
    for doc in docs:
        for line in {trimmed(line) for line in (doc["text"] or "").split("\n")} - {""}:
            texts[line].add(doc["text"])
            sites[line] |= {doc["source"]} - {None}
    common = {line for line in sites if min(len(sites[line]), len(texts[line])) >= 10}
    expected = Counter()
    for doc in docs:
        lines = doc["text"].split("\n") if doc["text"] is not None else []
        left = [line for line in lines if trimmed(line) not in common]
        clean = None if doc["text"] is None else "\n".join(left)
        expected[doc["doc_id"], len(lines), len(lines) - len(left), clean] += 1
    assert Counter(map(tuple, line_dedup.run_line_dedup(spark, odd).collect())) == expected


def test_quality_rules(spark, odd, docs):
    found = decision_list.run_quality_rules(spark, odd).collect()
    expected = Counter()
    for doc in docs:
        counts = plain.text_counts(doc["text"])
        expected[doc["doc_id"], *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]] += 1
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_scores(spark, odd, docs):
    found = additive_model.run_quality_scores(spark, odd)
    assert kinds(found) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = found.collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((d["doc_id"], crc32(b"%d" % d["doc_id"]) % 5 == 0) for d in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{odd}/labels.parquet").to_pylist() if r["quality"] is not None}
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(judged) > 50 and sum(judged) >= 0.9 * len(judged)


def test_packed_pieces(spark, odd, docs):
    encode = Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/byte_bpe_50k.json").encode
    expected = Counter()
    for doc in docs:
        ids = [*encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        starts = [0, *range(first, len(ids), 1024)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[doc["doc_id"], piece, start, end - start, crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    found = packing.run_packing(spark, odd).select(columns).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * sum(r.length for r in found) / 1024 + 1
