from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256
from os import environ

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from margin_engine.llm import token_alignment
from margin_engine.llm.token_alignment import align_tokenizers, run_token_alignment

TEXTS = [
    None,
    "",
    " ",
    "a plain text, with a plain end",
    "a plain text, with a plain end",
    "a <|endoftext|> b</s><s> <unk> [INST]",
    "the piece ▁ is no space",
    "naïve Straße 東京 🙂🙂 ñandú\r\n\tx\x00y  z   ",
    "unbelievable internationalisation 1234567 " * 40,
    "<0x41> ﬁne",
    "=-" * 700 + " -=-=-" + "ab" * 500,
]


def byte_ends(parts):
    ends, at = [], 0
    for part in parts:
        at += len(part)
        ends.append(at)
    return ends


def plain_alignment(texts):
    """The same figures token by token, with the plain tokenizers and dictionaries."""
    folder = environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [b for b in range(33, 256) if chr(b).isprintable() and b not in (160, 173)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], []))
            continue
        a_ends, b_ends = byte_ends(a_bytes), byte_ends(b_bytes)
        shared = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared]
        for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
            for i, end in zip(ids, ends):
                groups[bisect_left(shared, end)][side].append(i)
        found.append((a, b, groups))
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for _, _, groups in found]
    count = Counter(pair for doc in links for pair in set(doc))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    rows = []
    for (a, b, groups), doc in zip(found, links):
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        digest = sha256(text.encode()).hexdigest() if text else ""
        best = sum(count[p] == most[p[0]] for p in doc)
        rows.append((len(a), len(b), len(groups), len(doc), best, sum(count[p] for p in doc), digest))
    return rows


def test_equals_the_alignment_token_by_token(documents):
    docs = documents([(i, text, "a") for i, text in enumerate(TEXTS)]).repartition(3)
    assert [tuple(r)[1:] for r in sorted(align_tokenizers(docs).collect())] == plain_alignment(TEXTS)


def test_texts_alone_give_the_same():
    vocabularies = token_alignment.vocabularies(environ["TOKENIZER_DIR"])
    together = token_alignment.align(TEXTS, *vocabularies)
    alone = [token_alignment.align([text], *vocabularies) for text in TEXTS]
    plain = lambda row: (sorted(zip(row.pop("a"), row.pop("b"), row.pop("times"))), row)
    assert [plain(r) for r in together.to_pylist()] == [plain(t.to_pylist()[0]) for t in alone]


def test_odd_rows(odd_documents, no_documents):
    rows = align_tokenizers(odd_documents).collect()
    assert len(rows) == 10 and sum(r.id is None for r in rows) == 2
    assert {tuple(r)[1:] for r in rows if r.id in (1, 2)} == {(0, 0, 0, 0, 0, 0, "")}
    assert align_tokenizers(no_documents).count() == 0


def test_the_query_equals_the_plain_version(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = run_token_alignment(spark, odd)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = [(d.doc_id, *row) for d, row in zip(docs, plain_alignment([d.text for d in docs]))]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
