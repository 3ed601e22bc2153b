import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from os import environ

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from margin_engine.llm.packing import best_two_fit, pack
from margin_engine.llm.tokens import encoder, tokenized_pieces


def plain_best_two_fit(lengths, capacity):
    """One sequence at a time, over the pieces themselves."""
    left, bins = sorted(lengths), []
    while left:
        chosen, room = [], capacity
        for length in sorted(left, reverse=True):
            if length <= room:
                chosen.append(length)
                room -= length
        for length in chosen:
            left.remove(length)
        if room and len(chosen) > 1:
            pairs = [(a + b, a) for i, a in enumerate(left) for b in left[:i] if chosen[-1] < a + b <= chosen[-1] + room]
            if pairs:
                best = max(total for total, _ in pairs)
                high = max(a for total, a in pairs if total == best)
                left.append(chosen.pop())
                for length in (high, best - high):
                    left.remove(length)
                    chosen.append(length)
        bins.append(sum(chosen))
    return bins


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_uses_every_piece_once_and_packs_like_the_plain_method(lengths):
    plan = best_two_fit(Counter(lengths), 20)
    packed = Counter()
    for repeats, chosen in plan:
        assert sum(chosen) <= 20
        for length in chosen:
            packed[length] += repeats
    assert packed == Counter(lengths)
    assert abs(sum(repeats for repeats, _ in plan) - len(plain_best_two_fit(lengths, 20))) <= 1


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(max_size=20) | st.sampled_from(["<|endoftext|>", " ", "<|endof", "text|>"]), max_size=6).map("".join))
def test_ids_equal_those_of_the_tokenizers_library(text):
    folder = environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert encoder(folder)(text) == plain.encode(text, add_special_tokens=False).ids
    plain.encode_special_tokens = True
    assert encoder(folder, special_tokens=False)(text) == plain.encode(text, add_special_tokens=False).ids


def test_special_tokens_keep_their_id_next_to_letters_and_repeated():
    ids = encoder(environ["TOKENIZER_DIR"])("a<|endoftext|><|endoftext|>b" + " " * 100_000)
    assert ids[:4] == [64, 50256, 50256, 65]


def check_places(placed, capacity=1024):
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= capacity
    return len(sequences)


def test_pieces_hold_the_whole_documents(documents):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["the", "cat", "Straße", "42"]) for _ in range(rng.randint(0, 3000))), "a") for i in range(60)]
    placed = pack(tokenized_pieces(documents(rows))).collect()
    check = check_places(placed)
    assert check <= -(-sum(r.length for r in placed) // 1024) + 2
    by_doc = defaultdict(list)
    for r in placed:
        by_doc[r.id].append((r.piece, r.start, r.length, bytes(r.ids)))
    encode = encoder(environ["TOKENIZER_DIR"])
    for doc_id, text, _ in rows:
        parts = sorted(by_doc[doc_id])
        ids = b"".join(p[3] for p in parts)
        assert ids == b"".join(i.to_bytes(4, "little") for i in [*encode(text), 2])
        assert [p[1] for p in parts] == [0, *accumulate(p[2] for p in parts)][:-1]
        assert len(parts) == -(-len(ids) // 4096)


def test_odd_rows(odd_documents, no_documents, documents):
    placed = pack(tokenized_pieces(odd_documents)).collect()
    check_places(placed)
    assert sum(r.id is None for r in placed) == 2
    assert [zlib.crc32(bytes(r.ids)) for r in placed if r.id == 1] == [zlib.crc32(b"\x02\0\0\0")]
    assert pack(tokenized_pieces(no_documents)).count() == 0
    assert pack(tokenized_pieces(documents([(1, " \n" * 300_000, "a")]))).count() > 1
