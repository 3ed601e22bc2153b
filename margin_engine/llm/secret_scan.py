"""Secrets in texts: known credential forms, and random-looking strings found by their entropy.

Known forms are found by patterns. Other candidates are long runs of token
characters; a window slides over each, and where the Shannon entropy of the
characters in it is as high as in random keys of that character class, the
window becomes part of a finding. Small alphabets reach no more entropy than
words do; there a finding must also change between lower case, upper case,
digits and signs as often as random keys do. Character counts are updated as the
window moves, so a string costs time in proportion to its length. Candidates on
the allow-list, such as UUIDs and placeholders, are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2
from operator import ne
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# A shorter run never matches, and a run's first character starts its match.
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS_KEY = 8, 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Characters of one kind of key, with the entropy (bits per character) that a window of it must reach.

    ``min_changes`` is how often neighbours in a finding must differ in kind, per window length.
    """

    characters: frozenset[str]
    window: int
    min_entropy: float
    min_changes: int = 0


ANY_KEY = frozenset(ascii_letters + digits + "+/_=-")
#: About 99 of 100 random windows of an alphabet reach the entropy of its class, and as many the changes.
CLASSES = (
    CharacterClass(frozenset(hexdigits), 24, 3.03),
    CharacterClass(frozenset(ascii_lowercase + digits), 20, 3.4, 2),
    CharacterClass(frozenset(ascii_uppercase + digits), 20, 3.34, 1),  # as base32 reaches them, with fewer digits
    CharacterClass(ANY_KEY, 20, 3.64, 7),
    CharacterClass(ANY_KEY, 20, 3.9),  # more than words reach, however the characters are mixed
)
KINDS = str.maketrans(ascii_lowercase + ascii_uppercase + digits + "+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 5)
#: Candidates that look random but are no secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r".*(example|sample|placeholder|x{6}|0{8}|1234567).*",
    r"[/A-Za-z_=+-]*|[/0-9_=+-]*",  # words or numbers alone, as in paths and dates
)


def random_windows(text: str, kind: CharacterClass) -> list[tuple[int, int]]:
    """Merged (start, end) of all windows inside ``kind`` whose entropy is high enough."""
    found: list[tuple[int, int]] = []
    counts: Counter[str] = Counter()
    size, weighted = 0, 0.0  # characters in the window; sum of count * log2(count)

    def change(character: str, by: int) -> float:
        old = counts[character]
        counts[character] = new = old + by
        return (new * log2(new) if new else 0.0) - (old * log2(old) if old else 0.0)

    for end, character in enumerate(text, 1):
        if character not in kind.characters:
            counts.clear()
            size, weighted = 0, 0.0
            continue
        weighted += change(character, 1)
        size += 1
        if size > kind.window:
            weighted += change(text[end - 1 - kind.window], -1)
            size -= 1
        if size == kind.window and log2(size) - weighted / size >= kind.min_entropy:
            if found and found[-1][1] >= end - size:
                found[-1] = (found[-1][0], end)
            else:
                found.append((end - size, end))
    return found


def is_mixed(text: str, kind: CharacterClass) -> bool:
    """Whether neighbours in ``text`` differ in kind as often as ``kind`` asks for."""
    kinds = text.translate(KINDS)
    return sum(map(ne, kinds, kinds[1:])) * (kind.window - 1) >= kind.min_changes * (len(text) - 1)


def find_secrets(text: str | None, allowed: re.Pattern[str]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start and then kind; offsets are code points, the end is exclusive."""
    text = text or ""
    assigned = ASSIGNED.finditer(text) if "=" in text or ":" in text else ()  # most texts need no slow search
    spans = [(m.start(), 0, "assign", m.end()) for m in assigned if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    spans += [(m.start(), 2, "hex", m.end()) for m in HEX_KEY.finditer(text)]
    known = [(start, end) for start, _, _, end in spans]
    for m in CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        found = {(a, b) for kind in CLASSES for a, b in random_windows(m[0], kind) if is_mixed(m[0][a:b], kind)}
        merged: list[tuple[int, int]] = []
        for start, end in sorted((m.start() + a, m.start() + b) for a, b in found):
            if any(s < end and start < e for s, e in known):
                continue
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        spans += [(start, 3, "entropy", end) for start, end in merged]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Findings of each text as an array of (kind, start, end); empty for NULL and empty texts.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``. Known forms may
    overlap each other; an entropy finding overlaps no other. ``allowed`` has
    patterns, in either case, that suppress whole candidates of the entropy search.
    """
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed), re.ASCII | re.IGNORECASE)

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, pattern)] for t in texts])

    return spans(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every row, repeated rows and rows without an id included."""
    return docs.select(F.col(id_col).alias("id"), secret_spans(F.col(text_col)).alias("spans"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in all documents, counted by kind, with all places and a digest of those of the known forms."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
