"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles. Two fingerprints with at most ``max_bits`` different bits link
their documents, and linked documents form groups.

To find links without comparing all pairs, the 64 bits are cut into blocks.
``max_bits`` different bits can touch only so many blocks, so any close pair
agrees in full on the others: fingerprints are joined on every choice of that
many blocks, and each candidate's distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.components import connected_components
from margin_engine.llm.texts import chosen_rows, read_table, row_key
from margin_engine.session import stored

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 when it has no words."""
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), CHUNK):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[at : at + CHUNK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def block_masks(blocks: int, agreeing: int) -> list[int]:
    """Bit masks (signed) of every choice of ``agreeing`` out of ``blocks`` blocks of 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _block_keys(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(blocks, blocks - max_bits)])
    return prints.select("fp", F.posexplode(masks).alias("choice", "mask")).select(
        "fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bits")
    )


def _close_pairs(keys: DataFrame, max_bits: int) -> DataFrame:
    distance = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    same_block = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
    return keys.alias("a").join(
        keys.alias("b"), same_block & (F.col("a.fp") < F.col("b.fp")) & (distance <= max_bits)
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def close_fingerprints(prints: DataFrame, max_bits: int, block_limit: int = 4096) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct values in ``fp`` that differ in at most ``max_bits`` bits.

    Fingerprints that share a block choice with more than ``block_limit`` others
    are compared on finer blocks instead. A close pair agrees there too, so none
    is lost.
    """
    keys = stored(_block_keys(prints, max_bits + 2, max_bits), "simhash-blocks")
    crowded = keys.groupBy("choice", "bits").count().filter(F.col("count") > block_limit).drop("count")
    crowded = stored(crowded, "simhash-crowded")
    if crowded.isEmpty():
        return _close_pairs(keys, max_bits).distinct()
    inside = keys.join(crowded, ["choice", "bits"], "left_semi").select("fp").distinct()
    finer = stored(_block_keys(inside, 2 * max_bits + 4, max_bits), "simhash-finer-blocks")
    sparse = keys.join(crowded, ["choice", "bits"], "left_anti")
    return _close_pairs(sparse, max_bits).union(_close_pairs(finer, max_bits)).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: key, id, fp, and ``component``, the smallest key of its group.

    ``key`` is (id, text hash). NULL and empty texts have fingerprint 0 and are
    near-duplicates of each other; repeated rows give repeated results; rows
    without an id come after all others in a group; other columns are ignored.
    """
    source = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    prints = stored(source.select("key", fingerprint_column(F.col("text"), shingle_words).alias("fp")), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("key").alias("first")), "simhash-distinct")
    links = close_fingerprints(distinct.select("fp"), max_bits)
    groups = distinct.join(connected_components(links), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group")
    )
    linked = groups.groupBy("group").agg(F.min("first").alias("component"))
    by_print = groups.join(linked, "group").select("fp", "component")
    return prints.join(by_print, "fp").select("key", F.col("key.id").alias("id"), "fp", "component")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """The documents with one row left of each group: that with the smallest id.

    All columns stay as they are. Of rows that repeat in id and text, one is left.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    stay = found.filter("key = component").select("key").distinct()
    return chosen_rows(docs, stay, id_col, text_col).select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 3-word shingles and at most 3 different bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component.id").alias("component_id"),
    )
