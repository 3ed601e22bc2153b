"""Aligns the tokens of two tokenizers over the same text, and counts which ids go together.

A document's tokens of both kinds end at byte offsets. Offsets where both end
cut the document into groups, and all tokens of a group are linked with each
other. Such counts are what carries embeddings or teacher probabilities from one
vocabulary to another.

The work runs on Arrow tables in three steps. Chunks of documents are encoded
and aligned: lists are flattened, ends are running sums, and a hash join on
(document, end) finds the shared ones. The links of each chunk are then counted
and Spark adds these partial counts up. Last, each chunk gets the counts of its
own id pairs back, so neither the documents' links nor the whole table of counts
ever has to fit in one place.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from margin_engine.llm.texts import read_table
from margin_engine.llm.tokens import encoder, token_ranks
from margin_engine.session import stored

PIECES = "piece_bpe_32k.model"
CHUNK_CHARS = 1_000_000
CHUNK_LINKS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Turns texts into lists of ids; ``token_bytes`` holds the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> tuple[Vocabulary, Vocabulary]:
    """The byte-level vocabulary and the one of word pieces, both for texts with a space put before them.

    The second one adds that space itself. Strings of special tokens are ordinary text.
    """
    encode = encoder(folder, special_tokens=False)
    by_rank = sorted(token_ranks(folder), key=token_ranks(folder).get)
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    piece_bytes = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return (
        Vocabulary(lambda texts: [encode(" " + text) for text in texts], pa.array(by_rank, pa.binary())),
        Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), pa.array(piece_bytes, pa.binary())),
    )


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _sizes(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def _sums(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact integer sums of ``values`` by place."""
    sums = np.zeros(n, np.int64)
    np.add.at(sums, places, values.astype(np.int64))
    return sums


def _tokens(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Table:
    """One row per token: its document's place, its id, and the byte offset in the document where it ends."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    length = pc.binary_length(vocabulary.token_bytes).take(flat).cast(pa.int64())
    ends = pc.cumulative_sum(length)
    before = pa.concat_arrays([pa.array([0], pa.int64()), ends]).take(ids.offsets)
    at = pa.array(np.arange(len(flat)))
    return pa.table({"doc": doc, "id": flat, "end": pc.subtract(ends, before.take(doc)), "at": at})


def _spells(ids: pa.ListArray, vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Whether each document's tokens together have exactly the bytes of its text."""
    token_bytes = pa.ListArray.from_arrays(ids.offsets, vocabulary.token_bytes.take(ids.flatten()))
    return pc.equal(pc.binary_join(token_bytes, b""), texts).to_numpy(zero_copy_only=False)


def _grouped(ids: pa.Array, closing: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """How many tokens each group has, and the text form of its ids; ``closing`` holds the places of the last ones."""
    sizes = np.diff(np.sort(closing.to_numpy()), prepend=-1)
    return sizes, pc.binary_join(_lists(ids.cast(pa.string()), sizes), ",")


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> pa.Table:
    """The linked ids of every group with their number of links, from the groups' ids and sizes on both sides."""
    group_a, group_b = (np.repeat(np.arange(len(sizes)), sizes) for sizes in (in_a, in_b))
    # A single token goes with each one of the other side, so repeating both sides puts partners next to each other.
    single = (in_a == 1) | (in_b == 1)
    one_a, one_b = single[group_a], single[group_b]
    times_a, times_b = in_b[group_a[one_a]], in_a[group_b[one_b]]
    direct = pa.table({
        "group": np.repeat(group_a[one_a], times_a),
        "a": np.repeat(a[one_a], times_a),
        "b": np.repeat(b[one_b], times_b),
        "times": np.ones(times_a.sum(), np.int64),
    })
    # Elsewhere equal ids are counted first: texts without shared ends make groups of any size.
    counted = [
        pa.table({"group": group[~one], name: ids[~one]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
        for name, group, ids, one in (("a", group_a, a, one_a), ("b", group_b, b, one_b))
    ]
    crossed = counted[0].join(counted[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    crossed = crossed.append_column("times", pc.multiply(crossed["count_all"], crossed["count_all_b"]))
    return pa.concat_tables([direct, crossed.select(direct.column_names)])


def align(texts: list[str | None], one: Vocabulary, other: Vocabulary) -> pa.Table:
    """One row per text: n_a, n_b, n_groups, n_links, groups_sha256, and its linked id pairs as lists a, b, times."""
    filled = [text or "" for text in texts]
    spaced = pa.array([b" " + text.encode() if text else b"" for text in filled], pa.binary())
    lists = [pa.array(vocabulary.encode(filled), pa.list_(pa.int32())) for vocabulary in (one, other)]
    whole = _spells(lists[0], one, spaced) & _spells(lists[1], other, spaced) & np.array([bool(t) for t in filled], bool)
    a_ids, b_ids = (pc.if_else(pa.array(whole), ids, pa.scalar([], ids.type)) for ids in lists)
    a, b = _tokens(a_ids, one), _tokens(b_ids, other)

    shared = a.drop("id").join(b.drop("id"), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    n_groups = np.bincount(shared["doc"].to_numpy(), minlength=len(texts))
    (in_a, a_names), (in_b, b_names) = _grouped(a_ids.flatten(), shared["at"]), _grouped(b_ids.flatten(), shared["at_b"])
    by_doc = pc.binary_join(_lists(pc.binary_join_element_wise(a_names, b_names, "|"), n_groups), ";")
    digests = [sha256(groups.encode()).hexdigest() if groups else "" for groups in by_doc.to_pylist()]

    links = _links(a["id"].to_numpy(), b["id"].to_numpy(), in_a, in_b)
    doc_of_group = np.repeat(np.arange(len(texts), dtype=np.int32), n_groups)
    links = links.append_column("doc", pa.array(doc_of_group[links["group"].to_numpy()]))
    pairs = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([("times", "sum")]).sort_by("doc")
    n_pairs = np.bincount(pairs["doc"].to_numpy(), minlength=len(texts))
    n_links = _sums(links["doc"].to_numpy(), links["times"].to_numpy(), len(texts))
    return pa.table({
        "n_a": pa.array(_sizes(a_ids), pa.int64()),
        "n_b": pa.array(_sizes(b_ids), pa.int64()),
        "n_groups": pa.array(n_groups, pa.int64()),
        "n_links": pa.array(n_links),
        "groups_sha256": pa.array(digests, pa.string()),
        **{
            name: _lists(pairs[column].combine_chunks(), n_pairs)
            for name, column in (("a", "a"), ("b", "b"), ("times", "times_sum"))
        },
    })


def _slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose sizes add up to about ``most``; a larger row stands alone."""
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _exploded(table: pa.Table, *columns: str) -> pa.Table:
    """One row per id pair of each document, with the document's place in the table."""
    lists = {name: table[name].combine_chunks() for name in ("a", "b", *columns)}
    flat = {name: column.flatten() for name, column in lists.items()}
    return pa.table({"doc": pc.list_parent_indices(lists["a"]), **flat})


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: in how many documents of a chunk each id pair is linked."""
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch["a"]), 0).to_numpy(zero_copy_only=False)
        for part in _slices(batch, sizes, CHUNK_LINKS):
            pairs = _exploded(pa.Table.from_batches([part]))
            pairs = pairs.append_column("chunk", part["chunk"].take(pairs["doc"].combine_chunks()))
            counts = pairs.group_by(["chunk", "a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["chunk", "a", "b", "docs"]).combine_chunks().to_batches()


def _add_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one chunk with n_best and count_sum, from the counts of the chunk's id pairs."""
    links = _exploded(docs, "times").join(counts.drop(["chunk"]), ["a", "b"], join_type="inner", use_threads=False)
    times = links["times"].to_numpy()
    total = lambda values: pa.array(_sums(links["doc"].to_numpy(), values, docs.num_rows))
    docs = docs.append_column("n_best", total(times * links["best"].to_numpy()))
    docs = docs.append_column("count_sum", total(times * links["docs"].to_numpy()))
    return docs.select(["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per document: chunk, id, n_a, n_b, n_groups, n_links, groups_sha256, and lists a, b, times.

    The lists name each linked id pair once, with the number of linked token pairs.
    Texts that are NULL or empty, or that either vocabulary cannot spell, have no tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for part in _slices(batch, sizes, CHUNK_CHARS):
                found = align(part["text"].to_pylist(), *vocabularies(folder))
                chunks = pa.array(np.full(part.num_rows, chunk))
                found = found.add_column(0, "id", part["id"]).add_column(0, "chunk", chunks)
                yield from found.combine_chunks().to_batches()
                chunk += 1

    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = source.mapInArrow(
        aligned,
        "chunk long, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "a array<int>, b array<int>, times array<long>",
    )
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))


def pair_counts(partial: DataFrame) -> DataFrame:
    """(a, b, docs, best) of every linked id pair: its documents, and 1 if no other ``b`` has more with this ``a``."""
    counts = partial.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    # One row per id of the first vocabulary at most.
    return counts.join(F.broadcast(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def align_tokenizers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A pair's count is the number of documents with a link between its two ids;
    repeated rows count each. ``count_sum`` adds these counts over a document's
    links, ``n_best`` counts the links whose pair is the most frequent of its first id.
    """
    aligned = stored(aligned_documents(docs, id_col, text_col, tokenizer_dir), "aligned")
    partial = aligned.select("chunk", "a", "b").mapInArrow(_count_pairs, "chunk long, a int, b int, docs long")
    partial = stored(partial, "pair-counts")
    counts = stored(pair_counts(partial), "pairs")
    # A chunk that was read in two parts names its pairs twice.
    known = partial.select("chunk", "a", "b").distinct().join(counts, ["a", "b"])
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.select("id", "n_a", "n_b", "n_groups", "n_links").schema]
    schema = ", ".join([*columns, "n_best long", "count_sum long", "groups_sha256 string"])
    return aligned.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_add_counts, schema)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned between the byte-level vocabulary and the one of word pieces."""
    return align_tokenizers(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
