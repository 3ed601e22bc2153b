"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: One vocabulary in two forms. The tiktoken library gives the ids of the tokenizers library several
#: times faster, but its pattern search runs out of stack in very long runs of white space.
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A marker that the vocabulary knows by an id of its own, wherever a text holds it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_ID = 2
BATCH_BYTES = 4_000_000
LONG_SPACE = re.compile(r"\s{100000}")


@lru_cache(maxsize=1)
def token_ranks(folder: str) -> dict[bytes, int]:
    """The ids of all ordinary tokens by their bytes."""
    with open(os.path.join(folder, RANKS), "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def encoder(folder: str, special_tokens: bool = True) -> Callable[[str], list[int]]:
    """Gives a text's ids; loaded once for all tasks of a Python worker.

    The strings of special tokens get their own ids, or are ordinary text without ``special_tokens``.
    """
    special = SPECIAL_TOKENS if special_tokens else {}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(folder), special_tokens=special)
    steady = Tokenizer.from_file(os.path.join(folder, TOKENIZER))
    steady.encode_special_tokens = not special_tokens

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return steady.encode(text, add_special_tokens=False).ids
        if any(marker in text for marker in special):
            return fast.encode(text, allowed_special="all")
        return fast.encode_ordinary(text)

    return encode


def document_pieces(ids: bytes, most: int) -> Iterator[tuple[int, int, bytes]]:
    """(piece, start, ids) of one document: full pieces, the remainder first."""
    n = len(ids) // 4
    bounds = [0, *range(n % most or most, n + 1, most)]
    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
        yield piece, start, ids[4 * start : 4 * end]


def tokenized_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = 1024,
    tokenizer_dir: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids (binary, little-endian unsigned 32-bit).

    ``end_id`` closes every document; NULL and empty texts consist of it alone.
    Documents of up to ``most`` ids are one piece. Repeated rows give repeated
    pieces. The tokenizer's folder must exist on every executor; it defaults to
    TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, columns = encoder(folder), ["id", "piece", "start", "length", "ids"]
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = array("I", [*encode(text or ""), end_id]).tobytes()
                rows += [(doc_id, piece, start, len(part) // 4, part) for piece, start, part in document_pieces(ids, most)]
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = source.mapInPandas(pieces, "id string, piece int, start long, length long, ids binary")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
