"""Toxic spans and document scores by a linear-chain conditional random field.

Labels exist for documents, not for words. Words that stand in many more toxic
than clean labelled documents are therefore marked first; marked words of toxic
documents are the labelled tokens that the chain learns from, by spelling and by
neighbourhood. In a new text, the forward-backward marginals give each word's
probability to be toxic. Likely words form spans, and the expected number of
different toxic words, against the length of the text, gives the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import first_of_each, labelled_sample, read_table
from margin_engine.session import stored

#: Bounds of what is learned from: labelled documents, marked words, and pieces of text with and without them.
MAX_LABELLED_ROWS, MAX_MARKED_WORDS, MAX_PIECES = 8000, 5000, 2000
PIECE_WORDS = 32
CONFIDENCE = 3.0  # standard deviations by which a marked word must be more frequent in toxic documents
STEPS, RATE, PENALTY = 60, 0.5, 0.02
SLIGHT = 0.01  # words that are less likely toxic do not add to a document's score
BATCH_WORDS = 400_000
REMEMBERED_WORDS = 200_000
NOT_IN_WORDS = re.compile(r"\W+")


def plain_word(word: str) -> str:
    return NOT_IN_WORDS.sub("", word).lower()


def spellings(word: str) -> list[str]:
    """What the chain knows of a word: itself, its first and its last letters; the empty one stands for any word."""
    return ["", word, *(f"{word[:n]}-" for n in (3, 4, 5)), *(f"-{word[-n:]}" for n in (3, 4))]


@dataclass
class Chain:
    """Two tags, 0 and 1. ``weights`` are a spelling's log-odds of tag 1, ``steps`` the log-weights of moving from tag to tag."""

    weights: dict[str, float]
    first: np.ndarray
    steps: np.ndarray

    def odds(self, word: str) -> float:
        return sum(self.weights.get(part, 0.0) for part in spellings(plain_word(word)))


def _scaled(values: np.ndarray) -> np.ndarray:
    """Each last-axis vector or matrix with a largest entry of 1; only ratios matter."""
    axes = (-2, -1) if values.ndim == 3 else (-1,)
    return values / values.max(axis=axes, keepdims=True)


def forward_backward(odds: np.ndarray, starts: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of tag 1, and the expected number of moves between tags.

    All texts of a batch are one chain that forgets its past where a text starts.
    The chain is cut into about as many rows as a row has words; the rows move on
    side by side, after the products of their steps have told how each begins and ends.
    """
    n = len(odds)
    if not n:
        return np.empty(0), np.zeros((2, 2))
    width = int(np.ceil(np.sqrt(n)))
    height = -(-n // width)
    moves = np.where(starts[:, None, None], np.exp(first)[None, None, :], np.exp(steps)[None])
    tag_1 = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    moves = moves * np.stack([1 - tag_1, tag_1], axis=1)[:, None, :]
    padded = np.broadcast_to(np.eye(2), (height * width, 2, 2)).copy()
    padded[:n] = moves
    padded = padded.reshape(height, width, 2, 2).transpose(1, 0, 2, 3).copy()

    whole = padded[0]
    for move in padded[1:]:
        whole = _scaled(whole @ move)
    before, after = np.ones((height, 2)), np.ones((height, 2))
    for row in range(1, height):
        before[row] = _scaled(before[row - 1] @ whole[row - 1])
    for row in range(height - 1, 0, -1):
        after[row - 1] = _scaled(whole[row] @ after[row])

    forward, backward = np.empty((2, width, height, 2))
    past = before
    for at in range(width):
        past = forward[at] = _scaled((past[:, None, :] @ padded[at])[:, 0])
    future = after
    for at in range(width - 1, -1, -1):
        backward[at] = future
        future = _scaled((padded[at] @ future[:, :, None])[:, :, 0])
    in_order = lambda values: values.transpose(1, 0, 2).reshape(-1, 2)[:n]
    forward, backward = in_order(forward), in_order(backward)
    both = forward * backward
    inner = np.flatnonzero(~starts)
    pairs = forward[inner - 1][:, :, None] * moves[inner] * backward[inner][:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def train(texts: list[list[str]], tags: list[list[int]]) -> Chain:
    """Fits the chain to tagged word lists by gradient steps on their likelihood."""
    words = [word for text in texts for word in text]
    tag = np.array([t for text in tags for t in text], dtype=float)
    starts = np.zeros(len(words), bool)
    starts[np.cumsum([0, *map(len, texts)])[:-1][[bool(text) for text in texts]]] = True
    number: dict[str, int] = {}
    known = {word: [number.setdefault(part, len(number)) for part in spellings(word)] for word in dict.fromkeys(words)}
    features = np.array([known[word] for word in words])
    inner = np.flatnonzero(~starts)
    moved = np.zeros((2, 2))
    np.add.at(moved, (tag[inner - 1].astype(int), tag[inner].astype(int)), 1)
    begun = np.bincount(tag[starts].astype(int), minlength=2)

    sizes = [len(number), 2, 4]
    values, squares = np.zeros(sum(sizes)), np.full(sum(sizes), 1e-8)
    # Starting at the base rate leaves it to unknown words; spellings learn what differs from it.
    values[number.get("", 0)] = np.log((tag.sum() + 0.5) / (len(tag) - tag.sum() + 0.5))
    for _ in range(STEPS):
        weights, first, steps = np.split(values, np.cumsum(sizes)[:-1])
        likely, moves = forward_backward(weights[features].sum(1), starts, first, steps.reshape(2, 2))
        left = np.repeat(tag - likely, features.shape[1])
        p = likely[starts].sum()
        gradient = np.concatenate([
            np.bincount(features.ravel(), left, len(number)), begun - [starts.sum() - p, p], (moved - moves).ravel()
        ])
        gradient -= PENALTY * values
        squares += gradient**2
        values = values + RATE * gradient / np.sqrt(squares)
    weights, first, steps = np.split(values, np.cumsum(sizes)[:-1])
    return Chain(dict(zip(number, weights.tolist())), first, steps.reshape(2, 2))


class Tagger:
    """Finds the toxic words of texts with a chain, and remembers the words it has seen lately."""

    def __init__(self, chain: Chain):
        self.chain, self.seen = chain, {}

    def odds(self, words: list[str]) -> np.ndarray:
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in set(words).difference(self.seen):
            self.seen[word] = self.chain.odds(word)
        return np.fromiter(map(self.seen.__getitem__, words), float, len(words))

    def tag(self, texts: list[str | None]) -> Iterator[tuple[int, float, list[dict]]]:
        """(words, expected different toxic words, spans) of every text; a span is a run of words more likely toxic than not."""
        group, held = [], 0
        for text in texts:
            words = (text or "").split()
            group.append((text, words, self.odds(words)))
            held += len(words)
            if held > BATCH_WORDS:
                yield from self._tagged(group)
                group, held = [], 0
        yield from self._tagged(group)

    def _tagged(self, group: list[tuple[str | None, list[str], np.ndarray]]) -> Iterator[tuple[int, float, list[dict]]]:
        bounds = np.cumsum([0, *(len(words) for _, words, _ in group)])
        starts = np.zeros(bounds[-1], bool)
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        odds = np.concatenate([odds for _, _, odds in group]) if group else np.empty(0)
        likely, _ = forward_backward(odds, starts, self.chain.first, self.chain.steps)
        for (text, words, _), start, end in zip(group, bounds, bounds[1:]):
            inside, highest = likely[start:end], {}
            for at in np.flatnonzero(inside >= SLIGHT):
                word = plain_word(words[at])
                highest[word] = max(highest.get(word, 0.0), float(inside[at]))
            yield len(words), sum(highest.values()), spans(text, inside) if max(highest.values(), default=0) >= 0.5 else []


def spans(text: str, likely: np.ndarray) -> list[dict]:
    """Runs of words with a probability of one half or more, as code point offsets with their highest probability."""
    found, last = [], -2
    for at, word in enumerate(re.finditer(r"\S+", text)):
        if likely[at] >= 0.5:
            if at == last + 1:
                found[-1] |= {"end": word.end(), "probability": max(found[-1]["probability"], float(likely[at]))}
            else:
                found.append({"start": word.start(), "end": word.end(), "probability": float(likely[at])})
            last = at
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """A chain, and the logistic weights of (1, log expected toxic words, log words) for the document's score."""

    chain: Chain
    weights: np.ndarray

    def score(self, words: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_measures(words, expected) @ self.weights))


def _measures(words: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(words)), np.log(expected + 0.01), np.log1p(words)])


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights by Newton steps, held near 0 where the labels leave them free."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, inputs.T @ (labels - p) - 0.1 * weights)
    return weights


def marked_words(labelled: DataFrame) -> list[str]:
    """Words clearly more frequent in toxic documents, from (id, label, words).

    A word counts once per document, and in toxic ones once per pair of
    neighbours at most, so that copies of one document do not mark all its words.
    """
    places = labelled.selectExpr(
        "id", "label", "inline(transform(words, (w, i) -> struct(w AS word, xxhash64(get(words, i - 1), get(words, i + 1)) AS around)))"
    ).filter("word != ''")
    counts = places.groupBy("word", "label").agg(
        F.count_distinct("id").alias("docs"), F.count_distinct("around").alias("places")
    )
    total = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    by_word = counts.groupBy("word").agg(
        F.sum(F.expr("if(label = 1, least(docs, places), 0)")).alias("toxic"), F.sum(F.expr("if(label = 1, 0, docs)")).alias("clean")
    )
    more = F.log((F.col("toxic") + 0.5) / (total.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    noise = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    ranked = by_word.select("word", (more - CONFIDENCE * noise).alias("surplus")).filter("surplus > 0")
    return [row["word"] for row in ranked.orderBy(F.desc("surplus"), "word").limit(MAX_MARKED_WORDS).collect()]


def tagged_pieces(labelled: DataFrame, marked: list[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Pieces of the labelled texts with a tag for each word, half of them with marked words as far as they last."""
    pieces = labelled.filter("size(words) > 0").selectExpr(
        "label", f"explode(transform(sequence(0, size(words) - 1, {PIECE_WORDS}), i -> slice(words, i + 1, {PIECE_WORDS}))) AS piece"
    )
    marks = labelled.sparkSession.createDataFrame([(marked,)], "marked array<string>")
    pieces = pieces.distinct().join(F.broadcast(marks)).withColumn("has_marks", F.arrays_overlap("piece", "marked"))
    rows = []
    for has_marks in (True, False):
        some = pieces.filter(F.col("has_marks") == has_marks).select("label", "piece")
        rows += some.orderBy(F.xxhash64("piece"), "piece", "label").limit(MAX_PIECES).collect()
    known = set(marked)
    return [row["piece"] for row in rows], [[int(row["label"] == 1 and w in known) for w in row["piece"]] for row in rows]


def _tag_rows(texts: DataFrame, chain: Chain) -> DataFrame:
    """``row`` with the number of words, the expected toxic ones and the spans of its ``text``."""

    @F.pandas_udf("n long, expected double, spans array<struct<start: int, end: int, probability: double>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(chain)
        for batch in batches:
            yield pd.DataFrame(list(tagger.tag(batch)), columns=["n", "expected", "spans"])

    return texts.select("row", tagged("text").alias("found")).select("row", "found.*")


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Learns from at most ``max_rows`` labelled documents; without toxic or without clean ones, all texts score alike."""

    @F.pandas_udf("array<string>")
    def plain_words(texts: pd.Series) -> pd.Series:
        return pd.Series([[plain_word(word) for word in (text or "").split()] for text in texts], dtype=object)

    sample = labelled_sample(labels, id_col, label_col, max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    texts = first_of_each(texts, "id", F.xxhash64("text"), F.col("label"))
    labelled = stored(texts.select("id", "label", "text", plain_words("text").alias("words")), "labelled-words")
    marked = marked_words(labelled)
    chain = train(*tagged_pieces(labelled, marked)) if marked else Chain({}, np.zeros(2), np.zeros((2, 2)))
    found = _tag_rows(labelled.select(F.struct("id", "label").alias("row"), "text"), chain)
    rows = np.array(sorted(found.select("row.id", "row.label", "n", "expected").collect()), dtype=float).reshape(-1, 4)
    measures = _measures(rows[:, 2], rows[:, 3])
    weights = _logistic(measures, rows[:, 1])
    if weights[2] > 0:  # length may speak against toxicity, never for it
        weights = np.append(_logistic(measures[:, :2], rows[:, 1]), 0.0)
    return ToxicityModel(chain, weights)


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``score`` (0 to 1) and ``spans`` of every document.

    NULL and empty texts have no spans and a score like that of any text without toxic words.
    """

    @F.pandas_udf("double")
    def scores(words: pd.Series, expected: pd.Series) -> pd.Series:
        return pd.Series(model.score(words.to_numpy(), expected.to_numpy()))

    found = _tag_rows(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model.chain)
    return found.select("row", scores("n", "expected").alias("score"), "spans")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that has not seen the held-out third of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = lambda id_col: F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.filter(~held_out("doc_id")))
    scored = score_documents(docs.select("doc_id", "text"), model).select("row.doc_id", "score", "spans")
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted, "spans")
