"""A quality classifier that stays readable: a generalised additive model with pairwise interactions.

Every feature is cut into bins. Boosting visits the features in turn and adds to
each one's lookup table a small step, fitted as a shallow tree over its bins;
then it does the same for the pairs of features that explain most of what is
left. A document's score is the sum of the table entries of its bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.text_statistics import RATIOS, labelled_ratios, ratios, with_statistics
from margin_engine.llm.texts import labelled_sample, read_table

MAX_LABELLED_ROWS = 8000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
PENALTY = 1.0


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton step for sums of gradients and weights."""
    return gradient / (weight + PENALTY)


def tree_1d(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A piecewise constant step over ordered bins: the best cut, and again inside each side."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        right_g, right_w = gradient.sum() - g, weight.sum() - w
        cut = int(np.argmax(g * _step(g, w) + right_g * _step(right_g, right_w))) + 1
        return np.concatenate([tree_1d(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), _step(gradient.sum(), weight.sum()))


def tree_2d(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, step) of the best pair of cuts, one on each axis, with a constant for each quadrant."""
    parts = []
    for table in (gradient, weight):
        low = table.cumsum(0).cumsum(1)
        top, left, both = low[:, -1:], low[-1:, :], low[-1, -1]
        parts.append([t[:-1, :-1] for t in (low, top - low, left - low, both - top - left + low)])
    steps = [_step(g, w) for g, w in zip(*parts)]
    gain = sum(g * s for g, s in zip(parts[0], steps))
    a, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    step = np.empty_like(gradient)
    step[: a + 1, : b + 1], step[: a + 1, b + 1 :], step[a + 1 :, : b + 1], step[a + 1 :, b + 1 :] = (
        s[a, b] for s in steps
    )
    return float(gain[a, b]), step


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its lookup table, and lookup tables of feature pairs."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(values), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], values[:, i], side="right")]
        coarse = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fits the model; without any labels, or with one kind only, it scores all documents alike."""
    cuts = lambda column, bins: np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.empty(0)
    model = AdditiveModel([cuts(c, BINS) for c in values.T], [cuts(c, PAIR_BINS) for c in values.T])
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model.intercept = float(np.log(rate / (1 - rate)))
    if not 0 < labels.sum() < len(labels):
        return model
    fine = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, values.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.pair_edges, values.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.intercept)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for bins, table in zip(fine, model.tables):
            g, w = (np.bincount(bins, x, len(table)) for x in left())
            step = RATE * tree_1d(g, w)
            table += step
            total += step[bins]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return tree_2d(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in left()))

    usable = [i for i, e in enumerate(model.pair_edges) if len(e)]
    ranked = sorted(combinations(usable, 2), key=lambda pair: -pair_tree(*pair)[0])[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)) for i, j in ranked}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            step = RATE * pair_tree(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = MAX_LABELLED_ROWS
) -> AdditiveModel:
    """Fits on at most ``max_rows`` labelled documents; rows with a NULL id or label are left out."""
    sample = labelled_sample(labels, id_col, label_col, max_rows)
    rows = sorted(labelled_ratios(docs, sample, id_col).collect())
    values = np.array([row[2:] for row in rows], dtype=float).reshape(-1, len(RATIOS))
    return fit(values, np.array([row[1] for row in rows], dtype=float))


def score_column(model: AdditiveModel, measures: list[Column]) -> Column:
    @F.pandas_udf("double")
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(model.score(np.column_stack(columns)))

    return scores(*measures)


def score_documents(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row) and ``score`` (0 to 1) of every document, NULL and empty texts included."""
    return with_statistics(docs, text_col).select("row", score_column(model, ratios()).alias("score"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that has not seen the held-out fifth of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = lambda id_col: F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
    model = fit_on_documents(docs, labels.filter(~held_out("doc_id")))
    scored = score_documents(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
