"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions.

Sequential covering finds one rule at a time. A rule grows by the threshold
that gains most information on two thirds of the labelled rows, until it covers
unwanted documents only; it is then pruned from its end while that raises its
precision on the last third. Rows that it covers are removed before the next
rule is sought. The result is a readable Spark CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.text_statistics import RATIOS, labelled_ratios, ratios, with_statistics
from margin_engine.llm.texts import labelled_sample, read_table

MAX_LABELLED_ROWS = 8000
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.95
MIN_COVERED = 5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Condition:
    """``name`` at least (``above``) or at most ``limit``."""

    name: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.name) >= self.limit if self.above else F.col(self.name) <= self.limit

    def mask(self, values: np.ndarray) -> np.ndarray:
        column = values[:, RATIOS.index(self.name)]
        return column >= self.limit if self.above else column <= self.limit


def _covered(rule: list[Condition], values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.mask(values) for c in rule]) if rule else np.ones(len(values), bool)


def _best_condition(values: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest FOIL gain: bad rows kept, times the information won on each."""
    best: tuple[float, Condition | None] = (1e-9, None)
    before = np.log2(bad.mean())
    for i, name in enumerate(RATIOS):
        for above in (True, False):
            order = np.argsort(-values[:, i] if above else values[:, i], kind="stable")
            column, hits = values[order, i], np.cumsum(bad[order])
            ends = np.flatnonzero(np.append(column[1:] != column[:-1], False))  # a limit must not split equal values
            if not len(ends):
                continue
            kept = hits[ends]
            gain = kept * (np.log2(np.maximum(kept, 1e-9) / (ends + 1)) - before)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                limit = float(column[ends[at]] + column[ends[at] + 1]) / 2
                best = (float(gain[at]), Condition(name, above, limit))
    return best


def _grow(values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and 0 < bad.sum() < len(bad):
        _, condition = _best_condition(values, bad)
        if condition is None:
            break
        rule.append(condition)
        inside = condition.mask(values)
        values, bad = values[inside], bad[inside]
    return rule


def _precision(rule: list[Condition], values: np.ndarray, bad: np.ndarray) -> float:
    inside = bad[_covered(rule, values)]
    return (inside.sum() + 1) / (len(inside) + 2)


def learn_rules(values: np.ndarray, bad: np.ndarray) -> list[list[Condition]]:
    """Rules for rows marked ``bad``, best evidence first; none when the labels do not support any.

    ``values`` has one column for each name in RATIOS. A rule is accepted when at
    least MIN_PRECISION of all rows that it covers are bad.
    """
    rules: list[list[Condition]] = []
    pruning = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and bad.sum() >= MIN_COVERED:
        rule = _grow(values[~pruning], bad[~pruning])
        while len(rule) > 1 and _precision(rule[:-1], values[pruning], bad[pruning]) >= _precision(
            rule, values[pruning], bad[pruning]
        ):
            rule = rule[:-1]
        inside = _covered(rule, values)
        if not rule or bad[inside].sum() < MIN_COVERED or bad[inside].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        values, bad, pruning = values[~inside], bad[~inside], pruning[~inside]
    return rules


def rule_expression(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a document fits, from 1; NULL when it fits none."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        fits = rule[0].column()
        for condition in rule[1:]:
            fits = fits & condition.column()
        number = F.when(fits, F.lit(i)).otherwise(number)
    return number


def learn_from(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> list[list[Condition]]:
    """Rules that find documents labelled 0, from at most ``max_rows`` labelled documents."""
    sample = labelled_sample(labels, "doc_id", "quality", max_rows)
    rows = sorted(labelled_ratios(docs, sample).collect())
    values = np.array([row[2:] for row in rows], dtype=float).reshape(-1, len(RATIOS))
    return learn_rules(values, np.array([row[1] == 0 for row in rows], dtype=bool))


def judge_documents(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``stats``, base_failed, rule and kept for every document.

    Too few words or too much repetition fail a document at once; otherwise the
    first learned rule that it fits rejects it. NULL and empty texts fail.
    """
    n_words, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    judged = with_statistics(docs, text_col).select("row", "stats", failed.alias("base_failed"), *ratios())
    judged = judged.select("row", "stats", "base_failed", rule_expression(rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules learned from ``labels``, all columns as they are."""
    return judge_documents(docs, learn_from(docs, labels), text_col).filter("kept").select("row.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and the verdict of the base limits and the learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_from(docs, read_table(spark, data_dir, "labels"))
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge_documents(docs, rules).select("row.doc_id", *counts, "base_failed", "kept", "rule")
