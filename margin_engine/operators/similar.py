"""Joins of texts that differ in a few characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margin_engine.functions.text import WS


def comparable_text(name: str):
    """Upper case, without white space at the ends, each inner run as one space; NULL for blank texts."""
    one_space = F.trim(F.regexp_replace(F.upper(F.col(name)), f"{WS}+", " "))
    return F.when(one_space != "", one_space)


def close_texts(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """(l, r, distance) of the distinct texts in ``left.text`` and ``right.text`` with an edit distance up to ``most``.

    Each right text is cut into ``most`` + 1 even pieces. That many edits leave at
    least one piece whole, moved by ``most`` places at the most, so texts are
    joined on such pieces and only these pairs are compared in full.
    """
    start, end = f"(i * n) div {most + 1}", f"((i + 1) * n) div {most + 1}"
    pieces = right.select("text").distinct().selectExpr("text AS r", "length(text) AS n", f"explode(sequence(0, {most})) AS i")
    pieces = pieces.selectExpr("r", "n", "i", f"substring(r, {start} + 1, {end} - {start}) AS piece")
    places = (
        left.select("text").distinct()
        .selectExpr("text AS l", f"explode(sequence(greatest(length(text) - {most}, 1), length(text) + {most})) AS n")
        .selectExpr("l", "n", f"explode(sequence(0, {most})) AS i")
        .selectExpr("l", "n", "i", f"{end} - {start} AS size", f"explode(sequence({start} - {most}, {start} + {most})) AS at")
        .filter("at >= 0 AND at + size <= length(l)")
        .selectExpr("l", "n", "i", "substring(l, at + 1, size) AS piece")
        .distinct()
    )
    pairs = places.join(pieces, ["n", "i", "piece"]).select("l", "r").distinct()
    return pairs.withColumn("distance", F.levenshtein("l", "r", most)).filter("distance >= 0")
