"""Surface statistics of whole texts as Spark expressions: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margin_engine.llm.texts import first_of_each, words

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"

#: Statistics by name, as computed by :func:`with_statistics`.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals")
#: Size-free measures derived from them, the inputs of learned rules and models.
RATIOS = (
    "n_words", "mean_word", "symbols_per_word", "dup_lines_per_word", "repeated_share", "distinct_share",
    "capital_share",
)


def _matching(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows of WINDOW_WORDS that begin at the ascending positions ``starts``."""
    zero = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
    add = lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW_WORDS), at - s["last"])).alias("n"))
    return F.aggregate(starts, zero, add, lambda s: s["n"])


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row) and ``stats`` (a struct of COUNTS, all long) of every document.

    NULL and empty texts have 0 everywhere. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside 8-word
    windows that occur twice or more in the text, the first occurrence included.

    Each step is a column of its own, since a column that is used several times
    is computed once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    steps = docs.select(F.struct("*").alias("row"), text.alias("text"), words(F.col(text_col)).alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = steps.select("row", "text", "words", hashes.alias("hashes"), lines.alias("lines"))
    # Hashes of 2, 4 and then 8 words in a row, each from two neighbours of the step before.
    for span, (hashed, longer) in zip((1, 2, 4), (("hashes", "two"), ("two", "four"), ("four", "eight"))):
        shifted = F.slice(hashed, span + 1, F.size(hashed))
        steps = steps.select("*", F.zip_with(hashed, shifted, lambda one, next_one: F.xxhash64(one, next_one)).alias(longer))
    windows = F.slice("eight", 1, F.greatest(F.size("eight") - (WINDOW_WORDS - 1), F.lit(0)))
    steps = steps.select("row", "text", "words", "hashes", "lines", windows.alias("windows"))
    # Positions are sorted by window hash only where some window occurs twice.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at")))))
    steps = steps.select("*", placed.alias("placed"))
    same_as = lambda pair, at: F.coalesce(F.get("placed", at)["h"] == pair["h"], F.lit(False))
    again = F.filter("placed", lambda pair, i: same_as(pair, i - 1) | same_as(pair, i + 1))
    starts = F.sort_array(F.transform(again, lambda pair: pair["at"]))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _matching(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(_covered_words(starts), F.lit(0)),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_capitals": _matching(F.col("text"), "[A-Z]"),
    }
    stats = F.struct(*[counts[name].cast("long").alias(name) for name in COUNTS])
    # Through explode, a later filter on the statistics is not pushed below them, where it would compute them again.
    return steps.select("row", F.explode(F.array(stats)).alias("stats"))


def ratios(stats: str = "stats") -> list[Column]:
    """The measures named in RATIOS, from a column made by :func:`with_statistics`; 0 for texts without words."""
    count = {name: F.col(f"{stats}.{name}") for name in COUNTS}
    per = lambda top, below: F.coalesce(F.try_divide(count[top], count[below]), F.lit(0.0))
    values = (
        count["n_words"].cast("double"),
        per("word_chars", "n_words"),
        per("n_symbols", "n_words"),
        per("n_dup_lines", "n_words"),
        per("n_repeat_words", "n_words"),
        per("n_distinct_words", "n_words"),
        per("n_capitals", "word_chars"),
    )
    return [value.alias(name) for name, value in zip(RATIOS, values)]


def labelled_ratios(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """RATIOS and ``label`` of the documents in ``sample`` (id, label), which is small enough to broadcast.

    An id that repeats in either table gives one row.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    labelled = first_of_each(labelled, "id", F.xxhash64("text"), F.col("label"))
    return with_statistics(labelled).select("row.id", "row.label", *ratios())
