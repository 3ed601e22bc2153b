"""Row and column cleaning of raw exports: headers, prefixes, parties, blanks, repeats."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margin_engine.functions.sql import expr, ref, regex
from margin_engine.functions.text import WS, supplier_code

# A plain numeral equal to zero, white space around it allowed: '0', ' 0.0 ', '000000', '-0'.
_ZERO_NUMERAL = rf"^{WS}*[+-]?(0+\.?0*|\.0+){WS}*$"


def normalize_name(name: str, snake: bool = True) -> str:
    """Header normalisation: strip; in snake mode also lower-case and spaces to '_'. Dots stay."""
    name = name.strip()
    return name.lower().replace(" ", "_") if snake else name


def normalize_headers(df: DataFrame, snake: bool = True) -> DataFrame:
    """Rename every column by ``normalize_name`` (a metadata-only projection)."""
    return df.toDF(*[normalize_name(c, snake) for c in df.columns])


def header_mapping(df: DataFrame, snake: bool = True) -> list[tuple[int, str, str]]:
    """(position, raw name, normalised name) of each column of ``df``."""
    return [(i, c, normalize_name(c, snake)) for i, c in enumerate(df.columns)]


def drop_unnamed(df: DataFrame, pattern: str = r"(?i)^(unnamed|_c[0-9]+$)") -> DataFrame:
    """Drop header-less export columns by name, whatever they hold."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def select_or_default(df: DataFrame, mapping: dict[str, str], default=0) -> DataFrame:
    """Select ``source -> target`` columns; an absent source becomes the constant ``default``."""
    return df.select(*[
        (F.col(f"`{src}`") if src in df.columns else F.lit(default)).alias(dst) for src, dst in mapping.items()
    ])


def starts_with_any(c: Column, prefixes: list[str] | tuple[str, ...]) -> Column:
    """Case-sensitive, untrimmed prefix test; NULL text gives false."""
    cond = reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])
    return F.coalesce(cond, F.lit(False))


def keep_prefixes(df: DataFrame, column: str, prefixes) -> DataFrame:
    """Keep rows whose ``column`` starts with one of ``prefixes``; NULL drops."""
    return df.filter(starts_with_any(F.col(column), prefixes))


def drop_prefixes(df: DataFrame, column: str, prefixes) -> DataFrame:
    """Drop rows whose ``column`` starts with one of ``prefixes``; NULL stays."""
    return df.filter(~starts_with_any(F.col(column), prefixes))


def exclude_party(df: DataFrame, column: str, code: int | None = None, text: str | None = None) -> DataFrame:
    """Remove one supplier, by its code inside '(code) NAME' or by the whole text.

    Rows without a supplier, or whose text opens with no parenthesised code,
    always stay.
    """
    if code is not None:
        key = supplier_code(column)
        return df.filter(~F.coalesce(key == F.lit(code), F.lit(False)))
    return df.filter(~F.coalesce(F.col(column) == F.lit(text), F.lit(False)))


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.na.drop(how="all")


def is_total_row(name: str) -> Column:
    """A summary row carries item 0: the trimmed text is a number equal to 0 (one regex pass)."""
    return expr(f"coalesce({ref(name)} RLIKE {regex(_ZERO_NUMERAL)}, false)")


def drop_total_rows(df: DataFrame, column: str = "articulo") -> DataFrame:
    """Drop summary rows ('0', '0.0', '000000'); NULL items stay."""
    return df.filter(~is_total_row(column))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Append batches by column name, absent columns as NULL, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order, rename or copy columns by ``source -> target``; a missing source is an error."""
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def with_constants(df: DataFrame, values: dict) -> DataFrame:
    """Stamp constant values on every row."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_period(df: DataFrame, period: str, column: str = "period") -> DataFrame:
    """Rows of one month (first day of the month as 'YYYY-MM-01'); prunes partitions by period."""
    return df.filter(F.col(column) == F.lit(period).cast("date"))
