"""Spark SQL text of the column rules.

Each rule is written once as Spark SQL and turned into a Column with a
single ``F.expr`` call, which keeps building a plan cheap however many
sub-expressions a rule has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*$")


def ref(name: str) -> str:
    """SQL reference to a column given by name (or a dotted path to a struct field)."""
    if not isinstance(name, str):
        raise TypeError("column rules take a column name")
    if name.startswith("`") or _SIMPLE.match(name):
        return name
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex(pattern: str) -> str:
    """A raw SQL string literal holding a regular expression."""
    if "'" in pattern:
        raise ValueError("patterns must not contain a quote")
    return f"r'{pattern}'"


def expr(sql: str) -> Column:
    return F.expr(sql)
