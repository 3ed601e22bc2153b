"""Month labels.

Each team wrote months differently: 'ene-25', ' DIC-25 ', 'Ene-2025',
'2025-01', '01-2025'. ``parse_period`` maps all of them to the first day of
the month and rejects anything else ('2025-13', '2025-1', 'Desconocido').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from margin_engine.functions.sql import expr, ref, regex
from margin_engine.functions.text import WS

# Spanish month abbreviations, in calendar order (ene = January ... dic = December).
SPANISH_MONTHS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]

_NAMES = "|".join(SPANISH_MONTHS)
# One pass over the label, white space at both ends allowed: YYYY-MM, MM-YYYY,
# or a Spanish month name ending in -YY / -YYYY. The last alternative matches
# anything else, so the replacement always yields "<year>|<month>" with
# empty parts when the label is not a valid month.
_LABEL = (
    rf"^{WS}*(?:((?!0000)[0-9]{{4}})-(0[1-9]|1[0-2])|(0[1-9]|1[0-2])-((?!0000)[0-9]{{4}})"
    rf"|({_NAMES})(?s:.*)-(?:([0-9]{{2}})|((?!0000)[0-9]{{4}}))){WS}*$|^(?s:.*)$"
)
# "<four-digit year>|<two-digit year>|<month number or name>"
_LABEL_PARTS = "$1$4$7|$6|$2$3$5"
_MONTH_FIRST_ONLY = rf"^{WS}*(?:[0-9]{{4}}-(0[1-9]|1[0-2])|(0[1-9]|1[0-2])-[0-9]{{4}}){WS}*$|^(?s:.*)$"


def _month_map_sql() -> str:
    return "map(" + ", ".join(f"'{m}', {i}" for i, m in enumerate(SPANISH_MONTHS, 1)) + ")"


def period_sql(x: str) -> str:
    """SQL of ``parse_period`` over the column ``x`` (a name or SQL reference)."""
    x = ref(x)
    parts = f"split(regexp_replace(lower({x}), {regex(_LABEL)}, '{_LABEL_PARTS}'), {regex(chr(92) + '|')}, 3)"
    y4, y2, m = (f"try_element_at({parts}, {i})" for i in (1, 2, 3))
    year = f"(CASE WHEN {y4} != '' THEN CAST({y4} AS INT) WHEN {y2} != '' THEN CAST({y2} AS INT) + 2000 END)"
    month = f"coalesce(try_element_at({_month_map_sql()}, {m}), CASE WHEN {m} != '' THEN CAST({m} AS INT) END)"
    return f"make_date({year}, {month}, 1)"


def parse_period(name: str) -> Column:
    """First day of the labelled month, or NULL when the label has no valid month and year.

    The label is trimmed and lower-cased; 'YYYY-MM' and 'MM-YYYY' need a
    month 01-12; a name needs its first three letters to be a Spanish month
    and an ending '-YY' (year 2000 + YY) or '-YYYY'.
    """
    return expr(period_sql(ref(name)))


_VALID_LABEL = _LABEL.rsplit("|^(?s:.*)$", 1)[0]


def is_period_label(name: str) -> Column:
    """True when ``parse_period`` gives a period: one regex match, cheap enough for a filter."""
    return expr(f"coalesce(lower({ref(name)}) RLIKE {regex(_VALID_LABEL)}, false)")


def month_number(name: str) -> Column:
    """Month 1-12 of a label; a Spanish month name needs no year ('marzo' -> 3)."""
    s = f"lower({ref(name)})"
    numeric = f"regexp_replace({s}, {regex(_MONTH_FIRST_ONLY)}, '$1$2')"
    named = f"try_element_at({_month_map_sql()}, substring(regexp_replace({s}, {regex('^' + WS + '+')}, ''), 1, 3))"
    return expr(f"coalesce({named}, CASE WHEN {numeric} != '' THEN CAST({numeric} AS INT) END)")


def period_label(c: Column | str) -> Column:
    """'YYYY-MM' text of a date; NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def month_from_filename(name: Column | str, fallback: str = "Desconocido") -> Column:
    """Leftmost 'NN-NNNN' in a file name, as text, else ``fallback``."""
    name = F.col(name) if isinstance(name, str) else name
    found = F.regexp_extract(name, r"([0-9]{2}-[0-9]{4})", 1)
    return F.when(found != "", found).otherwise(F.lit(fallback))
