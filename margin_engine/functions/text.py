"""Text cleaning, lenient numbers and key normalisation.

Spreadsheet exports carry numbers as typed text ('12', '12,5', '1.234,56',
's/d'), item codes with float residue ('371.0') or padding ('000371'), and
customer codes written by float formatting ('10.0'). These rules turn them
into comparable values as native Spark expressions. Each function takes a
column name and returns a Column; the ``*_sql`` forms return the SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from margin_engine.functions.sql import expr, ref, regex, text

# White space as Python's str.strip() removes it: ASCII spaces, tabs and line
# breaks, the information separators and the Unicode space characters.
WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The same characters listed for trimming without a regex.
WS_CHARS = "".join(
    chr(c) for c in [*range(0x09, 0x0E), 0x20, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680,
                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# A plain decimal numeral: optional sign, digits, at most one point, at least one digit.
PLAIN_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# \z is the very end; $ would also match before a closing line break.
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"

NUMBER_TYPE = "decimal(38,6)"
# Workbooks hold amounts as floating point numbers; what is added up and then rounded keeps their digits.
EXACT_TYPE = "decimal(38,18)"


def strip_sql(x: str) -> str:
    return f"btrim({x}, {text(WS_CHARS)})"


def plain_number_sql(x: str, dtype: str = NUMBER_TYPE) -> str:
    s = strip_sql(x)
    return f"(CASE WHEN {s} RLIKE {regex(PLAIN_NUMERAL)} THEN try_cast({s} AS {dtype}) END)"


def lenient_number_sql(x: str, decimal_comma: bool = True, dtype: str = NUMBER_TYPE) -> str:
    src = f"replace({x}, ',', '.')" if decimal_comma else x
    return f"coalesce({plain_number_sql(src, dtype)}, CAST(0 AS {dtype}))"


def item_key_sql(x: str, width: int = 6) -> str:
    t = strip_sql(ref(x))
    s = f"(CASE WHEN endswith({t}, '.0') THEN substring({t}, 1, length({t}) - 2) ELSE {t} END)"
    return (
        f"(CASE WHEN length({s}) >= {width} THEN {s} "
        f"WHEN startswith({s}, '-') OR startswith({s}, '+') "
        f"THEN concat(substring({s}, 1, 1), lpad(substring({s}, 2), {width - 1}, '0')) "
        f"ELSE lpad({s}, {width}, '0') END)"
    )


def code_text_sql(x: str) -> str:
    return f"regexp_replace({x}, {regex(r'\.0\z')}, '')"


def code_to_long_sql(x: str) -> str:
    return f"(CASE WHEN {x} RLIKE {regex(INTEGER_NUMERAL)} THEN try_cast({x} AS BIGINT) END)"


def strip_ws(name: str) -> Column:
    """Remove white space (spaces, tabs, newlines, Unicode spaces) at both ends."""
    return expr(strip_sql(ref(name)))


def blank_to_null(name: str) -> Column:
    """The text unchanged, or NULL when it is empty or only white space."""
    x = ref(name)
    return expr(f"(CASE WHEN {strip_sql(x)} != '' THEN {x} END)")


def plain_number(name: str, dtype: str = NUMBER_TYPE) -> Column:
    """Value of a plain decimal numeral after trimming, else NULL.

    Exponents, 'nan', 'inf', thousands separators and decimal commas are not
    numerals, unlike a cast to double.
    """
    return expr(plain_number_sql(ref(name), dtype))


def lenient_number(name: str, decimal_comma: bool = True, dtype: str = NUMBER_TYPE) -> Column:
    """Parse typed quantity or amount text, 0 when unreadable.

    With ``decimal_comma`` every comma first becomes a point, so '2,5' is 2.5
    while '1.234,56' turns into '1.234.56' and counts 0.
    """
    return expr(lenient_number_sql(ref(name), decimal_comma, dtype))


def integer_text(name: str) -> Column:
    """Number truncated toward zero and written without decimals; '0' when not numeric."""
    return expr(f"coalesce(CAST(try_cast({plain_number_sql(ref(name))} AS BIGINT) AS STRING), '0')")


def item_key(name: str, width: int = 6) -> Column:
    """Comparable item code: trimmed, one trailing '.0' removed, zero-filled.

    Keys shorter than ``width`` are zero-filled after any leading sign
    ('371' -> '000371', '-12' -> '-00012'); longer keys stay as they are and
    NULL stays NULL.
    """
    return expr(item_key_sql(ref(name), width))


def code_text(name: str) -> Column:
    """Customer code text with one '.0' removed at its end only ('10.0' -> '10', '10.05' kept)."""
    return expr(code_text_sql(ref(name)))


def code_to_long(name: str) -> Column:
    """A code text as a long when it is an integer numeral, else NULL."""
    return expr(code_to_long_sql(ref(name)))


def customer_code(name: str) -> Column:
    """The customer code of a float-formatted code cell: '.0' removed at the end, then as a long."""
    return expr(code_to_long_sql(code_text_sql(ref(name))))


def supplier_code(name: str) -> Column:
    """Digits of the parenthesised code that opens a '(code) NAME' supplier text, as a long."""
    d = f"regexp_extract({ref(name)}, {regex(r'^\(([0-9]+)\)')}, 1)"
    return expr(f"(CASE WHEN {d} != '' THEN try_cast({d} AS BIGINT) END)")


def sum_columns(*cols: Column | str) -> Column:
    """Row-wise sum with missing values counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def parse_date(name: str) -> Column:
    """``DD/MM/YYYY`` or ``YYYY-MM-DD`` text to a date, white space around it ignored; NULL for anything else."""
    iso = F.regexp_replace(strip_ws(name), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    real = iso.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(real, iso).try_cast("date")
