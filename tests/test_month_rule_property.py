"""The month-label rule against a plain-Python statement of it, on generated labels."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from margin_engine.functions.months import SPANISH_MONTHS, month_number, parse_period

PAD = st.sampled_from(["", " ", "  ", "\t", " \t ", "\n"])
MONTH2 = st.integers(0, 14).map(lambda m: f"{m:02d}")
YEAR4 = st.integers(0, 2100).map(lambda y: f"{y:04d}")
NAME = st.sampled_from(SPANISH_MONTHS + ["jan", "set", "ma", "dicc"]).flatmap(
    lambda n: st.sampled_from([n, n.upper(), n.capitalize(), n + "iembre", n + "zo"]))
CORE = st.one_of(
    st.tuples(YEAR4, MONTH2).map(lambda t: f"{t[0]}-{t[1]}"),
    st.tuples(MONTH2, YEAR4).map(lambda t: f"{t[0]}-{t[1]}"),
    st.tuples(NAME, st.sampled_from(["-", "--", " -", "-x-", ""]), st.integers(0, 99999)).map(
        lambda t: f"{t[0]}{t[1]}{t[2]:0{1 + t[2] % 5}d}"),
    st.sampled_from(["Desconocido", "", "2025-1", "2025-13", "TOTAL", "25-2025-01"]),
)
LABEL = st.tuples(PAD, CORE, PAD).map("".join)


def expected_period(label: str):
    s = label.strip().lower()
    m = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", s) or None
    if m:
        y, mo = int(m.group(1)), int(m.group(2))
    elif re.fullmatch(r"(0[1-9]|1[0-2])-([0-9]{4})", s):
        mo, y = int(s[:2]), int(s[3:])
    elif s[:3] in SPANISH_MONTHS and re.search(r"-([0-9]{2}|[0-9]{4})$", s) and (
            re.search(r"(^|[^0-9])[0-9]{2}$", s[-3:]) or re.search(r"-[0-9]{4}$", s)):
        tail = re.search(r"-([0-9]{2}|[0-9]{4})$", s).group(1)
        y = 2000 + int(tail) if len(tail) == 2 else int(tail)
        mo = SPANISH_MONTHS.index(s[:3]) + 1
    else:
        return None
    return dt.date(y, mo, 1) if y >= 1 else None


def expected_month(label: str):
    s = label.strip().lower()
    if s[:3] in SPANISH_MONTHS:
        return SPANISH_MONTHS.index(s[:3]) + 1
    if re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", s):
        return int(s[5:])
    if re.fullmatch(r"(0[1-9]|1[0-2])-[0-9]{4}", s):
        return int(s[:2])
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LABEL, min_size=200, max_size=200))
def test_month_rule_matches_plain_statement(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "mes string")
    got = df.select("mes", parse_period("mes").alias("p"), month_number("mes").alias("m")).collect()
    for r in got:
        assert r.p == expected_period(r.mes), repr(r.mes)
        assert r.m == expected_month(r.mes), repr(r.mes)
