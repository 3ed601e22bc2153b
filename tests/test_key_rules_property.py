"""Item keys and lenient numbers against plain-Python statements of the rules, on generated text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from margin_engine.functions.text import item_key, lenient_number

PAD = st.sampled_from(["", " ", "  ", "\t", " \t"])
BODY = st.one_of(
    st.integers(-99999, 9999999).map(str),
    st.integers(0, 99999).map(lambda n: f"{n}.0"),
    st.integers(0, 99999).map(lambda n: f"{n:06d}"),
    st.sampled_from(["A-371", "", "0", "0.0", "-0", "371.00", "x", "s/d", "1.234,56", "2,5", "1e3", ".5", "5.", "+7",
                     "nan", "inf", "-", "1.2.3"]),
    st.tuples(st.integers(0, 999), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.tuples(st.integers(0, 999), st.integers(0, 99)).map(lambda t: f"{t[0]},{t[1]}"),
)
TEXT = st.tuples(PAD, BODY, PAD).map("".join)


def expected_key(text: str, width: int = 6):
    s = text.strip()
    if s.endswith(".0"):
        s = s[:-2]
    if len(s) >= width:
        return s
    if s[:1] in "+-" and s:
        return s[0] + s[1:].rjust(width - 1, "0")
    return s.rjust(width, "0")


def expected_number(text: str, comma: bool):
    s = text.replace(",", ".") if comma else text
    s = s.strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return Decimal(s).quantize(Decimal("0.000001"))
    return Decimal(0)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_key_and_number_rules(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    rows = df.select("t", item_key("t").alias("k"), lenient_number("t", True).alias("n"),
                     lenient_number("t", False).alias("p")).collect()
    for r in rows:
        assert r.k == expected_key(r.t), repr(r.t)
        assert r.n == expected_number(r.t, True), repr(r.t)
        assert r.p == expected_number(r.t, False), repr(r.t)
