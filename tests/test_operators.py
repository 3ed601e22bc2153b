"""Small generic operators on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from margin_engine.operators.cleaning import (
    drop_blank_rows,
    drop_prefixes,
    drop_unnamed,
    filter_period,
    keep_prefixes,
    normalize_headers,
    select_or_default,
    select_rename,
    union_batches,
    with_constants,
)
from margin_engine.operators.joins import lookup_with_default


def test_select_rename_and_defaults(spark):
    df = spark.createDataFrame([(1, "a")], "x int, `y.z` string")
    assert select_rename(df, {"y.z": "b", "x": "a"}).collect()[0].asDict() == {"b": "a", "a": 1}
    with pytest.raises(ValueError):
        select_rename(df, {"missing": "m"})
    assert select_or_default(df, {"x": "x", "w": "w"}).collect()[0].asDict() == {"x": 1, "w": 0}
    assert with_constants(df, {"k": "v"}).collect()[0].k == "v"


def test_headers_prefixes_blanks_and_unions(spark):
    raw = spark.createDataFrame([(" FC-1", None, None), ("FC-2", 1, None), (None, None, None), ("PA-1", 2, "x")],
                                "cpte string, u int, _c9 string")
    named = raw.toDF(" Cpte. Nro ", "Unnamed: 5", "_c9")
    assert normalize_headers(named).columns == ["cpte._nro", "unnamed:_5", "_c9"]
    assert drop_unnamed(named).columns == [" Cpte. Nro "]
    assert [r.cpte for r in keep_prefixes(raw, "cpte", ("FC-",)).collect()] == ["FC-2"]
    assert drop_prefixes(raw, "cpte", ("PA",)).count() == 3
    assert drop_blank_rows(raw).count() == 3
    df = raw.withColumnRenamed("u", "Unnamed: 5")
    u = union_batches(df.select("_c9"), df.select("`Unnamed: 5`"))
    assert u.count() == 8 and set(u.columns) == {"_c9", "Unnamed: 5"}


def test_filter_period_and_lookup(spark):
    d = dt.date
    rows = spark.createDataFrame([(d(2025, 1, 1), "a"), (d(2025, 2, 1), "b"), (None, "c")], "period date, k string")
    assert [r.k for r in filter_period(rows, "2025-01-01").collect()] == ["a"]
    lookup = spark.createDataFrame([("a", 5)], "k string, v int")
    got = {r.k: r.v for r in lookup_with_default(rows, lookup, ["k"], "v").collect()}
    assert got == {"a": 5, "b": 0, "c": 0}
