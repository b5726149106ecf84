"""Column expressions against plain-Python versions on generated inputs.

Each test builds one DataFrame from all generated examples, so Spark runs a
single job per test."""

from __future__ import annotations

import math
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.functions.columns import display_text, numeric_text, ratio_half_up
from kerbside.operators.clean import bbox_filter, null_sentinels
from kerbside.spec import SENTINEL_CODES

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
SETTINGS = settings(max_examples=25, deadline=None)


def py_numeric(text):
    t = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


texts = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,3})?[ \t]?\Z"),
    st.text(alphabet="0123456789.eE+-: abcNaInfty", max_size=8),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_numeric_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.x for r in df.select(numeric_text(F.col("t")).alias("x")).collect()]
    assert got == [py_numeric(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_ratio_half_up_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.x for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("x")).collect()]
    expected = [math.floor(Fraction(100 * n, d) * 100 + Fraction(1, 2)) / 100 for n, d in pairs]
    assert got == expected


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_display_text_round_trips_without_exponent(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.t for r in df.select(display_text(F.col("x"), df.schema["x"].dataType).alias("t")).collect()]
    for x, t in zip(xs, got):
        assert "E" not in t and "." in t
        assert float(t) == x + 0.0


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(SENTINEL_CODES), st.integers(-2000, 2000)),
                min_size=1, max_size=40))
def test_null_sentinels_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a bigint")
    got = [r.a for r in null_sentinels(df).collect()]
    assert got == [None if v in SENTINEL_CODES else v for v in values]


coords = st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))


@SETTINGS
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=40))
def test_bbox_filter_matches_python(spark, points):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    got = sorted(((r.latitude, r.longitude) for r in bbox_filter(df).collect()), key=repr)
    keep = [p for p in points if p[0] is None or p[1] is None
            or (49.8 <= p[0] <= 60.9 and -8.7 <= p[1] <= 1.8)]
    assert got == sorted(keep, key=repr)
