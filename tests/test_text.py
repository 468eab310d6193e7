"""Tokens, terms and line splitting."""

import pytest
from pyspark.sql import functions as F

from tomesim.functions.text import split_lines, terms_of, tokens_of, normalize_token


def _terms(spark, text, fused=True):
    df = spark.createDataFrame([(text,)], "text string")
    if fused:
        return df.select(terms_of(F.col("text")).alias("t")).first()["t"]
    tokens = df.select(F.transform(tokens_of(F.col("text")), lambda t: normalize_token(t)).alias("t")).first()["t"]
    return None if tokens is None else [t for t in tokens if t]


@pytest.mark.parametrize("fused", [True, False])
@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't STOP", ["dont", "stop"]),
        ("well-known a--b", ["wellknown", "ab"]),
        ("1905 100 0 2001", ["195", "1", "21"]),
        ("café Straße", ["caf", "strae"]),
        ("a\tb  c", ["a", "b", "c"]),
        ("a\x0bb", ["a", "b"]),
        ("a\N{NO-BREAK SPACE}b", ["ab"]),
        ("\N{KELVIN SIGN}elvin", ["elvin"]),
        ("--- ... 000", []),
        ("", []),
    ],
)
def test_terms(spark, text, expected, fused):
    assert _terms(spark, text, fused) == expected


def test_null_text_has_no_terms(spark):
    assert _terms(spark, None) in (None, [])


@pytest.mark.parametrize(
    "content, lines",
    [
        ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
        ("a\n", ["a"]),
        ("a\n\n", ["a", ""]),
        ("\n", [""]),
        ("a\r\n\r\nb\r\n", ["a", "", "b"]),
        ("", []),
        (None, []),
        ("  spaced  ", ["  spaced  "]),
    ],
)
def test_split_lines(spark, content, lines):
    df = spark.createDataFrame([(content,)], "content string")
    assert df.select(split_lines(F.col("content")).alias("l")).first()["l"] == lines
