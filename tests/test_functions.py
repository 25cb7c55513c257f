"""Number parsing and tokenisation on hand-made values."""

from __future__ import annotations

import math

import pytest

from larder.functions import parse_number, parse_number_strict, tokens
from larder.functions.hashing import keyed_threshold

PARSE_CASES = [
    ("1,5", 1.5),
    ("1.5", 1.5),
    (" 1.5 ", 1.5),
    ("\t1.5\n", 1.5),
    ("0", 0.0),
    ("-0.0", -0.0),
    ("100", 100.0),
    ("1e2", 100.0),
    ("100.1", 100.1),
    ("-0,1", -0.1),
    ("1,234", 1.234),
    ("1d", 1.0),
    ("1f", 1.0),
    ("0x1p3", 8.0),
    (".5", 0.5),
    ("1.", 1.0),
    ("Infinity", math.inf),
    ("-inf", -math.inf),
    ("INF", math.inf),
    ("+Infinity", math.inf),
    ("", None),
    (" ", None),
    ("abc", None),
    ("<0.5", None),
    ("1,234.5", None),
    ("1_000", None),
    ("n/a", None),
    ("12 g", None),
    (" 1.5", None),
    ("1e", None),
    (None, None),
]
NAN_CASES = ["NaN", "nan", "-nan", "+NaN", " NAN "]


def test_parse_number(spark):
    df = spark.createDataFrame([(v,) for v, _ in PARSE_CASES], "s string")
    got = [r.d for r in df.select(parse_number("s").alias("d")).collect()]
    for (raw, want), value in zip(PARSE_CASES, got):
        if want is None:
            assert value is None, raw
        else:
            assert value == want, raw
            assert math.copysign(1, value) == math.copysign(1, want), raw


def test_parse_nan_forms(spark):
    df = spark.createDataFrame([(v,) for v in NAN_CASES], "s string")
    got = [r.d for r in df.select(parse_number("s").alias("d")).collect()]
    assert all(math.isnan(v) for v in got)


def test_strict_parse_names_column(spark):
    good = spark.createDataFrame([("1,5",), (None,), ("NaN",)], "fat_100g string")
    assert good.select(parse_number_strict("fat_100g", "fat_100g").alias("x")).count() == 3
    bad = spark.createDataFrame([("1,5",), ("n/a",)], "fat_100g string")
    with pytest.raises(Exception, match="fat_100g"):
        bad.select(parse_number_strict("fat_100g", "fat_100g").alias("x")).collect()


TOKEN_CASES = [
    (" a\t b ", ["a", "b"]),
    ("", []),
    (None, []),
    ("Spark, spark", ["spark,", "spark"]),
    ("A B", ["a b"]),
    ("a b", ["a b"]),
    ("a\x0bb\x0cc\rd\ne", ["a", "b", "c", "d", "e"]),
    ("ΟΔΟΣ İ", ["οδος".replace("σ", "ς"), "i̇"]),
    ("hello spark", ["hello", "spark"]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES], "s string")
    got = [r.t for r in df.select(tokens("s").alias("t")).collect()]
    for (raw, want), value in zip(TOKEN_CASES, got):
        assert value == want, raw


def test_keyed_threshold():
    assert keyed_threshold(0.2) == "33333333"
    assert keyed_threshold(0.0) == "00000000"
    assert keyed_threshold(1.0) is None
    with pytest.raises(ValueError):
        keyed_threshold(-0.1)
