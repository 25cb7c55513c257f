"""Lenient number parsing against a direct Python statement of the rules, on
generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.functions import parse_number

_EDGE = "".join(chr(i) for i in range(0x21))
_SPECIAL = re.compile(r"([+-]?)(nan|inf|infinity)", re.IGNORECASE)
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?")
_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?")


def expected_number(raw):
    if raw is None:
        return None
    text = raw.replace(",", ".").strip(_EDGE)
    special = _SPECIAL.fullmatch(text)
    if special:
        if special.group(2).lower() == "nan":
            return math.nan
        return -math.inf if special.group(1) == "-" else math.inf
    body = text.rstrip("fFdD") if text[-1:] in "fFdD" else text
    if _DECIMAL.fullmatch(text):
        return float(body)
    if _HEX.fullmatch(text):
        try:
            return float.fromhex(body)
        except OverflowError:
            return -math.inf if body.startswith("-") else math.inf
    return None


ALPHABET = "0123456789.,eE+-xXpPdDfFaAnNiIty _\t\x0b"
pieces = st.one_of(
    st.text(alphabet=ALPHABET, max_size=8),
    st.builds(
        lambda sign, a, b, e, pad: f"{pad}{sign}{a}{b}{e}{pad}",
        st.sampled_from(["", "+", "-"]),
        st.integers(0, 10**6).map(str),
        st.sampled_from(["", ".", ",5", ".25", ",125"]),
        st.sampled_from(["", "e3", "E-2", "e+400", "d", "f"]),
        st.sampled_from(["", " ", "\t", "\n"]),
    ),
    st.sampled_from(["0x1p3", "0X1.8P1", "-0x.8p-1", "0x1p2000", "nan", "-NaN", "+inf", "Infinity", "infinityd", "١"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), pieces), min_size=50, max_size=200))
def test_parse_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_number("s").alias("d")).collect()]
    for raw, value in zip(values, got):
        want = expected_number(raw)
        if want is None or value is None:
            assert value is None and want is None, repr(raw)
        elif math.isnan(want):
            assert math.isnan(value), repr(raw)
        else:
            assert value == want, repr(raw)
