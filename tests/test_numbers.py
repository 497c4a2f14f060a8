"""Number text must match Python's float formatting for any value."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from verdigris.functions.numbers import plain_decimal, round2, thousands2

finite = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
cents = st.integers(min_value=-10**14, max_value=10**14).map(lambda c: c / 100)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=50, max_size=200))
def test_rounding_and_thousands_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round2(F.col("x")).alias("r"), thousands2(F.col("x")).alias("t")).collect()
    for v, row in zip(values, got):
        assert row["r"] == float(f"{v:.2f}")
        assert row["t"] == f"{v:,.2f}"


def python_text(x: float) -> str:
    text = repr(x)
    if "e" in text or "E" in text:
        text = format(x, ".17f").rstrip("0")
        text = text + "0" if text.endswith(".") else text
        if float(text) != x:
            raise AssertionError(text)
    return text


@settings(max_examples=5, deadline=None)
@given(st.lists(cents, min_size=50, max_size=200))
def test_plain_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    for v, text in zip(values, got):
        assert float(text) == v
        assert text == python_text(v)
