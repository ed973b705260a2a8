from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brushwork.functions import money_invalid, parse_money

CASES = [
    ("$1,234.00", Decimal("1234.00"), False),
    ("1234.00", Decimal("1234.00"), False),
    ("$1234.5", Decimal("1234.50"), False),
    ("  $24,399.00 ", Decimal("24399.00"), False),
    ("-$5.00", Decimal("-5.00"), False),
    ("($5.00)", Decimal("-5.00"), False),
    ("$0.00", Decimal("0.00"), False),
    ("TBD", None, True),
    ("$1,23.00", None, True),
    ("$1.005", None, True),
    ("$99,999,999,999,999,999.00", None, True),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
    ("(-$5.00)", None, True),
    ("$", None, True),
]


def test_money_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(parse_money(F.col("t")).alias("a"), money_invalid(F.col("t")).alias("bad")).collect()
    for (text, amount, bad), row in zip(CASES, got):
        assert row.a == amount, text
        assert row.bad == bad, text


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=-(10**15), max_value=10**15), st.booleans(), st.booleans())
def test_format_then_parse_returns_the_amount(spark, cents, grouped, parens):
    value = Decimal(cents).scaleb(-2)
    digits = f"{abs(value):,.2f}" if grouped else f"{abs(value):.2f}"
    text = f"(${digits})" if value < 0 and parens else (f"-${digits}" if value < 0 else f"${digits}")
    row = spark.createDataFrame([(text,)], "t string").select(parse_money(F.col("t")).alias("a")).first()
    assert row.a == value
