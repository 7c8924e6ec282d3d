"""The int and date rules against their definitions, edge by edge and by property."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.typing import date_rule_ok, lenient_int, parse_date, strict_date, unparseable_int

INT_CASES = [
    (["7", " 7 ", "+7", "007", "\t7\n", "7."], 7),
    (["1.9"], 1),
    (["-1.9"], -1),
    (["0", "0.9", ".5", "-.5", ".", "+.", "-0"], 0),
    (["2147483647", "2147483647.9"], 2147483647),
    (["-2147483648", "-2147483648.7"], -2147483648),
    (["2147483648", "-2147483649", "1e3", "0x10", "1,000", "1.2.3", "abc", "", None, "-", "+", "12-4", "#",
      "n/a", "1_000", " ", "١٢"], None),
]

DATE_CASES = [
    (["2021-06-01", "2021-6-1"], dt.date(2021, 6, 1)),
    (["2020-02-29"], dt.date(2020, 2, 29)),
    (["2021-02-30", "0000-01-01", "21-06-01", "2021", "2021/06/01", " 2021-06-01", "2021-06-01 ",
      "2021-06-01 10:00:00", "", None, "2021-13-01", "2021-06-01\n", "+2021-06-01"], None),
]


def _evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr("s")).collect()]


@pytest.mark.parametrize("values,expected", INT_CASES)
def test_int_rule_cases(spark, values, expected):
    assert _evaluate(spark, values, lenient_int) == [expected] * len(values)


@pytest.mark.parametrize("values,expected", DATE_CASES)
def test_date_rule_cases(spark, values, expected):
    assert _evaluate(spark, values, parse_date) == [expected] * len(values)
    assert _evaluate(spark, values, date_rule_ok) == [expected is not None] * len(values)


def test_strict_date_raises_naming_the_column(spark):
    df = spark.createDataFrame([("2021-06-01",), ("2021-02-30",)], "d string")
    with pytest.raises(Exception, match="order_date"):
        df.select(strict_date("d", "order_date")).collect()


def test_unparseable_excludes_null_and_empty(spark):
    values = ["abc", "", None, "7", " "]
    assert _evaluate(spark, values, unparseable_int) == [True, False, False, False, True]


def python_int_rule(text):
    """The int rule written directly in Python."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or (m.group(3) is None and not m.group(2)):
        return None
    value = int(m.group(2) or "0")
    value = -value if m.group(1) == "-" else value
    return value if -(2**31) <= value < 2**31 else None


def python_date_rule(text):
    """The date rule written directly in Python."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text) or text.startswith("0000"):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


_int_text = st.one_of(
    st.none(),
    st.text(alphabet=" \t\n+-.0123456789eax,", max_size=12),
    st.integers(-(2**33), 2**33).map(str),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(-(2**32), 2**32), st.integers(0, 999)),
)
_date_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- /:", max_size=12),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(0, 9999).map(lambda y: f"{y:04d}"),
              st.integers(0, 14), st.integers(0, 33)),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_int_text, min_size=1, max_size=40))
def test_int_rule_matches_python_definition(spark, values):
    assert _evaluate(spark, values, lenient_int) == [python_int_rule(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(_date_text, min_size=1, max_size=40))
def test_date_rule_matches_python_definition(spark, values):
    assert _evaluate(spark, values, parse_date) == [python_date_rule(v) for v in values]


def test_numbers_written_plainly_are_typed_like_others(spark):
    texts = ["7", "-7", "07", "-0", "7\x00", "\x007", "7\x1f", "2147483648", "-2147483648", " 7", "7.5", ".5", "7e0"]
    assert _evaluate(spark, texts, lenient_int) == [7, -7, 7, 0, None, None, None, None, -2147483648, 7, 7, 0, None]
