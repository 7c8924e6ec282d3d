"""The shop's text-to-value rules as native Spark column expressions.

Raw snapshots hold every column as text. Two rules turn that text into
values, and both are written here with built-in expressions only (regular
expressions, ``try_cast``, ``raise_error``) so they stay inside whole-stage
code generation and never leave the JVM.

Int rule (lenient, never raises)
    Strip surrounding white space; accept an optional sign followed by
    digits, or by digits, a point and digits where missing digits count as
    zero; cut the fraction toward zero. Anything else, and any value outside
    the 32-bit range after cutting, is NULL. ``' 007 '`` gives 7, ``'1.9'``
    gives 1, ``'-.5'`` gives 0, ``'1e3'`` and ``'2147483648'`` give NULL.

Date rule
    A four-digit year other than 0000, ``-``, a one- or two-digit month,
    ``-``, a one- or two-digit day and nothing else, naming a real calendar
    date. ``'2021-6-1'`` is 2021-06-01; ``'2021-02-30'``, ``' 2021-06-01'``
    and ``'2021-06-01 10:00:00'`` fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around int text: space, tab, line feed, carriage
# return, form feed and vertical tab.
_EDGE_SPACE = " \t\n\r\f\x0b"
# Whole text of a number the int rule accepts, after stripping.
_INT_TEXT = r"^[+-]?([0-9]+|[0-9]*\.[0-9]*)\z"
# Whole text the date rule accepts before the calendar check.
_DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Type text as a 32-bit int by the int rule; never raises.

    Most text is a number as Spark itself writes it, which a cast there and
    back shows. For the rest, one regular expression validates the stripped
    text; the whole part is the text before the point, and an empty whole part
    (``'.5'``, ``'-.'``) is zero. The cast rejects values outside the 32-bit range.
    """
    plain = _col(c).try_cast("int")
    text = F.btrim(_col(c), F.lit(_EDGE_SPACE))
    whole = F.substring_index(text, ".", 1)
    value = F.coalesce(whole.try_cast("int"), F.when(whole.isin("", "+", "-"), F.lit(0)))
    return F.when(plain.cast("string") == _col(c), plain).when(text.rlike(_INT_TEXT), value)


def is_null_text(c: str | Column) -> Column:
    """True for NULL or empty text: what a header CSV gives back as NULL."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def unparseable_int(c: str | Column) -> Column:
    """True for non-empty text that the int rule turns into NULL."""
    return ~is_null_text(c) & lenient_int(c).isNull()


def date_rule_ok(c: str | Column) -> Column:
    """True when text passes the date rule (NULL and empty text fail)."""
    c = _col(c)
    return F.coalesce(c.rlike(_DATE_TEXT) & c.try_cast("date").isNotNull(), F.lit(False))


def parse_date(c: str | Column) -> Column:
    """Parse text by the date rule; a failure gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def strict_date(c: str | Column, column_name: str) -> Column:
    """Parse text by the date rule; any failure, NULL included, raises.

    The error is raised inside the query, so the action that evaluates the
    column fails. Jobs that write also run an explicit check first (see
    ``tillroll.operators.refine.audit``) because Spark prunes columns that
    an action does not need.
    """
    c = _col(c)
    message = F.concat(
        F.lit(f"value of column {column_name} fails the date rule: "),
        F.coalesce(c, F.lit("NULL")),
    )
    return F.coalesce(parse_date(c), F.raise_error(message).cast("date"))
