"""Column expressions: the shop's int and date rules and the feed reply decoder."""

from tillroll.functions.typing import (
    date_rule_ok,
    is_null_text,
    lenient_int,
    parse_date,
    strict_date,
    unparseable_int,
)

__all__ = [
    "date_rule_ok",
    "is_null_text",
    "lenient_int",
    "parse_date",
    "strict_date",
    "unparseable_int",
]
