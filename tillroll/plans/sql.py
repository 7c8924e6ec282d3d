"""Reference SQL building blocks for checking queries with DuckDB.

Several query modules carry a reference SQL statement that states, in plain
SQL over the raw tables, what the query returns; the tests run it in DuckDB
and compare. These helpers spell the int and date rules in DuckDB's dialect.
"""

from __future__ import annotations

# Surrounding white space the int rule strips (RE2 syntax).
_TRIM = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"


def int_sql(col: str) -> str:
    """DuckDB expression typing text column ``col`` by the int rule."""
    t = f"regexp_replace({col}, {_TRIM}, '', 'g')"
    return (
        f"TRY_CAST(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+|[0-9]*[.][0-9]*)') "
        f"THEN regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1) "
        f"END AS INTEGER)"
    )


def date_sql(col: str) -> str:
    """DuckDB expression parsing text column ``col`` by the date rule (NULL on failure)."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND NOT starts_with({col}, '0000') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def text_sql(col: str) -> str:
    """DuckDB expression for a pass-through text column (empty text is NULL)."""
    return f"NULLIF({col}, '')"


def below_one_sql(cols: tuple[str, ...] | list[str], typed: bool = False) -> str:
    """DuckDB predicate: any of the columns below one (NULLs alone never true)."""
    terms = [f"COALESCE({(c if typed else int_sql(c))} < 1, FALSE)" for c in cols]
    return "(" + " OR ".join(terms) + ")"
