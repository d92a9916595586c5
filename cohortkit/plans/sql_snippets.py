"""DuckDB SQL fragments that restate the column functions, for reference queries.

Each helper returns SQL text for one expression, so a reference query is a single
self-contained statement over views named after the tables.
"""

from __future__ import annotations


def dmy_date(s: str) -> str:
    """Day/month/two-digit-year text to a date, years 69-99 in the 1900s; else null."""
    year = f"CAST(split_part({s}, '/', 3) AS INT)"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN "
            f"try_cast(printf('%04d-%02d-%02d', CASE WHEN {year} >= 69 THEN 1900 ELSE 2000 END + {year}, "
            f"CAST(split_part({s}, '/', 2) AS INT), CAST(split_part({s}, '/', 1) AS INT)) AS DATE) END)")


def iso_date(s: str) -> str:
    """yyyy-mm-dd text to a date; else null."""
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({s} AS DATE) END)"


def number_text(s: str) -> str:
    """Plain number text, white space removed, to a double; else null."""
    stripped = f"regexp_replace({s}, '\\s+', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({stripped} AS DOUBLE) END)")


def integer_text(s: str, to_type: str = "INTEGER") -> str:
    """Integer text (optional sign) to ``to_type``; else null."""
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS {to_type}) END)"


def yes_no(s: str) -> str:
    """yes -> 1.0, else no -> 0.0 (ignoring case), else the text as a number."""
    return (f"(CASE WHEN contains(lower({s}), 'yes') THEN 1.0::DOUBLE "
            f"WHEN contains(lower({s}), 'no') THEN 0.0::DOUBLE ELSE {number_text(s)} END)")


def is_set(x: str) -> str:
    """Non-null and non-zero."""
    return f"coalesce(({x}) <> 0, false)"


def any_set(cols: list[str]) -> str:
    """1 when any column is set, else 0."""
    return "CAST(" + " OR ".join(is_set(c) for c in cols) + " AS INT)"


def gender_code(s: str) -> str:
    return f"(CASE WHEN coalesce(contains(lower({s}), 'f'), false) THEN 0 ELSE 1 END)"


def race_label(s: str) -> str:
    return (f"(CASE WHEN contains(lower({s}), 'chin') THEN 'Chinese' "
            f"WHEN contains(lower({s}), 'ind') THEN 'Indian' ELSE {s} END)")
