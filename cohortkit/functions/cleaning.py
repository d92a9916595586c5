"""Column expressions that clean and recode raw clinical text and numbers.

Every function takes and returns a :class:`~pyspark.sql.Column` built only from
Spark's built-in functions, so it runs inside whole-stage generated code and
never calls into Python per row. Bad text gives null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A day/month/two-digit-year date: day and month with one or two digits.
DMY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
# A four-digit-year ISO date with two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Plain decimal number text, optional sign and exponent (no spaces: strip them first).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Two-digit years at or above this value are read as 19xx, below it as 20xx.
CENTURY_PIVOT = 69

# Default text rules of the extract: yes/no answers, the gender marker and the
# ordered race rules (first match wins, ignoring case).
YES_PATTERN = "yes"
NO_PATTERN = "no"
FEMALE_PATTERN = "f"
RACE_RULES = [("chin", "Chinese"), ("ind", "Indian")]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignore_case(c: ColumnOrName, fragment: str) -> Column:
    """True when the text holds ``fragment``, ignoring ASCII case; null for null text."""
    return F.lower(_col(c)).contains(fragment.lower())


def parse_number(c: ColumnOrName) -> Column:
    """Text as a double once all white space is removed; null when it is not a plain number."""
    text = F.regexp_replace(_col(c), r"\s+", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer_text(c: ColumnOrName, to_type: str = "int") -> Column:
    """Integer text (optional sign, digits only) cast to ``to_type``; null otherwise or on overflow."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(to_type))


def yes_no_to_number(c: ColumnOrName, yes: str = YES_PATTERN, no: str = NO_PATTERN) -> Column:
    """Read a yes/no answer as a number.

    Ignoring case, text containing ``yes`` is 1.0, else text containing ``no`` is
    0.0 (so ``unknown`` reads as 0.0), else the text itself as a number with
    spaces ignored, else null.
    """
    return (F.when(contains_ignore_case(c, yes), F.lit(1.0))
            .when(contains_ignore_case(c, no), F.lit(0.0))
            .otherwise(parse_number(c)))


def gender_code(c: ColumnOrName, female: str = FEMALE_PATTERN) -> Column:
    """0 when the text contains the female marker in any case, else 1 (null included)."""
    return F.when(F.coalesce(contains_ignore_case(c, female), F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def canonical_label(c: ColumnOrName, rules: list[tuple[str, str]] | None = None) -> Column:
    """First rule whose fragment the text contains (ignoring case) gives its label; else the text unchanged."""
    rules = RACE_RULES if rules is None else rules
    expr = None
    for fragment, label in rules:
        cond = contains_ignore_case(c, fragment)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return _col(c) if expr is None else expr.otherwise(_col(c))


def parse_dmy_date(c: ColumnOrName, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse day/month/two-digit-year text into a date.

    Day and month may have one or two digits. Years at or above ``pivot`` are
    19xx, the rest 20xx. Any other or impossible text (``31/02/01``) is null.
    The text is read as 20yy first and moved back a century when needed; 19yy
    and 20yy agree on leap years for every yy except 00, which stays in 2000.
    """
    text = _col(c)
    in_2000s = F.regexp_replace(text, DMY_PATTERN, "20$3-$2-$1").try_cast("date")
    yy = F.substring(text, -2, 2).cast("int")
    return F.when(text.rlike(DMY_PATTERN),
                  F.when(yy >= pivot, F.add_months(in_2000s, -1200)).otherwise(in_2000s))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Parse ``yyyy-mm-dd`` text (four-digit year, two-digit month and day); else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(birth_date: ColumnOrName, as_of_year: int) -> Column:
    """``as_of_year`` minus the birth year; month and day are ignored."""
    return (F.lit(as_of_year) - F.year(_col(birth_date))).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end`` minus ``start`` in whole days; negative when the end comes first."""
    return F.datediff(_col(end), _col(start))


def difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a - b``; null when either is null."""
    return _col(a) - _col(b)


def bmi(height_cm: ColumnOrName, weight_kg: ColumnOrName) -> Column:
    """Body-mass index ``weight / (height / 100)^2``; null for a zero height."""
    metres = _col(height_cm) / F.lit(100)
    return F.try_divide(_col(weight_kg), metres * metres)


def is_set(c: ColumnOrName) -> Column:
    """True when the value is non-null and non-zero; never null."""
    return F.coalesce(_col(c) != 0, F.lit(False))


def row_any(cols: list[ColumnOrName]) -> Column:
    """1 when any of the values is set (non-null, non-zero), else 0. Never null."""
    return reduce(lambda a, b: a | b, [is_set(c) for c in cols]).cast("int")


def row_all(cols: list[ColumnOrName]) -> Column:
    """1 when every value is set, else 0. Never null."""
    return reduce(lambda a, b: a & b, [is_set(c) for c in cols]).cast("int")


def row_count_set(cols: list[ColumnOrName]) -> Column:
    """How many of the values are set; never null."""
    return reduce(lambda a, b: a + b, [is_set(c).cast("int") for c in cols])


def row_sum(cols: list[ColumnOrName]) -> Column:
    """Sum of the values; null when any of them is null."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def row_max(cols: list[ColumnOrName]) -> Column:
    """Largest non-null value of the row (``greatest`` skips nulls)."""
    return F.greatest(*[_col(c) for c in cols]) if len(cols) > 1 else _col(cols[0])


def row_min(cols: list[ColumnOrName]) -> Column:
    """Smallest non-null value of the row."""
    return F.least(*[_col(c) for c in cols]) if len(cols) > 1 else _col(cols[0])


ROW_REDUCERS = {"any": row_any, "all": row_all, "sum": row_sum, "max": row_max, "min": row_min,
                "count_set": row_count_set}


def row_reduce(cols: list[ColumnOrName], how: str = "any") -> Column:
    """Row-wise reduction of several columns by a named reducer (``any``, ``all``, ``sum``, ``max``...)."""
    try:
        return ROW_REDUCERS[how](cols)
    except KeyError:
        raise ValueError(f"unknown row reducer {how!r}; choose one of {sorted(ROW_REDUCERS)}") from None


def row_fold(cols: list[ColumnOrName], start: Column, step: Callable[[Column, Column], Column],
             finish: Callable[[Column], Column] | None = None) -> Column:
    """Row-wise reduction by any rule: ``step`` takes what was found so far and the next value, in column order."""
    return F.aggregate(F.array(*[_col(c) for c in cols]), start, step, finish)


def rule_flag(conditions: list[Column]) -> Column:
    """1 when every condition holds, else 0; a null condition counts as not holding."""
    cond = reduce(lambda a, b: a & b, conditions)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def pack_columns(cols: list[ColumnOrName]) -> Column:
    """The values of several columns as one array, nulls kept in place."""
    return F.array(*[_col(c) for c in cols])
