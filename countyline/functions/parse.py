"""Trimming and strict parsing of landed text.

Spark's own casts are lenient in ways the feed cannot allow (``try_cast('1d' AS DOUBLE)`` is
1.0, ``'inf'`` is infinity), so every parse first checks the text against a pattern and only
then casts.  Everything here is a built-in expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every landed value: space, tab, CR, LF.
TRIM_CHARACTERS = " \t\r\n"

# The patterns allow these characters around a value, as the casts do, so values are parsed
# without a trimmed copy of each.
_AROUND = f"[{TRIM_CHARACTERS}]*"

# A calendar day written yyyy-MM-dd; the calendar check itself is done by the cast.
DATE_PATTERN = rf"^{_AROUND}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_AROUND}$"

# An optional sign and digits (county codes).
INTEGER_PATTERN = rf"^{_AROUND}[+-]?[0-9]+{_AROUND}$"

# A decimal number with optional exponent, or NaN in any letter case.
_NUMBER = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])"
NUMBER_PATTERN = rf"^{_AROUND}{_NUMBER}{_AROUND}$"

# The same or blank.  \z is the very end of the text, where $ would let a last line break of any kind follow.
_NUMBER_OR_BLANK = rf"^{_AROUND}({_NUMBER}{_AROUND})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Strip surrounding whitespace; text that is then empty becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(TRIM_CHARACTERS)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Text of nothing but surrounding whitespace; NULL for NULL."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS)) == F.lit("")


def strict_date(c: Column | str) -> Column:
    """A real calendar day written yyyy-MM-dd, else NULL.

    The pattern fixes the layout; the cast then rejects days that do not exist (2023-02-30).
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def strict_int(c: Column | str) -> Column:
    """Sign and digits read as int (leading zeros drop); NULL if not that or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """A decimal number or NaN read as double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def is_number_or_blank(c: Column | str) -> Column:
    """Whether text is a decimal number, NaN, blank or NULL: a plain ``try_cast`` then reads it as ``strict_double`` does."""
    return F.coalesce(_col(c).rlike(_NUMBER_OR_BLANK), F.lit(True))


def is_missing(c: Column | str) -> Column:
    """NULL, or NaN for a floating column: a value the warehouse cannot hold."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def names_where(conditions: list[tuple[str, Column]]) -> Column:
    """An array of the names whose condition holds, in the given order.

    Built from ``concat`` of one-element arrays rather than a lambda filter, so the whole
    expression stays inside whole-stage codegen.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in conditions]
    return F.concat(*parts) if parts else empty


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """year, month (1-12) and day of month of a date, for ``withColumns``."""
    d = _col(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_trunc("week", d).cast("date")
