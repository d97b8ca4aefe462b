"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from countyline.functions.parse import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    calendar_parts,
    is_blank,
    is_missing,
    is_number_or_blank,
    names_where,
    strict_date,
    strict_double,
    strict_int,
    trim_to_null,
    week_start,
)

__all__ = [
    "DATE_PATTERN",
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "calendar_parts",
    "is_blank",
    "is_missing",
    "is_number_or_blank",
    "names_where",
    "strict_date",
    "strict_double",
    "strict_int",
    "trim_to_null",
    "week_start",
]
