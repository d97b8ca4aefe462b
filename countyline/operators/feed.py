"""Typing of landed feed rows.

``annotate_feed`` is one projection over the landed text: it trims every value, parses the
date, the county code and the five numbers strictly, and lists the columns that failed.  The
accepted rows, the quarantine and the reject report are all filters and projections of it, so
each is a single pipelined stage after the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyline.functions import (
    calendar_parts,
    is_blank,
    is_number_or_blank,
    names_where,
    strict_date,
    strict_double,
    strict_int,
    trim_to_null,
)
from countyline.schemas import FEED_COLUMNS, FEED_TEXT_COLUMNS, LAKE_COLUMNS, MEASURES, TYPED_COLUMNS

# Columns whose parse can fail, in the order failures are reported.
CHECKED_COLUMNS = ["date", "fips_code", "total_population", *MEASURES]

_NUMERIC = ["total_population", *MEASURES]


def annotate_feed(feed: DataFrame) -> DataFrame:
    """Landed rows with their original text plus typed values (``t_*``) and ``failed``.

    ``failed`` names the columns whose text does not parse: ``date`` when it is NULL, blank or
    not a real yyyy-MM-dd day after trimming; any other checked column when it is non-NULL
    after trimming and does not parse as its type.  ``accepted`` is true exactly when
    ``failed`` is empty; filters use it because a plain boolean stays in generated code.
    """
    rows = feed.select(*FEED_COLUMNS, _is_accepted().alias("accepted"))
    ok = F.col("accepted")
    strict = _strict_values()
    # Nearly all rows are accepted: their values need no second look at the text, and no list.
    values = _typed_text() | {c: F.when(ok, plain).otherwise(strict[c]) for c, plain in _plain_values().items()}
    return rows.select(
        *FEED_COLUMNS,
        *[values[c].alias(f"t_{c}") for c in TYPED_COLUMNS if c in values],
        "accepted",
        F.when(ok, F.array().cast("array<string>")).otherwise(_failed_columns()).alias("failed"),
    )


def _strict_values() -> dict[str, Column]:
    return {"date": strict_date("date"), "fips_code": strict_int("fips_code"), **{c: strict_double(c) for c in _NUMERIC}}


def _failed_columns() -> Column:
    """The names of the columns whose landed text does not parse."""
    strict = _strict_values()
    checks = [(c, strict[c].isNull() if c == "date" else strict[c].isNull() & F.col(c).isNotNull() & ~is_blank(c)) for c in CHECKED_COLUMNS]
    return names_where(checks)


def _is_accepted() -> Column:
    """Whether every checked column of a landed row parses, told by how the values are written.

    Nearly all rows write their numbers in digits alone, which one look at all of them together tells;
    the patterns are left for the others.
    """
    code = strict_int("fips_code").isNotNull() | F.col("fips_code").isNull() | is_blank("fips_code")
    written = F.lit(True)
    for c in _NUMERIC:
        written = written & is_number_or_blank(c)
    # Any nine digits fit the type of the code.
    short = F.coalesce(F.length("fips_code") < 10, F.lit(True))
    digits = F.concat_ws("", "fips_code", *_NUMERIC).rlike(r"^[0-9]*\z")
    return strict_date("date").isNotNull() & ((digits & short) | (code & written))


def _typed_text() -> dict[str, Column]:
    return {"uid": trim_to_null("uid"), "county": trim_to_null("location_name"), "state": trim_to_null("state")}


def _plain_values() -> dict[str, Column]:
    """The parsed values of accepted rows, for which a plain cast is enough."""
    kinds = {"fips_code": "int", "date": "date", **dict.fromkeys(_NUMERIC, "double")}
    return {c: F.col(c).try_cast(kind) for c, kind in kinds.items()}


def typed_rows(annotated: DataFrame) -> DataFrame:
    """Accepted rows in typed form: uid, the nine data columns, delivery_id, landed_at."""
    out = annotated.where(F.col("accepted"))
    return out.select(
        *[
            F.col(f"t_{c}").alias(c) if c not in ("delivery_id", "landed_at") else F.col(c)
            for c in TYPED_COLUMNS
        ]
    )


def sorted_out(feed: DataFrame) -> DataFrame:
    """Landed rows to be kept for a while: accepted ones as typed values, rejected ones as landed text.

    ``typed_rows`` and ``rejected_rows`` read them as they read annotated rows.  Which columns failed is
    told from the text of the few rejected rows once they are read: with that in the same step, the code
    that Spark generates for each row comes near the size above which Java no longer compiles it.
    """
    rows = feed.select(*FEED_COLUMNS, _is_accepted().alias("accepted"))
    ok = F.col("accepted")
    text = {c: F.when(~ok, F.col(c)) for c in FEED_TEXT_COLUMNS}
    typed = _typed_text() | {c: F.when(ok, plain) for c, plain in _plain_values().items()}
    return rows.select(
        *[text.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS],
        *[typed[c].alias(f"t_{c}") for c in TYPED_COLUMNS if c in typed],
        "accepted",
    )


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """The quarantine: rejected rows with their original text and the failing columns."""
    failed = F.col("failed") if "failed" in annotated.columns else _failed_columns().alias("failed")
    return annotated.where(~F.col("accepted")).select(*FEED_COLUMNS, failed)


def type_feed(feed: DataFrame) -> DataFrame:
    """Accepted rows of a landed feed, typed: the same as ``typed_rows(annotate_feed(feed))``.

    A filter over annotated rows parses each value twice, to choose the rows and to give their values.
    Here it only looks at how numbers are written, and those of accepted rows are cast once.
    """
    typed = _typed_text() | _plain_values()
    return feed.where(_is_accepted()).select(*[typed.get(c, F.col(c)).alias(c) for c in TYPED_COLUMNS])


def reject_report(feed: DataFrame) -> DataFrame:
    """Every rejected row: uid, delivery_id, date as landed, and the failing columns."""
    rejects = rejected_rows(annotate_feed(feed))
    return rejects.select("uid", "delivery_id", "date", "failed")


def project_feed(feed: DataFrame) -> DataFrame:
    """The nine data columns as landed text, ``location_name`` renamed to ``county``, plus
    year, month and day of the date when the trimmed date is a real yyyy-MM-dd day."""
    day = strict_date("date")
    return feed.select(
        F.col("location_name").alias("county"),
        "fips_code",
        "state",
        "date",
        "total_population",
        *MEASURES,
        *[v.alias(k) for k, v in calendar_parts(day).items()],
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Lake columns of typed rows: the nine data columns and year, month, day of date."""
    return rows.withColumns(calendar_parts("date")).select(*LAKE_COLUMNS)
