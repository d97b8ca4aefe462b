"""Constraint checks the warehouse declares but a file table does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.functions import names_where
from countyline.schemas import LAKE_DATA_COLUMNS


def _missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType.typeName()
    if dtype in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def not_null_violations(rows: DataFrame, columns: Sequence[str] = LAKE_DATA_COLUMNS) -> DataFrame:
    """Rows holding NULL (or NaN, in a floating column) in any of ``columns``.

    Returns those columns as stored and ``violations``, the offending column names in order.
    """
    columns = list(columns)
    checks = [(c, _missing(rows, c)) for c in columns]
    any_missing = F.lit(False)
    for _, cond in checks:
        any_missing = any_missing | cond
    return rows.where(any_missing).select(*columns, names_where(checks).alias("violations"))


def cumulative_breaks(snapshot: DataFrame) -> DataFrame:
    """Reports whose running total differs from the previous total plus the new cases.

    The previous report of a uid is its row with the greatest earlier date; the window is
    per uid, so each location's series is handled in one task and locations spread over all.
    """
    w = Window.partitionBy("uid").orderBy("date")
    expected = F.lag("cumulative_cases").over(w) + F.col("new_cases")
    out = snapshot.select("uid", "date", "cumulative_cases", expected.alias("expected"))
    return out.where(
        F.col("cumulative_cases").isNotNull()
        & F.col("expected").isNotNull()
        & ~F.isnan("cumulative_cases")
        & ~F.isnan("expected")
        & (F.col("cumulative_cases") != F.col("expected"))
    )
