"""Upserts of the warehouse tables, written as joins.

File tables cannot ``UPDATE`` or ``MERGE``, so each upsert computes the new table as a
DataFrame (anti joins for inserts, a left join for re-keying) and the caller writes it to a
fresh location.  Checks that must stop an upsert run as one small action each and raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.schemas import LOCATION_DIM_COLUMNS, LOCATION_NATURAL_KEY


class MergeConflict(RuntimeError):
    """An upsert would leave a key naming two different members."""


def missing_dates(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staged date rows whose key the target does not hold (by key alone)."""
    return staged.join(target.select("date_key"), "date_key", "left_anti")


def date_key_conflicts(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Keys naming one date in the target and another in the staged rows."""
    s = staged.select("date_key", F.col("date").alias("_staged_date"))
    t = target.select("date_key", F.col("date").alias("_target_date"))
    return s.join(t, "date_key").where(F.col("_staged_date") != F.col("_target_date"))


def upsert_date_dim(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Target rows unchanged plus staged rows with new keys; raises on a conflicting key."""
    if not date_key_conflicts(staged, target).isEmpty():
        raise MergeConflict("a date_key names different dates in the target and the staged rows")
    return target.unionByName(missing_dates(staged, target))


def rekey_locations(target: DataFrame, staged: DataFrame, on: list[str] = LOCATION_NATURAL_KEY) -> DataFrame:
    """Each target member takes the key of the staged member equal on ``on``; others keep
    theirs.  No row is added or removed and no other column changes.

    With the default four columns a staged member matches at most one target member.  When
    ``on`` is narrower, an ambiguous match would multiply rows, so it raises instead.
    """
    on = list(on)
    matches = staged.select(*on, F.col("location_key").alias("_new_key"))
    if on != LOCATION_NATURAL_KEY and not matches.groupBy(*on).count().where("count > 1").isEmpty():
        raise MergeConflict(f"staged members are not unique on {on}")
    joined = target.join(matches, on, "left")
    return joined.select(
        *[
            F.coalesce("_new_key", "location_key").alias("location_key") if c == "location_key" else F.col(c)
            for c in LOCATION_DIM_COLUMNS
        ]
    )


def missing_locations(staged: DataFrame, rekeyed: DataFrame) -> DataFrame:
    """Staged members whose key the re-keyed target does not hold."""
    return staged.join(rekeyed.select("location_key"), "location_key", "left_anti")


def location_key_conflicts(merged: DataFrame) -> DataFrame:
    """Keys naming more than one member after a merge."""
    return merged.groupBy("location_key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)


def upsert_location_dim(target: DataFrame, staged: DataFrame, on: list[str] = LOCATION_NATURAL_KEY) -> DataFrame:
    """Re-key known members, add new ones, delete none; raises if a key names two members."""
    rekeyed = rekey_locations(target, staged, on)
    merged = rekeyed.unionByName(missing_locations(staged, rekeyed).select(*LOCATION_DIM_COLUMNS))
    if not location_key_conflicts(merged).isEmpty():
        raise MergeConflict("after the merge a location_key names two members")
    return merged


def missing_report_rows(totals: DataFrame, report: DataFrame) -> DataFrame:
    """New (state, date) totals the stored report does not hold yet."""
    return totals.join(report.select("state", "date"), ["state", "date"], "left_anti")


def upsert_state_report(report: DataFrame, totals: DataFrame) -> DataFrame:
    """The stored report plus unseen (state, date) rows; reported days never change."""
    return report.unionByName(missing_report_rows(totals, report))
