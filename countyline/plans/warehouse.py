"""Model and load jobs: lake to star schema exports, exports to warehouse tables, and the
whole refresh.

Surrogate keys are positions recomputed on every build, so a build's two dimensions and its
fact are only valid together.  The refresh therefore commits all warehouse tables at once,
after every step has succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.operators import merge
from countyline.operators.history import extend_stable_location_dim, stable_location_dim
from countyline.operators.quality import not_null_violations
from countyline.operators.star import clean_rows, daily_fact, date_dim, key_violations, location_dim, state_daily_report
from countyline.plans.ingest import ingest
from countyline.plans.model import Star
from countyline.schemas import (
    DAILY_FACT_COLUMNS,
    DAILY_FACT_SCHEMA,
    DATE_DIM_COLUMNS,
    DATE_DIM_SCHEMA,
    LOCATION_DIM_COLUMNS,
    LOCATION_DIM_SCHEMA,
    LOCATION_NATURAL_KEY,
    MEASURES,
)
from countyline.session import materialize
from countyline.sources.feed_csv import read_typed_csv, write_csv
from countyline.sources.lake import lake_version, read_lake
from countyline.sources.warehouse import Warehouse


class PublishRefused(RuntimeError):
    """The staged fact holds a value the warehouse cannot take."""


@dataclass(frozen=True)
class Exports:
    """Folders of one star export."""

    root: str

    @property
    def location_dim(self) -> str:
        return f"{self.root}/location_dim"

    @property
    def date_dim(self) -> str:
        return f"{self.root}/date_dim"

    @property
    def daily_fact(self) -> str:
        return f"{self.root}/daily_fact"


def export_star(star: Star, export_root: str) -> Exports:
    """Write the three star tables as headered CSV in table column order, replacing any
    earlier export."""
    out = Exports(export_root.rstrip("/"))
    write_csv(star.locations, out.location_dim, LOCATION_DIM_COLUMNS)
    write_csv(star.dates, out.date_dim, DATE_DIM_COLUMNS)
    write_csv(star.fact, out.daily_fact, DAILY_FACT_COLUMNS)
    return out


def build_and_export_star(lake: DataFrame, export_root: str) -> Exports:
    """Build dimensions and fact from the lake's clean rows and export them.

    The dimensions are written once; their exports and the fact's joins read the written rows.
    """
    clean = clean_rows(lake)
    locations = materialize(location_dim(clean), "location-dim")
    dates = materialize(date_dim(clean), "date-dim")
    return export_star(Star(locations, dates, daily_fact(clean, locations, dates)), export_root)


def load_staged_dims(spark: SparkSession, wh: Warehouse, exports: Exports) -> None:
    """Load both dimension exports into staging by position; a bad value fails the load."""
    wh.write("staging.location_dim", read_typed_csv(spark, exports.location_dim, LOCATION_DIM_SCHEMA))
    wh.write("staging.date_dim", read_typed_csv(spark, exports.date_dim, DATE_DIM_SCHEMA))


def upsert_dates(wh: Warehouse) -> None:
    """Append staged dates whose key is new, then clear staging; raises on a key conflict.

    Existing date rows are never rewritten: the new ones go to an appended folder.
    """
    target, staged = wh.read("dw.date_dim"), wh.read("staging.date_dim")
    if not merge.date_key_conflicts(staged, target).isEmpty():
        raise merge.MergeConflict("a date_key names different dates in the target and the staged rows")
    wh.append("dw.date_dim", merge.missing_dates(staged, target))
    wh.clear("staging.date_dim")


def upsert_locations(wh: Warehouse) -> None:
    """Re-key known members, add new ones, then clear staging; raises on a key conflict.

    The merged table goes to a new version folder; the old one stays until the commit.
    """
    merged = merge.upsert_location_dim(wh.read("dw.location_dim"), wh.read("staging.location_dim"))
    wh.write("dw.location_dim", merged)
    wh.clear("staging.location_dim")


def publish_fact(spark: SparkSession, wh: Warehouse, exports: Exports, violations_path: str | None = None) -> None:
    """Clear staging, load the fact export by position, check it, and replace the fact.

    A value that does not fit its type fails the load; a NULL or NaN refuses the publish.
    Repeated (location_key, date_key) pairs do not stop it but are written to
    ``violations_path`` when one is given.  The replace points the warehouse fact at the
    staged version, so no data is copied.
    """
    wh.clear("staging.daily_fact")
    staged_path = wh.write("staging.daily_fact", read_typed_csv(spark, exports.daily_fact, DAILY_FACT_SCHEMA))
    staged = wh.read("staging.daily_fact")
    if not not_null_violations(staged, DAILY_FACT_COLUMNS).isEmpty():
        raise PublishRefused("the staged fact holds NULL or NaN values")
    if violations_path is not None:
        key_violations(staged).write.mode("overwrite").parquet(violations_path)
    wh.point("dw.daily_fact", staged_path)


def extend_report(wh: Warehouse) -> None:
    """Append (state, date) totals not yet in the report; reported days never change."""
    totals = state_daily_report(wh.read("dw.daily_fact"), wh.read("dw.location_dim"), wh.read("dw.date_dim"))
    current = wh.read("report.state_daily_new")
    wh.append("report.state_daily_new", merge.missing_report_rows(totals, current))


def refresh_warehouse(
    spark: SparkSession,
    landed: DataFrame,
    lake_root: str,
    quarantine_root: str,
    warehouse_root: str,
    export_root: str,
) -> Warehouse:
    """One full refresh: ingest, model, upsert both dimensions, publish the fact, extend the
    report, then commit every table at once.

    Nothing is committed if a step fails, so the previous tables stay whole.  When the lake
    is as it was at the last commit, no table is written at all; restated and repaired days
    count as changes.  Afterwards the tables can be read in SQL by their qualified names.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.create_if_absent()
    ingest(spark, landed, lake_root, quarantine_root)
    version = lake_version(spark, lake_root)
    if version is not None and version == wh.committed_lake_version():
        wh.publish_names()
        return wh
    try:
        exports = build_and_export_star(read_lake(spark, lake_root), export_root)
        load_staged_dims(spark, wh, exports)
        upsert_dates(wh)
        upsert_locations(wh)
        publish_fact(spark, wh, exports, f"{warehouse_root}/_audit/key_violations")
        extend_report(wh)
    except Exception:
        wh.discard()
        raise
    wh.commit(version)
    wh.publish_names()
    return wh


def extend_stable_star(spark: SparkSession, lake: DataFrame, root: str) -> None:
    """Extend an append-only star keyed by location keys that never move.

    New members get keys after the greatest existing one (``extend_stable_location_dim``);
    fact rows are added only for days after the last committed day, in date folders.  The
    committed day is written last (``_committed/run=<n>``); a run that stops before it is
    redone from the same day, replacing the date folders it had started, so rows are neither
    lost nor doubled.  Existing members and fact rows are never rewritten.
    """
    dim_path, fact_path, marks_path = (f"{root.rstrip('/')}/{n}" for n in ("location_dim", "daily_fact", "_committed"))
    clean = clean_rows(lake)
    try:
        existing = spark.read.parquet(dim_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        existing = None
    try:
        marks = spark.read.parquet(marks_path)
        run, last_day = marks.agg(F.max("run"), F.max("last_day")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        run, last_day = -1, None
    new_members = stable_location_dim(clean) if existing is None else extend_stable_location_dim(existing, clean)
    new_members.write.mode("append").parquet(dim_path)
    members = spark.read.parquet(dim_path)
    rows = clean if last_day is None else clean.where(F.col("date") > F.lit(last_day))
    fact = rows.join(members.select("location_key", *LOCATION_NATURAL_KEY), LOCATION_NATURAL_KEY).select(
        "location_key", "date", *MEASURES
    )
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(fact_path)
    )
    newest = spark.read.parquet(fact_path).agg(F.max("date")).first()[0]
    spark.createDataFrame([(run + 1, newest)], "run int, last_day date").write.mode("errorifexists").parquet(
        f"{marks_path}/run={run + 1}"
    )
