"""The warehouse kept up to date day by day, writing only what changed in the lake.

The full refresh (``plans.warehouse``) numbers locations by their sort position, so every new county
moves the keys of others and the whole fact has to be built again.  Here keys never move: new members
and days get the next free ones.  The warehouse remembers which files each day folder of the lake held,
and a refresh reads the days whose files differ and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from countyline.operators import merge
from countyline.operators.history import extend_stable_location_dim, stable_fact_rows
from countyline.operators.star import clean_rows, date_dim, state_date_sums
from countyline.schemas import DAILY_FACT_SCHEMA, DATE_DIM_SCHEMA, LOCATION_DIM_SCHEMA, STATE_REPORT_SCHEMA
from countyline.session import staged
from countyline.sources.lake import lake_days, read_lake
from countyline.sources.warehouse import Warehouse

# ``refresh`` numbers the refresh that added a fact row; ``staging.lake_days`` is the memory of the lake.
DAILY_TABLES: dict[str, StructType] = {
    "staging.lake_days": StructType([StructField("date", DateType()), StructField("files", StringType())]),
    "dw.location_dim": LOCATION_DIM_SCHEMA,
    "dw.date_dim": DATE_DIM_SCHEMA,
    "dw.daily_fact": StructType([*DAILY_FACT_SCHEMA.fields, StructField("refresh", IntegerType(), False)]),
    "report.state_daily_new": STATE_REPORT_SCHEMA,
}


def _next_dates(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Days of ``clean`` that ``existing`` lacks, in date order, keyed after its greatest key."""
    new = date_dim(clean.join(F.broadcast(existing.select("date")), "date", "left_anti"))
    last = existing.agg(F.max("date_key")).first()[0] or 0
    return new.withColumn("date_key", F.col("date_key") + last)


def refresh_changed_days(spark: SparkSession, lake_root: str, warehouse_root: str, restate: bool = False) -> Warehouse:
    """Bring fact, dimensions and state report up to the lake, reading only its changed days.

    A day that is new to the lake adds its fact rows, members, date and state totals.  A day whose files
    changed since the last refresh (a restatement or repair) has its fact rows replaced; its published
    state totals stay as they are unless ``restate`` is set.  Nothing else is rewritten, no key moves,
    and all tables change together at the end: a refresh that fails leaves them as they were.

    The lists of days that pass through the driver have one entry per calendar day.
    """
    wh = Warehouse(spark, warehouse_root, DAILY_TABLES)
    wh.create_if_absent()
    refresh = wh.next_commit()
    with staged(lake_days(spark, lake_root), "lake-days") as days:
        known = wh.read("staging.lake_days")
        changed = [r["date"] for r in days.join(known, ["date", "files"], "left_anti").select("date").collect()]
        gone = [r["date"] for r in known.join(days, "date", "left_anti").select("date").collect()]
        if changed or gone:
            wh.write("staging.lake_days", days)
    rewritten = [r["date"] for r in known.where(F.col("date").isin(changed)).select("date").collect()] + gone
    try:
        if rewritten:
            _forget_days(wh, rewritten, restate)
        if changed:
            _add_days(spark, wh, lake_root, changed, refresh)
    except Exception:
        wh.discard()
        raise
    wh.commit(None)
    return wh


def _forget_days(wh: Warehouse, days: list, restate: bool) -> None:
    keys = [r["date_key"] for r in wh.read("dw.date_dim").where(F.col("date").isin(days)).select("date_key").collect()]
    if keys:
        wh.remove("dw.daily_fact", F.col("date_key").isin(keys))
    if restate:
        wh.remove("report.state_daily_new", F.col("date").isin(days))


def _add_days(spark: SparkSession, wh: Warehouse, lake_root: str, days: list, refresh: int) -> None:
    in_days = F.make_date("year", "month", "day").isin(days)
    clean = clean_rows(read_lake(spark, lake_root, start=min(days), end=max(days)).where(in_days))
    wh.append("dw.location_dim", extend_stable_location_dim(wh.read("dw.location_dim"), clean))
    wh.append("dw.date_dim", _next_dates(wh.read("dw.date_dim"), clean))
    fact = stable_fact_rows(clean, wh.read("dw.location_dim"), wh.read("dw.date_dim"))
    wh.append("dw.daily_fact", fact.withColumn("refresh", F.lit(refresh)))
    wh.append("report.state_daily_new", merge.missing_report_rows(state_date_sums(clean), wh.read("report.state_daily_new")))
