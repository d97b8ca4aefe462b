"""Properties of the star schema that hold for any input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from countyline.operators.history import stable_location_dim
from countyline.operators.star import date_dim, location_dim, state_daily_report
from countyline.plans.model import build_star, clean_lake, daily_lake
from countyline.plans.warehouse import extend_stable_star
from countyline.session import fresh_path
from tests.conftest import as_bag


def test_keys_do_not_depend_on_partitioning(spark, odd_tables):
    clean = clean_lake(spark, odd_tables)
    expected = as_bag(location_dim(clean).collect())
    for shuffled in (clean.repartition(1), clean.repartition(7), clean.orderBy(F.rand(seed=3)).repartition(5)):
        assert as_bag(location_dim(shuffled).collect()) == expected
    keys = sorted(r[0] for r in location_dim(clean).select("location_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    day_keys = sorted(r[0] for r in date_dim(clean).select("date_key").collect())
    assert day_keys == list(range(1, len(day_keys) + 1))


def test_fact_keeps_every_clean_row_and_report_keeps_totals(spark, odd_tables):
    clean = clean_lake(spark, odd_tables)
    star = build_star(clean)
    assert star.fact.count() == clean.count()
    report = state_daily_report(star.fact, star.locations, star.dates)
    fact_totals = star.fact.agg(F.sum("new_cases"), F.sum("new_deaths")).first()
    report_totals = report.agg(F.sum("new_cases"), F.sum("new_deaths")).first()
    assert tuple(fact_totals) == tuple(report_totals)


def test_stable_star_appends_like_a_rebuild(spark, small_tables):
    lake = daily_lake(spark, small_tables)
    early = lake.where(F.col("date") <= F.lit(dt.date(2021, 6, 30)))
    root = fresh_path(spark, "stable-star")
    extend_stable_star(spark, early, root)
    extend_stable_star(spark, lake, root)
    extend_stable_star(spark, lake, root)  # nothing new: nothing added
    members = spark.read.parquet(f"{root}/location_dim")
    assert as_bag(members.collect()) == as_bag(stable_location_dim(clean_lake(spark, small_tables)).collect())
    fact = spark.read.parquet(f"{root}/daily_fact")
    assert fact.count() == clean_lake(spark, small_tables).count()
