"""Sketches against exact values, and the signals against their stated rules."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from countyline.operators import approx, signals
from countyline.operators.star import state_daily_report
from countyline.plans.model import clean_lake, star_of, typed_feed


def test_distinct_locations_within_five_percent(spark, odd_tables):
    typed = typed_feed(spark, odd_tables)
    exact = {r[0]: r[1] for r in typed.groupBy("state").agg(F.countDistinct("uid")).collect()}
    est = {r[0]: r[1] for r in approx.approx_locations_per_state(typed).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark, odd_tables):
    clean = clean_lake(spark, odd_tables)
    values: dict[str, list[float]] = {}
    for r in clean.select("state", "new_cases").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_new_cases_quantiles(clean).collect():
        xs = sorted(values[r["state"]])
        n = len(xs)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions, "a returned quantile must be one of the state's values"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_locations_cover_every_one_percent_share(spark, odd_tables):
    clean = clean_lake(spark, odd_tables)
    positive = F.when(F.col("new_cases") > 0, F.col("new_cases")).otherwise(0.0)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in clean.groupBy("state", "county", "fips_code").agg(F.sum(positive)).collect()
    }
    grand = sum(exact.values())
    top = {(r[0], r[1], r[2]): r[3] for r in approx.top_locations(clean).collect()}
    large = [key for key, total in exact.items() if total >= 0.01 * grand]
    assert len(top) == max(20, len(large)) if len(exact) >= 20 else len(top) == len(exact)
    for key, total in exact.items():
        if total >= 0.01 * grand:
            assert key in top
    for key, est in top.items():
        assert abs(est - exact[key]) <= 0.001 * grand


def test_forecast_beats_last_week_mean_on_held_out_days(spark, odd_tables):
    star = star_of(spark, odd_tables)
    report = state_daily_report(star.fact, star.locations, star.dates)
    last = report.agg(F.max("date")).first()[0]
    model_error = naive_error = 0.0
    for back in (14, 60, 120):
        cut = last - dt.timedelta(days=back)
        history = report.where(F.col("date") <= F.lit(cut))
        held_out = report.where((F.col("date") > F.lit(cut)) & (F.col("date") <= F.lit(cut + dt.timedelta(days=14))))
        fc = signals.forecast_new_cases(history)
        assert fc.where(F.col("forecast_new_cases") < 0).count() == 0
        naive = history.where(F.col("date") > F.lit(cut - dt.timedelta(days=7))).groupBy("state").agg(
            F.avg(F.greatest("new_cases", F.lit(0.0))).alias("naive")
        )
        rows = (
            fc.join(held_out.select("state", F.col("date").alias("forecast_date"), "new_cases"), ["state", "forecast_date"])
            .join(naive, "state")
            .collect()
        )
        assert rows
        model_error += sum(abs(r["forecast_new_cases"] - r["new_cases"]) for r in rows)
        naive_error += sum(abs(r["naive"] - r["new_cases"]) for r in rows)
    assert model_error < naive_error


def test_anomaly_flags_follow_rules(spark):
    # Made-up series: steady reports, a dump, a negative correction with a drop in the total.
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [("u1", "S", "A", d, 10.0, 10.0 * (i + 1)) for i, d in enumerate(days)]
    rows[30] = ("u1", "S", "A", days[30], 500.0, 810.0)
    rows[35] = ("u1", "S", "A", days[35], -5.0, 300.0)
    df = spark.createDataFrame(
        rows, "uid string, state string, county string, date date, new_cases double, cumulative_cases double"
    )
    scored = {r["date"]: r for r in signals.score_anomalies(df).collect()}
    assert "dump" in scored[days[30]]["flags"] and scored[days[30]]["score"] >= 1
    assert {"negative_new", "cumulative_drop"} <= set(scored[days[35]]["flags"])
    assert scored[days[10]]["flags"] == []
