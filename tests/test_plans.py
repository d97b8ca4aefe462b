"""Plan shapes: no Python evaluation, no pair-producing joins, and single-partition
exchanges only over aggregated rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from countyline.operators.history import extend_stable_location_dim, stable_location_dim
from countyline.plans import analysis_jobs, model, model_jobs, report_jobs
from countyline.plans.model import clean_lake
from tests.conftest import as_bag

JOBS = [
    (model_jobs, "state_daily_report"),
    (model_jobs, "daily_fact_build"),
    (model_jobs, "location_dim_build"),
    (report_jobs, "restated_state_report"),
    (report_jobs, "rolling_7_day_avg"),
    (report_jobs, "location_daily_gap_fill"),
    (report_jobs, "delivery_audit"),
    (report_jobs, "duplicate_feed_rows"),
    (report_jobs, "revision_log"),
]


def _final_plan(df) -> str:
    """The plan as it was executed, after adaptive changes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_plan_shape(spark, small_tables, module, job):
    plan = _final_plan(getattr(module, job)(spark, small_tables))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # Every single-partition exchange sits on top of an aggregate (a small, reduced table).  One that
    # is reused is checked where the plan computes it.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and "ReusedExchange" not in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert re.search(r"HashAggregate|ObjectHashAggregate", below), below


def test_clean_filters_reach_the_scan(spark, small_tables):
    plan = _final_plan(clean_lake(spark, small_tables))
    assert "PushedFilters: [IsNotNull(county)" in plan


def test_stable_keys_extend_like_a_rebuild(spark, small_tables):
    clean = clean_lake(spark, small_tables)
    cut = F.lit(dt.date(2021, 6, 30))
    first = stable_location_dim(clean.where(F.col("date") <= cut))
    added = extend_stable_location_dim(first, clean)
    rebuilt = stable_location_dim(clean)
    assert as_bag(first.unionByName(added).collect()) == as_bag(rebuilt.collect())


def test_state_sums_combine_before_their_shuffle(spark, small_tables):
    # A state holding a large share of rows sends partial sums, not rows, through the shuffle.
    plan = _final_plan(model_jobs.state_daily_report(spark, small_tables))
    shuffle = plan.index("Exchange hashpartitioning(state")
    assert "partial_sum(new_cases" in plan[shuffle:]


def test_clean_lake_columns_store_only_what_is_asked_for(spark, odd_tables):
    few = model.clean_lake_columns(spark, odd_tables, ["date", "state"])
    assert as_bag(few.distinct().collect()) == as_bag(model.clean_lake(spark, odd_tables).select("date", "state").distinct().collect())
    stored = spark.read.parquet(*few.inputFiles())
    assert set(stored.columns) == {"date", "landed_at", "state", "complete"}


@pytest.mark.parametrize("job", [report_jobs.duplicate_feed_rows, report_jobs.latest_revision_snapshot])
def test_rows_are_spread_before_they_are_grouped(spark, small_tables, job):
    # Grouping first would hold a task's whole part of the feed in memory, as nearly all rows differ.
    plan = _final_plan(job(spark, small_tables))
    assert "Aggregate" in plan
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning(") :]


def test_days_of_the_lake_are_stored_once(spark, small_tables):
    days = model.clean_lake_dates(spark, small_tables)
    clean = clean_lake(spark, small_tables)
    assert as_bag(days.distinct().collect()) == as_bag(clean.select("date").distinct().collect())
    assert days.count() < clean.count() / 2


@pytest.mark.parametrize(
    "job", [report_jobs.hotspot_episodes, analysis_jobs.weekly_report_disaggregation, analysis_jobs.cumulative_isotonic_repair]
)
def test_a_location_is_shuffled_once_for_all_its_steps(spark, small_tables, job):
    # Rows found together by the first step need no second shuffle for the steps that follow their days.
    plan = _final_plan(job(spark, small_tables))
    assert plan.count("Exchange hashpartitioning(uid") == 1
