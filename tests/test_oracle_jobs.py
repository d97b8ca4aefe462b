"""Every named job that has a SQL statement of its result matches it, on the table set with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from countyline.plans import analysis_jobs, io_jobs, model_jobs, report_jobs
from tests.conftest import as_bag, run_sql


def _jobs_with_sql(module):
    out = []
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = name[: -len("_SQL")].lower()
            if callable(getattr(module, job, None)):
                out.append(pytest.param(module, job, id=f"{module.__name__.rsplit('.', 1)[-1]}.{job}"))
    return out


CASES = [
    *_jobs_with_sql(model_jobs),
    *_jobs_with_sql(report_jobs),
    *_jobs_with_sql(io_jobs),
    *_jobs_with_sql(analysis_jobs),
]


@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_statement(spark, odd_tables, module, job):
    got = getattr(module, job)(spark, odd_tables)
    expected = run_sql(odd_tables, getattr(module, f"{job.upper()}_SQL"))
    assert as_bag(got.collect()) == as_bag(expected)


def test_flagship_on_smallest_tables(spark, small_tables):
    got = model_jobs.state_daily_report(spark, small_tables)
    assert got.columns == ["state", "date", "new_cases", "new_deaths"]
    assert as_bag(got.collect()) == as_bag(run_sql(small_tables, model_jobs.STATE_DAILY_REPORT_SQL))
