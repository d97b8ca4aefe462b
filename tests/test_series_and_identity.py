"""Series repair and identity resolution against brute-force versions, on rows made up for the
test and on the odd table set."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyline.operators import identity, series
from countyline.operators.feed import type_feed
from countyline.operators.revisions import latest_revision_snapshot
from countyline.operators.star import clean_rows, location_dim
from countyline.plans.model import clean_lake
from countyline.sources import tables


def brute_isotonic(y):
    """x_i = max over j <= i of min over k >= i of mean(y_j..y_k)."""
    n = len(y)
    return np.array(
        [max(min(np.mean(y[j : k + 1]) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=12))
def test_isotonic_fit_matches_brute_force(values):
    y = np.array(values, dtype=float)
    assert np.allclose(series.isotonic_fit(y), brute_isotonic(y))


def test_isotonic_repair_job(spark, odd_tables):
    snapshot = latest_revision_snapshot(type_feed(tables.case_feed(spark, odd_tables)))
    got = series.cumulative_isotonic_repair(snapshot)
    sample = [r[0] for r in got.select("uid").distinct().orderBy("uid").collect()]
    rows = got.where(F.col("uid").isin(sample[:: max(1, len(sample) // 8)])).collect()
    by_uid: dict[str, list] = {}
    for r in rows:
        by_uid.setdefault(r["uid"], []).append(r)
    for uid_rows in by_uid.values():
        uid_rows.sort(key=lambda r: r["date"])
        y = np.array([r["cumulative_cases"] for r in uid_rows])
        x = np.array([r["repaired"] for r in uid_rows])
        assert np.all(np.diff(x) >= -1e-9)
        assert np.allclose(x, series.isotonic_fit(y))
        if np.all(np.diff(y) >= 0):
            assert np.allclose(x, y)


def test_split_reports_keep_totals(spark):
    # Made-up reports: daily, then a weekly one, then a negative correction after a gap.
    rows = [
        ("u1", "S", "A", 1, dt.date(2022, 6, 1), 5.0, 0.0),
        ("u1", "S", "A", 1, dt.date(2022, 6, 2), 3.0, 1.0),
        ("u1", "S", "A", 1, dt.date(2022, 6, 9), 20.0, 3.0),
        ("u1", "S", "A", 1, dt.date(2022, 6, 12), -7.0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "uid string, state string, county string, fips_code int, date date, new_cases double, new_deaths double"
    )
    out = series.split_multi_day_reports(df).orderBy("date").collect()
    assert [r["date"] for r in out] == [dt.date(2022, 6, d) for d in range(1, 13)]
    assert sum(r["new_cases"] for r in out if r["report_date"] == dt.date(2022, 6, 9)) == 20.0
    assert sum(r["new_cases"] for r in out if r["report_date"] == dt.date(2022, 6, 12)) == -7.0
    assert all(float(r["new_cases"]).is_integer() for r in out)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(-30, 400), min_size=1, max_size=40))
def test_backlog_spread_is_non_negative_and_keeps_totals(values):
    y = np.array(values, dtype=float)
    spread, adjustment, kinds = series.spread_backlog(y)
    assert np.all(spread >= -1e-9)
    assert np.allclose(spread - y, adjustment)
    # Totals are kept unless a correction exceeds everything before it.
    if all(sum(values[: i + 1]) >= 0 for i in range(len(values))):
        assert abs(spread.sum() - y.sum()) < 1e-6


def brute_groups(members):
    """Union-find over all pairs of members under the two linking rules."""
    parent = {m["location_key"]: m["location_key"] for m in members}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in itertools.combinations(members, 2):
        same_code = a["state"] == b["state"] and a["fips_code"] == b["fips_code"]
        same_name = (
            a["state"] == b["state"]
            and a["total_population"] == b["total_population"]
            and a["county"].lower() == b["county"].lower()
        )
        if same_code or same_name:
            ra, rb = find(a["location_key"]), find(b["location_key"])
            parent[max(ra, rb)] = min(ra, rb)
    return {k: find(k) for k in parent}


def test_identity_groups_match_brute_force(spark, odd_tables):
    members = location_dim(clean_lake(spark, odd_tables))
    got = {r["location_key"]: (r["identity_key"], r["members"]) for r in identity.resolve_identities(members).collect()}
    expected = brute_groups(members.collect())
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {k: (root, sizes[root]) for k, root in expected.items()}


def test_identity_chains(spark):
    # Made-up members: 1-2 share a code, 2-3 share name and population, 4 stands alone.
    rows = [
        (1, "S", "Elm", 10, 100.0),
        (2, "S", "ELM TOWN", 10, 200.0),
        (3, "S", "elm town", 11, 200.0),
        (4, "T", "Elm", 10, 100.0),
    ]
    df = spark.createDataFrame(rows, "location_key int, state string, county string, fips_code int, total_population double")
    got = {r["location_key"]: (r["identity_key"], r["members"]) for r in identity.resolve_identities(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_clean_snapshot_rows_have_no_missing_values(spark, odd_tables):
    snapshot = latest_revision_snapshot(type_feed(tables.case_feed(spark, odd_tables)))
    clean = clean_rows(snapshot)
    assert clean.where(F.isnan("new_cases") | F.col("fips_code").isNull()).count() == 0
