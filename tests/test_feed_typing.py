"""Strict typing of landed text, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from countyline.functions.parse import is_number_or_blank, strict_int
from countyline.operators.feed import (
    annotate_feed,
    project_feed,
    reject_report,
    rejected_rows,
    sorted_out,
    type_feed,
    typed_rows,
)
from countyline.sources import tables
from countyline.streaming.sources import LANDED_SCHEMA
from tests.conftest import as_bag

T0 = dt.datetime(2023, 1, 10, 7, 0)


def feed(spark, rows):
    """Rows of (uid, name, code, state, date, population, cum_cases, cum_deaths, new_cases,
    new_deaths); made up for the test."""
    full = [(r[0], "county", *r[1:], 1, T0) for r in rows]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_dates_must_be_real_days(spark):
    dates = ["2023-01-07", "2023-02-30", "2023-1-5", "2023/01/07", "20230107", "junk", "N/A", "", "  ", None,
             " 2023-01-08\t"]
    df = feed(spark, [(f"u{i}", "A", "1", "S", d, "1", "1", "0", "1", "0") for i, d in enumerate(dates)])
    typed = {r["uid"]: r["date"] for r in type_feed(df).collect()}
    assert typed == {"u0": dt.date(2023, 1, 7), "u10": dt.date(2023, 1, 8)}


def test_numbers_and_codes(spark):
    rows = [
        ("ok", "A", "0400017", "S", "2023-01-01", "12345.0", "12", "1e2", "NaN", "-3"),
        ("sign", "A", "+12", "S", "2023-01-01", "5", "1.5E1", ".5", "5.", "nan"),
        ("comma", "A", "1", "S", "2023-01-01", "1,204", "1", "1", "1", "1"),
        ("exp", "A", "1", "S", "2023-01-01", "1", "12e", "1", "1", "1"),
        ("dash", "A", "1", "S", "2023-01-01", "1", "1", "--", "1", "1"),
        ("code", "A", "N/A", "S", "2023-01-01", "1", "1", "1", "1", "1"),
        ("inf", "A", "1", "S", "2023-01-01", "1", "1", "1", "inf", "1d"),
        ("blank", "A", " ", "S", "2023-01-01", "", None, "1", "1", "1"),
    ]
    typed = {r["uid"]: r for r in type_feed(feed(spark, rows)).collect()}
    assert set(typed) == {"ok", "sign", "blank"}
    ok = typed["ok"]
    assert ok["fips_code"] == 400017 and ok["total_population"] == 12345.0
    assert ok["cumulative_deaths"] == 100.0 and ok["new_cases"] != ok["new_cases"] and ok["new_deaths"] == -3.0
    assert typed["sign"]["fips_code"] == 12 and typed["sign"]["new_cases"] == 5.0
    assert typed["blank"]["fips_code"] is None and typed["blank"]["total_population"] is None
    failed = {r["uid"]: r["failed"] for r in reject_report(feed(spark, rows)).collect()}
    assert failed == {
        "comma": ["total_population"],
        "exp": ["cumulative_cases"],
        "dash": ["cumulative_deaths"],
        "code": ["fips_code"],
        "inf": ["new_cases", "new_deaths"],
    }


def test_text_is_trimmed_not_folded(spark):
    rows = [("u1", "  Doña \"A\", East\t", "1", " Marrowind  ", "2023-01-01", "1", "1", "1", "1", "1"),
            ("u2", "ELM", "1", "\r\nMarrowind", "2023-01-01", "1", "1", "1", "1", "1")]
    typed = {r["uid"]: r for r in type_feed(feed(spark, rows)).collect()}
    assert typed["u1"]["county"] == 'Doña "A", East' and typed["u1"]["state"] == "Marrowind"
    assert typed["u2"]["county"] == "ELM" and typed["u2"]["state"] == "Marrowind"


def test_quarantine_keeps_original_text(spark):
    rows = [("u1", " A ", "x1", "S", " junk ", "1", "1", "1", "1", "1")]
    annotated = annotate_feed(feed(spark, rows)).where("size(failed) > 0").collect()
    assert annotated[0]["location_name"] == " A " and annotated[0]["date"] == " junk "
    assert annotated[0]["failed"] == ["date", "fips_code"]


def test_projection_keeps_text_and_adds_calendar(spark):
    rows = [("u1", "A", "01", "S", " 2023-03-04 ", "1", "1", "1", "1", "1"),
            ("u2", "B", "02", "S", "2023-3-4", "1", "1", "1", "1", "1")]
    out = {r["county"]: r for r in project_feed(feed(spark, rows)).collect()}
    assert (out["A"]["year"], out["A"]["month"], out["A"]["day"]) == (2023, 3, 4)
    assert out["A"]["date"] == " 2023-03-04 " and out["A"]["fips_code"] == "01"
    assert out["B"]["year"] is None and out["B"]["day"] is None


def test_values_are_parsed_without_a_trimmed_copy(spark):
    df = type_feed(feed(spark, [("u1", "A", "1", "S", " 2023-01-01 ", "1", "1", "1", "\t1\r\n", "1")]))
    assert df.first()["new_cases"] == 1.0
    assert "RLIKE(trim(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_accepted_numbers_are_cast_once(spark):
    values = ["7", " 7\t", "\r\n7", "7\u0085", "7\u2028", "7\n\n", "\u0085", " ", "", None, "nan", " NaN ", "inf", "7d", "0x1p3",
              "1e999", "-0", "+.5e-3", "7.", ".", "7\x0b", "7 7", "\u0667", "99999999999"]
    df = feed(spark, [(f"{i}", "A", v if k else "1", "S", "2023-01-01", "1" if k else v, v if not k else "2", "1", "1", "1")
                      for i, v in enumerate(values) for k in (0, 1)])
    typed = type_feed(df)
    assert as_bag(typed.collect()) == as_bag(typed_rows(annotate_feed(df)).collect())
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(new_cases") == 1


def test_numbers_are_told_apart_however_they_are_written(spark):
    written = ["0", "-3", "007", "+5", " 12 ", "1.5", ".5", "1.", ".", "-", "1e3", "1d", "0x1", "inf", "NaN", "9" * 30, "12\x0b", "\x0012", "", " ", None]
    df = spark.createDataFrame([(w,) for w in written], "v string")
    got = {r.v: (r.number, r.code) for r in df.select("v", is_number_or_blank("v").alias("number"), strict_int("v").alias("code")).collect()}
    assert {w for w in written if not got[w][0]} == {".", "-", "1d", "0x1", "inf", "12\x0b", "\x0012"}
    assert {w: code for w, (_, code) in got.items() if code is not None} == {"0": 0, "-3": -3, "007": 7, "+5": 5, " 12 ": 12}


def test_sorted_out_rows_keep_values_or_text(spark, odd_tables):
    # Accepted and rejected rows read the same from a stored batch, which holds no list of failed columns.
    df = tables.case_feed(spark, odd_tables)
    batch, annotated = sorted_out(df), annotate_feed(df)
    assert "failed" not in batch.columns
    assert as_bag(typed_rows(batch).collect()) == as_bag(typed_rows(annotated).collect())
    assert as_bag(rejected_rows(batch).collect()) == as_bag(rejected_rows(annotated).collect())
