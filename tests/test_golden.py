"""Two refreshes of a small warehouse through real files, then a rerun that changes nothing.

The snapshots are made up for the test: the first crosses a year boundary and has a county
name shared by two states, a negative correction and a row with no code or population; the
second revises a row, delivers a late row and adds a day on which a new county sorts first.
"""

from __future__ import annotations

import datetime as dt

from countyline.plans.warehouse import refresh_warehouse
from countyline.session import fresh_path
from countyline.sources.lake import read_lake
from countyline.streaming.sources import LANDED_SCHEMA
from tests.conftest import as_bag

HEADER = "uid,location_name,fips_code,state,date,total_population,cumulative_cases,cumulative_deaths,new_cases,new_deaths"

SNAPSHOT_1 = """\
u1,Birch,01003,Northland,2021-12-31,20000,10,1,10,1
u2,Cedar,01005,Northland,2021-12-31,50000,4,0,4,0
u3,Birch,02001,Southland,2021-12-31,10000,7,0,7,0
u1,Birch,01003,Northland,2022-01-01,20000,15,1,5,0
u2,Cedar,01005,Northland,2022-01-01,50000,3,1,-1,1
u9,Unassigned,,Northland,2022-01-01,,6,0,6,0"""

SNAPSHOT_2 = SNAPSHOT_1.replace(
    "u1,Birch,01003,Northland,2022-01-01,20000,15,1,5,0",
    "u1,Birch,01003,Northland,2022-01-01,20000,17,1,7,0",
) + """
u3,Birch,02001,Southland,2022-01-01,10000,9,0,2,0
u0,Alder,01001,Northland,2022-01-02,5000,2,0,2,0
u1,Birch,01003,Northland,2022-01-02,20000,20,2,3.0,1.0
u2,Cedar,01005,Northland,2022-01-02,50000,11,1,8,0
u3,Birch,02001,Southland,2022-01-02,10000,10,1,1,1"""


def landed(spark, text: str, delivery_id: int, landed_at: dt.datetime):
    names = HEADER.split(",")
    rows = []
    for line in text.splitlines():
        values = dict(zip(names, [v if v != "" else None for v in line.split(",")]))
        row = [values.get(c) if c != "location_type" else "county" for c in LANDED_SCHEMA.fieldNames()[:11]]
        rows.append((*row, delivery_id, landed_at))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


EXPECTED_LOCATIONS = [
    (1, "Northland", "Alder", 1001, 5000.0),
    (2, "Northland", "Birch", 1003, 20000.0),
    (3, "Northland", "Cedar", 1005, 50000.0),
    (4, "Southland", "Birch", 2001, 10000.0),
]
EXPECTED_DATES = [
    (1, dt.date(2021, 12, 31), 2021, 12, 31),
    (2, dt.date(2022, 1, 1), 2022, 1, 1),
    (3, dt.date(2022, 1, 2), 2022, 1, 2),
]
EXPECTED_FACT = [
    (1, 3, 2.0, 0.0, 2.0, 0.0),
    (2, 1, 10.0, 1.0, 10.0, 1.0),
    (2, 2, 15.0, 1.0, 5.0, 0.0),
    (2, 3, 20.0, 2.0, 3.0, 1.0),
    (3, 1, 4.0, 0.0, 4.0, 0.0),
    (3, 2, 3.0, 1.0, -1.0, 1.0),
    (3, 3, 11.0, 1.0, 8.0, 0.0),
    (4, 1, 7.0, 0.0, 7.0, 0.0),
    (4, 3, 10.0, 1.0, 1.0, 1.0),
]
EXPECTED_REPORT = [
    ("Northland", dt.date(2021, 12, 31), 14.0, 1.0),
    ("Northland", dt.date(2022, 1, 1), 4.0, 1.0),
    ("Northland", dt.date(2022, 1, 2), 13.0, 1.0),
    ("Southland", dt.date(2021, 12, 31), 7.0, 0.0),
    ("Southland", dt.date(2022, 1, 2), 1.0, 1.0),
]


def test_two_refreshes_and_a_rerun(spark):
    roots = {k: fresh_path(spark, k) for k in ["lake", "quarantine", "warehouse", "export"]}

    def refresh(df):
        return refresh_warehouse(
            spark, df, roots["lake"], roots["quarantine"], roots["warehouse"], roots["export"]
        )

    first = refresh(landed(spark, SNAPSHOT_1, 1, dt.datetime(2022, 1, 2, 7, 0)))
    assert read_lake(spark, roots["lake"]).count() == 6
    assert first.read("dw.daily_fact").count() == 5
    assert first.read("dw.location_dim").count() == 3
    assert as_bag(first.read("dw.location_dim").collect()) == as_bag(
        [(1, "Northland", "Birch", 1003, 20000.0), (2, "Northland", "Cedar", 1005, 50000.0),
         (3, "Southland", "Birch", 2001, 10000.0)]
    )
    assert first.read("report.state_daily_new").count() == 3

    second = refresh(landed(spark, SNAPSHOT_2, 2, dt.datetime(2022, 1, 3, 7, 0)))
    assert read_lake(spark, roots["lake"]).count() == 10
    assert as_bag(second.read("dw.location_dim").collect()) == as_bag(EXPECTED_LOCATIONS)
    assert as_bag(second.read("dw.date_dim").collect()) == as_bag(EXPECTED_DATES)
    assert as_bag(second.read("dw.daily_fact").collect()) == as_bag(EXPECTED_FACT)
    assert as_bag(second.read("report.state_daily_new").collect()) == as_bag(EXPECTED_REPORT)
    commits = second.current()

    third = refresh(landed(spark, SNAPSHOT_2, 3, dt.datetime(2022, 1, 3, 9, 0)))
    assert read_lake(spark, roots["lake"]).count() == 10
    assert third.current() == commits
