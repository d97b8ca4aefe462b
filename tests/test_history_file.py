"""One CSV file of a whole history, and the order of rows inside lake files.  All rows are made up."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from countyline.operators.feed import type_feed, with_calendar
from countyline.session import fresh_path
from countyline.sources.lake import write_by_month
from countyline.sources.tables import case_feed

HEADER = "\ufeffstate, location_name ,uid,extra\n"


def test_month_files_are_in_date_order(spark, small_tables):
    root = fresh_path(spark, "months")
    write_by_month(with_calendar(type_feed(case_feed(spark, small_tables).repartition(5))), root)
    files = glob.glob(f"{root.removeprefix('file:')}/*/*/*.parquet")
    assert len(files) > 12
    for file in files:
        dates = pq.ParquetFile(file).read(["date"]).column("date").to_pylist()
        assert dates == sorted(dates)
