"""The latest-revision stream stopped while it replaces a month, then started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from countyline.operators.feed import type_feed
from countyline.operators.revisions import restated_state_report, winning_version
from countyline.session import file_system, fresh_path
from countyline.streaming import jobs
from countyline.streaming.sources import landed_stream
from tests.conftest import as_bag
from tests.test_golden import SNAPSHOT_1, SNAPSHOT_2, landed


JANUARY = "\n".join(line for line in SNAPSHOT_1.splitlines() if "2022-01" in line)


@pytest.mark.parametrize("stored", [SNAPSHOT_1, JANUARY], ids=["two months", "one month"])
def test_a_stop_during_a_replacement_loses_nothing(spark, monkeypatch, stored):
    landing, table, totals, checkpoint = (fresh_path(spark, k) for k in ("landing", "latest", "totals", "checkpoint"))
    files = [landed(spark, stored, 1, dt.datetime(2022, 1, 2, 7)), landed(spark, SNAPSHOT_2.splitlines()[-1], 2, dt.datetime(2022, 1, 3, 7))]

    def catch_up():
        jobs.stream_latest(spark, landed_stream(spark, landing), table, checkpoint, totals).awaitTermination()

    def stop(*_):
        # What a stopped replacement leaves: the old folder is gone and the new one not yet there.
        system, month = file_system(spark, f"{table}/year=2022/month=1")
        system.delete(month, True)
        raise OSError("stopped")

    files[0].coalesce(1).write.parquet(f"{landing}/1")
    catch_up()
    files[1].coalesce(1).write.parquet(f"{landing}/2")
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_overwrite_partitions", stop)
        with pytest.raises(StreamingQueryException):
            catch_up()
    catch_up()

    want = winning_version(type_feed(files[0].unionByName(files[1])))
    assert as_bag(jobs.read_latest_table(spark, table).collect()) == as_bag(want.select(*jobs.TYPED_SCHEMA.fieldNames()).collect())
    assert as_bag(jobs.read_totals_table(spark, totals).collect()) == as_bag(restated_state_report(want).collect())
