"""What a streamed batch keeps in memory, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from countyline.schemas import FEED_TEXT_COLUMNS
from countyline.session import fresh_path
from countyline.streaming import jobs
from countyline.streaming.sources import LANDED_SCHEMA, landed_stream


def test_a_batch_keeps_the_text_of_rejected_rows_only(spark, monkeypatch):
    landed, lake, quarantine, checkpoint = (fresh_path(spark, n) for n in ("landing", "lake", "quarantine", "checkpoint"))
    at = dt.datetime(2023, 1, 10, 7, 0)
    rows = [("good", "county", "Elm", "1", "S", "2023-01-09", "9", "1", "0", "1", "0", 1, at),
            ("bad", "county", "Oak", "2", "S", "no day", "9", "1", "0", "1", "0", 1, at)]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(landed)
    kept = []
    rejected_rows = jobs.rejected_rows

    def seen(annotated):
        kept.extend(annotated.select("t_uid", *FEED_TEXT_COLUMNS).collect())
        return rejected_rows(annotated)

    monkeypatch.setattr(jobs, "rejected_rows", seen)
    jobs.stream_ingest(spark, landed_stream(spark, landed), lake, quarantine, checkpoint).awaitTermination()
    assert {r[0]: tuple(r[1:]) for r in kept} == {"good": (None,) * 11, "bad": rows[1][:11]}
    assert [r["county"] for r in jobs.read_stream_lake(spark, lake).collect()] == ["Elm"]
    assert [r["date"] for r in spark.read.parquet(quarantine).collect()] == ["no day"]
