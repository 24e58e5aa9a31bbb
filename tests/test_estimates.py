"""Estimates and forecasts on hand-made files and events."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F

from auditlens.operators import approx, behaviour, profiling
from auditlens.schema import EVENT_SCHEMA
from auditlens.sources.decode import decode_envelopes


def _files(spark, counts):
    rows = [(f"k{n:03}", gzip.compress(json.dumps({"Records": [{}] * count}).encode())) for n, count in enumerate(counts)]
    return spark.createDataFrame(rows, "key string, content binary")


def test_event_count_estimate_is_exact_in_whole_numbers(spark):
    files = _files(spark, [5, 5, 5, 4, 4] + [0] * 95)
    assert profiling.event_count_estimate(files).first()["estimated_events"] == 460


def test_decoding_is_planned_without_running_a_job(spark):
    files = _files(spark, [1]).repartition(3)
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        decode_envelopes(files)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _events(spark, rows):
    names = [field.name for field in EVENT_SCHEMA]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], EVENT_SCHEMA)


def test_estimated_distinct_counts_include_empty_strings(spark):
    ev = _events(spark, [{"eventName": ""}, {"eventName": "Get"}, {"eventName": None}])
    assert approx.approx_overview(ev).first()["unique_events"] == 2


def test_forecast_counts_events_without_a_service(spark):
    at = dt.datetime(2026, 3, 1, 10, 5)
    ev = _events(spark, [{"event_ts": at}, {"event_ts": at}, {"event_ts": at, "eventSource": "s"}])
    found = behaviour.hourly_volume_forecast(ev).where(F.col("eventSource").isNull()).collect()
    assert [row["events"] for row in found] == [2]


def test_a_far_event_time_adds_a_week_of_silent_hours(spark):
    first, far = dt.datetime(2026, 3, 1, 10), dt.datetime(9036, 3, 1, 9)
    ev = _events(spark, [{"event_ts": first, "eventSource": "s"}, {"event_ts": far, "eventSource": "s"}])
    rows = {row["hour"]: row for row in behaviour.hourly_volume_forecast(ev).collect()}
    assert set(rows) == {far, *(first + dt.timedelta(hours=h) for h in range(7 * 24 + 1))}
    next_day, latest = rows[first + dt.timedelta(days=1)], rows[first + dt.timedelta(days=7)]
    assert (next_day["events"], next_day["forecast"], next_day["history"], next_day["flag"]) == (0, 1.0, 1, "gap")
    assert (latest["forecast"], latest["history"], latest["flag"]) == (1 / 7, 7, "normal")
    assert (rows[far]["events"], rows[far]["forecast"], rows[far]["history"]) == (1, 0.0, 7)


def test_top_addresses_without_events(spark):
    assert approx.approx_top_addresses(_events(spark, [])).collect() == []
    assert approx.approx_top_addresses(_events(spark, [{"eventName": "Get"}])).collect() == []


def test_records_keep_the_text_of_their_numbers(spark):
    numbers = ["0.12345678901234567890123", "1e999", "-0", "1.50", "123456789012345678901234567890", "7"]
    record = '{"n":[' + ",".join(numbers) + '],"s":"1.50"}'
    surrogate = '{"n":1.50,"s":"\\ud800"}'
    for text in (record, surrogate):
        content = gzip.compress(('{"Records": [' + text + "]}").encode())
        files = spark.createDataFrame([("k", content)], "key string, content binary")
        assert decode_envelopes(files).first()["records"] == [text]
