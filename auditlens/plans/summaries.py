"""Daily summaries kept beside an ingested event table.

A stored summary notes which files its day had in the event table.  Files there
are never changed, only added or replaced, so a day whose files are still the
same has a valid summary.  A reader takes these and summarises all other days
from their events: answers are exact whether or not the summaries were
refreshed after the last ingest, and also after one that was stopped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.times import date_bounds
from auditlens.operators.daily import SUMMARY_SCHEMA, summarise_days
from auditlens.plans.ingest import in_days, read_events
from auditlens.session import path_exists

STORED_SCHEMA = f"{SUMMARY_SCHEMA}, day_files long"


def summaries_path(events: str) -> str:
    return events.rstrip("/") + "_daily"


def _in_range(start, end) -> Column:
    if start is None:
        return F.lit(True)
    low, high = date_bounds(start, end)
    return F.col("event_date").between(F.lit(low), F.lit(high))


def _day_files(spark: SparkSession, events: str, start, end) -> dict[date | None, int]:
    """A hash of the names of each day's files; only the listing is read, not the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(events)
    if "event_date" not in files.columns:
        return {}  # a table without rows has no days
    named = files.select(F.col("event_date").cast("date"), F.substring_index("path", "/", -1).alias("name")).where(_in_range(start, end))
    # One row a day, whatever the number of files.
    return dict(tuple(row) for row in named.groupBy("event_date").agg(F.expr("bit_xor(xxhash64(name))")).collect())


def _valid_days(spark: SparkSession, events: str, now: dict[date | None, int], start, end) -> set:
    if not path_exists(spark, summaries_path(events)):
        return set()
    stored = spark.read.schema(STORED_SCHEMA).parquet(summaries_path(events)).where(_in_range(start, end))
    return {day for day, files in stored.select("event_date", "day_files").distinct().collect() if now.get(day) == files}


def refresh_summaries(spark: SparkSession, events: str) -> int:
    """Summarise the days of the event table that changed since the last refresh; returns their number."""
    now = _day_files(spark, events, None, None)
    changed = set(now) - _valid_days(spark, events, now, None, None)
    if changed:
        files = spark.createDataFrame([(day, now[day]) for day in changed], "day date, day_files long")
        days = summarise_days(read_events(spark, events, search=True).where(in_days(changed)))
        stamped = days.join(files, days["event_date"].eqNullSafe(files["day"])).drop("day")
        stamped.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "event_date"
        ).parquet(summaries_path(events))
    return len(changed)


def daily_summaries(spark: SparkSession, events: str, start=None, end=None) -> DataFrame:
    """Summaries of the event table's days from ``start`` to ``end``, or of all days and undated events without a start.

    See :func:`auditlens.operators.daily.summarise_days` for the rows.  Days
    without a valid stored summary are summarised from their events.
    """
    now = _day_files(spark, events, start, end)
    valid = _valid_days(spark, events, now, start, end)
    stored = spark.read.schema(STORED_SCHEMA).parquet(summaries_path(events)).where(in_days(valid)).drop("day_files") if valid else None
    others = set(now) - valid
    if stored is not None and not others:
        return stored
    summarised = summarise_days(read_events(spark, events, search=True).where(in_days(others)))
    return summarised if stored is None else stored.unionByName(summarised)
