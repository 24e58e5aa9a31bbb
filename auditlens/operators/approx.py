"""Bounded-memory estimates for very large archives.

Distinct counts use mergeable HLL sketches (exact while a sketch is still in
its small list mode), quantiles use Spark's approximate percentile with a
fixed accuracy, and heavy hitters use its frequent-items sketch.  Exact event
counts stay exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import identity
from auditlens.functions.times import epoch_seconds_ntz

# log2 of the HLL register count: 2^14 registers give ~0.8% standard error.
HLL_LG_K = 14


def _approx_distinct(col: str) -> Column:
    # The sketch skips empty strings, so every value gets a prefix.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), HLL_LG_K)).cast("bigint")


def approx_service_usage(ev: DataFrame) -> DataFrame:
    """Per service: exact events, estimated distinct actions and users."""
    grouped = identity(ev).groupBy("eventSource").agg(
        F.count(F.lit(1)).alias("event_count"),
        _approx_distinct("eventName").alias("unique_events"),
        _approx_distinct("userName").alias("unique_users"),
    )
    return grouped.orderBy(F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())


def approx_overview(ev: DataFrame) -> DataFrame:
    """Exact events and time span; estimated distinct services, actions, addresses."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        _approx_distinct("eventSource").alias("unique_services"),
        _approx_distinct("eventName").alias("unique_events"),
        _approx_distinct("sourceIPAddress").alias("unique_ips"),
        F.min("event_ts").alias("earliest_event"),
        F.max("event_ts").alias("latest_event"),
    )


def approx_top_addresses(ev: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses holding more than ``share`` of all addressed events.

    One aggregation builds frequent-item sketches on the map side and merges
    them.  They track enough items that an estimate is off by less than
    ``error`` times the number of events.  Reported addresses have an estimate
    of at least three quarters of ``share``, so every true heavy hitter
    appears and none below half the share can.
    """
    # The sketch is off by at most 3.5 events in as many as it tracks; fewer
    # than 2 / share addresses can reach the cut.
    tracked, most = math.ceil(3.5 / error), math.ceil(2 / share)
    found = ev.where(F.col("sourceIPAddress").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(sourceIPAddress, {most}, {tracked})").alias("top"),
    )
    return (
        found.select("total", F.inline("top").alias("sourceIPAddress", "event_count"))
        .where(F.col("event_count") >= F.col("total") * F.lit(share * 0.75))
        .select("sourceIPAddress", "event_count")
        .orderBy(F.col("event_count").desc(), "sourceIPAddress")
    )


def approx_delivery_lag_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: events and approximate p50/p90/p99 of delivery lag in seconds.

    ``ev`` carries each event's file landing time as ``last_modified`` (see
    ``events(files, keep=("last_modified",))``); the lag is that minus the
    event time.  ``accuracy`` bounds the rank error at 1/accuracy of each
    region's events.
    """
    rows = ev.where(F.col("event_ts").isNotNull())
    lag = (F.unix_seconds("last_modified") - epoch_seconds_ntz("event_ts")).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("awsRegion").agg(F.count(F.lit(1)).alias("events"), q.alias("__q"))
    return grouped.select(
        "awsRegion", "events",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    ).orderBy(F.col("awsRegion").asc_nulls_last())
