"""Daily summaries: each day's distinct calls, users and addresses, with counts.

A summary grows with what is distinct in a day, not with how often it happens,
so it is much smaller than the events of a busy day, but not of a quiet one.
It keeps the distinct values themselves, so summaries of any days can be
put together and still give exact distinct counts.  The functions below answer
from summaries what their namesakes in ``analyses`` and ``investigations``
answer from events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import identity
from auditlens.operators.analyses import ranked

SUMMARY_SCHEMA = (
    "event_date date, part string, event_hour int, eventSource string, eventName string, userType string, "
    "userName string, sourceIPAddress string, events long, first_event timestamp_ntz, last_event timestamp_ntz"
)
# What each part groups a day's events by.
PARTS = {
    "calls": ["event_hour", "eventSource", "eventName"],
    "users": ["userType", "userName", "eventSource", "eventName"],
    "addresses": ["sourceIPAddress"],
}


def summarise_days(ev: DataFrame) -> DataFrame:
    """Counts and first and last time of each day's groups, for every part of ``PARTS``, in one pass.

    Every event counts once in each part, and a null value is a group of its
    own.  Events without a parseable time form the summary of the null day.
    """
    rows = identity(ev).withColumn("event_hour", F.hour("event_ts").cast("int"))
    columns = ["event_date", *dict.fromkeys(name for part in PARTS.values() for name in part)]
    # A column that only one part has tells the parts from each other.
    part = F.when(F.grouping("event_hour") == 0, "calls").when(F.grouping("userType") == 0, "users").otherwise("addresses")
    found = rows.groupingSets([["event_date", *part] for part in PARTS.values()], *columns).agg(
        part.alias("part"), F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"),
    )
    return found.select(*[field.split()[0] for field in SUMMARY_SCHEMA.split(", ")])


def overview(days: DataFrame) -> DataFrame:
    """One row: events, distinct services, actions and addresses, first and last time."""
    # Columns that a row's part doesn't have are null, which distinct counts leave out.
    return days.where("part IN ('calls', 'addresses')").agg(
        F.coalesce(F.sum(F.when(F.col("part") == "calls", F.col("events"))), F.lit(0)).alias("total_events"),
        F.count_distinct("eventSource").alias("unique_services"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("sourceIPAddress").alias("unique_ips"),
        F.min("first_event").alias("earliest_event"),
        F.max("last_event").alias("latest_event"),
    )


def top_services(days: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` services with most events (NULL service is a group)."""
    grouped = days.where("part = 'calls'").groupBy("eventSource").agg(
        F.sum("events").alias("event_count"), F.count_distinct("eventName").alias("unique_events")
    )
    top = ranked(grouped, n, F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())
    return top.select("rank", "eventSource", "event_count", "unique_events")


def hourly_timeline(days: DataFrame) -> DataFrame:
    """Events and distinct services per UTC hour that has events."""
    return days.where("part = 'calls' AND event_hour IS NOT NULL").groupBy("event_date", "event_hour").agg(
        F.sum("events").alias("event_count"), F.count_distinct("eventSource").alias("unique_services")
    ).orderBy("event_date", "event_hour")


def top_identities(days: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active (type, name) identities; nameless identities kept."""
    grouped = days.where("part = 'users' AND userType IS NOT NULL").groupBy(
        F.col("userType").alias("user_type"), F.col("userName").alias("user_name")
    ).agg(F.sum("events").alias("activity_count"), F.count_distinct("eventName").alias("unique_actions"))
    top = ranked(
        grouped, n, F.col("activity_count").desc(), F.col("user_type").asc_nulls_last(), F.col("user_name").asc_nulls_last()
    )
    return top.select("rank", "user_type", "user_name", "activity_count", "unique_actions")


def service_usage(days: DataFrame) -> DataFrame:
    """Per service, events, distinct actions and users, first and last time."""
    return days.where("part = 'users'").groupBy("eventSource").agg(
        F.sum("events").alias("event_count"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("userName").alias("unique_users"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    ).orderBy(F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())
