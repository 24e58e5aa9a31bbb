"""The ten named investigations, grouped by category.

Each takes an event frame and returns a DataFrame with the investigation's
columns in order.  Row-level investigations sort newest first (timeline
reconstruction oldest first) with NULL times last and ties broken by
``eventID`` and then by the record's position, so output order is stable.
Name lists and thresholds are parameters whose defaults are the standard
values.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import identity, response_error_code

# Role assumptions and policy writes that can raise privileges.
ESCALATION_EVENTS = (
    "AssumeRole",
    "AssumeRoleWithSAML",
    "AssumeRoleWithWebIdentity",
    "AttachUserPolicy",
    "AttachRolePolicy",
    "PutUserPolicy",
    "PutRolePolicy",
)
# Reads and downloads that can move data out.
EXFILTRATION_EVENTS = (
    "GetObject",
    "CopyObject",
    "DownloadDBLogFilePortion",
    "GetQueryResults",
    "GetQueryExecution",
)
# Case-sensitive action-name fragments.
LOGIN_FRAGMENTS = ("Login", "Auth")
CREATION_FRAGMENTS = ("Create", "Launch", "Run")
CHANGE_FRAGMENTS = ("Update", "Modify", "Put", "Set")


def _contains_any(col: Column, fragments) -> Column:
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | col.contains(frag)
    return cond


def _sortable(ev: DataFrame) -> DataFrame:
    # A global sort samples its input to pick range boundaries.  Hashing the
    # selected rows first means the sampler reads that shuffle's output
    # instead of running the archive decode a second time.
    return ev.repartition("source_file", "record_index")


def newest_first(ev: DataFrame) -> DataFrame:
    """Newest event time first, NULL times last, ties by event id and position."""
    return _sortable(ev).orderBy(
        F.col("event_ts").desc_nulls_last(),
        F.col("eventID").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("record_index").asc(),
    )


def oldest_first(ev: DataFrame) -> DataFrame:
    """Oldest event time first, NULL times last, ties by event id and position."""
    return _sortable(ev).orderBy(
        F.col("event_ts").asc_nulls_last(),
        F.col("eventID").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("record_index").asc(),
    )


# Selections, shared with the daily digest and the streaming alerts.
def login_or_error() -> Column:
    """Sign-in or authentication activity, or a response carrying an error code.

    Successful logins match, and so does any action whose response holds an
    ``errorCode``; a top-level ``errorCode`` is not consulted.
    """
    return _contains_any(F.col("eventName"), LOGIN_FRAGMENTS) | response_error_code().isNotNull()


def escalation() -> Column:
    return F.col("eventName").isin(*ESCALATION_EVENTS)


def creation() -> Column:
    return _contains_any(F.col("eventName"), CREATION_FRAGMENTS)


def configuration_change() -> Column:
    return _contains_any(F.col("eventName"), CHANGE_FRAGMENTS)


def exfiltration() -> Column:
    return F.col("eventName").isin(*EXFILTRATION_EVENTS)


_KEY = ["source_file", "record_index"]


def failed_logins(ev: DataFrame) -> DataFrame:
    """Security: sign-in and authentication events, plus any error response."""
    rows = identity(ev).where(login_or_error()).withColumn("errorCode", response_error_code())
    return newest_first(rows).select(
        "eventTime", "sourceIPAddress", "userAgent", "userType", "userName",
        "eventName", "errorCode", "eventID", *_KEY,
    )


def privilege_escalation(ev: DataFrame, event_names=ESCALATION_EVENTS) -> DataFrame:
    """Security: role assumptions and policy attachments or inline policy writes."""
    rows = identity(ev).where(F.col("eventName").isin(*event_names))
    return newest_first(rows).select(
        "eventTime", "eventName", "userType", "userName", "sourceIPAddress",
        "requestParameters", "eventID", *_KEY,
    )


def unusual_api_calls(ev: DataFrame, below: int = 5) -> DataFrame:
    """Security: actions called fewer than ``below`` times (NULL is a group)."""
    grouped = (
        identity(ev)
        .groupBy("eventName")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.count_distinct("sourceIPAddress").alias("unique_ips"),
            F.count_distinct("userName").alias("unique_users"),
        )
        .where(F.col("call_count") < below)
    )
    return grouped.orderBy(F.col("call_count").asc(), F.col("eventName").asc_nulls_last())


def resource_creation(ev: DataFrame) -> DataFrame:
    """Operations: events that create, launch or run resources."""
    rows = identity(ev).where(creation())
    return newest_first(rows).select(
        "eventTime", "eventName", "eventSource", "userName", "awsRegion",
        "requestParameters", "eventID", *_KEY,
    )


def service_usage(ev: DataFrame) -> DataFrame:
    """Operations: per service, events, distinct actions and users, first and last time."""
    grouped = identity(ev).groupBy("eventSource").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("userName").alias("unique_users"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )
    return grouped.orderBy(F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())


def configuration_changes(ev: DataFrame) -> DataFrame:
    """Operations: events that update, modify, put or set configuration."""
    rows = identity(ev).where(configuration_change())
    return newest_first(rows).select(
        "eventTime", "eventName", "eventSource", "userName", "sourceIPAddress",
        "requestParameters", "eventID", *_KEY,
    )


def timeline_reconstruction(
    ev: DataFrame, ip_address: str | None = None, username: str | None = None
) -> DataFrame:
    """Incident response: every event from one address or by one user name, oldest first.

    Both values are bound as literals and compared exactly; an omitted one
    matches nothing.
    """
    rows = identity(ev)
    cond = F.lit(False)
    if ip_address is not None:
        cond = cond | (F.col("sourceIPAddress") == F.lit(ip_address))
    if username is not None:
        cond = cond | (F.col("userName") == F.lit(username))
    return oldest_first(rows.where(cond)).select(
        "eventTime", "eventName", "eventSource", "userName", "sourceIPAddress",
        "userAgent", "requestID", "eventID", *_KEY,
    )


def user_activity(ev: DataFrame) -> DataFrame:
    """Incident response: totals per named user and identity type."""
    grouped = (
        identity(ev)
        .where(F.col("userName").isNotNull())
        .groupBy("userName", "userType")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("eventName").alias("unique_events"),
            F.count_distinct("sourceIPAddress").alias("unique_ips"),
            F.min("event_ts").alias("first_activity"),
            F.max("event_ts").alias("last_activity"),
        )
    )
    return grouped.orderBy(
        F.col("total_events").desc(),
        F.col("userName").asc_nulls_last(),
        F.col("userType").asc_nulls_last(),
    )


def anomalous_behavior(ev: DataFrame, events_over: int = 100, regions_over: int = 2) -> DataFrame:
    """Threat hunting: addresses with heavy volume or activity across many regions.

    Counts are exact (the region threshold sits on a distinct count, so an
    approximation could move addresses across it).  NULL is a group.
    """
    grouped = (
        identity(ev)
        .groupBy("sourceIPAddress")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("eventName").alias("unique_events"),
            F.count_distinct("userName").alias("unique_users"),
            F.count_distinct("awsRegion").alias("regions_accessed"),
        )
        .where((F.col("event_count") > events_over) | (F.col("regions_accessed") > regions_over))
    )
    return grouped.orderBy(F.col("event_count").desc(), F.col("sourceIPAddress").asc_nulls_last())


def data_exfiltration(ev: DataFrame, event_names=EXFILTRATION_EVENTS) -> DataFrame:
    """Threat hunting: reads and downloads that can move data out."""
    rows = identity(ev).where(F.col("eventName").isin(*event_names))
    return newest_first(rows).select(
        "eventTime", "eventName", "userName", "sourceIPAddress", "requestParameters",
        "eventID", *_KEY,
    )


@dataclass(frozen=True)
class Investigation:
    name: str
    description: str
    category: str
    run: Callable[..., DataFrame]


CATALOG: dict[str, Investigation] = {
    inv.name: inv
    for inv in [
        Investigation("failed_logins", "Sign-in and authentication events, and error responses", "security", failed_logins),
        Investigation("privilege_escalation", "Role assumptions and policy writes", "security", privilege_escalation),
        Investigation("unusual_api_calls", "Rarely called API actions", "security", unusual_api_calls),
        Investigation("resource_creation", "Create, launch and run actions", "operations", resource_creation),
        Investigation("service_usage", "Events, actions and users per service", "operations", service_usage),
        Investigation("configuration_changes", "Update, modify, put and set actions", "operations", configuration_changes),
        Investigation("timeline_reconstruction", "Events of one address or user, oldest first", "incident_response", timeline_reconstruction),
        Investigation("user_activity", "Activity totals per named user", "incident_response", user_activity),
        Investigation("anomalous_behavior", "Addresses with heavy or widespread activity", "threat_hunting", anomalous_behavior),
        Investigation("data_exfiltration", "Reads and downloads that can move data out", "threat_hunting", data_exfiltration),
    ]
}


def get_investigation(name: str) -> Investigation | None:
    """The named investigation, or None for an unknown name."""
    return CATALOG.get(name)


def list_investigations() -> list[str]:
    return sorted(CATALOG)


def investigations_by_category(category: str) -> list[Investigation]:
    return [inv for inv in CATALOG.values() if inv.category == category]
