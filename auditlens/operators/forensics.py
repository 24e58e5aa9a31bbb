"""Forensic views of the archive: late filing, repeated deliveries, daily digest
and newly seen behaviour of principals.

All of them are single aggregations (or a projection) over the event frame or
the exploded records, so each scans the archive once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import error_code, identity, principal
from auditlens.functions.times import date_bounds
from auditlens.operators import investigations as inv
from auditlens.sources.archive import log_key_parts


def late_filed_events(ev: DataFrame) -> DataFrame:
    """Events filed under a folder day other than their own event day.

    ``days_late`` is the folder day minus the event day (negative when a
    record was filed early).  Events without a parseable time are skipped.
    """
    _, _, folder_day = log_key_parts(F.col("source_file"))
    rows = ev.where(F.col("event_ts").isNotNull()).select(
        "source_file", "record_index", "eventID", "event_date", folder_day.alias("folder_day")
    )
    late = rows.where(F.col("folder_day").isNotNull() & (F.col("folder_day") != F.col("event_date")))
    return late.withColumn("days_late", F.datediff("folder_day", "event_date").cast("int"))


def duplicate_event_ids(records: DataFrame) -> DataFrame:
    """Event ids carried by more than one record, with copies and files.

    ``identical`` is true when every copy is the same JSON value, whatever
    the key order or spacing: copies are compared through their canonical
    variant form (keys sorted at every level, numbers normalised).
    """
    # Canonical text is compared through a 64-bit hash plus length, taken before
    # the grouping: a task groups a few numbers per copy, never whole records.
    canonical = records.where(F.col("eventID").isNotNull()).select(
        "eventID", "source_file", F.to_json(F.try_parse_json("record")).alias("canonical")
    )
    copies = canonical.select(
        "eventID", "source_file", F.xxhash64("canonical").alias("hash"), F.length("canonical").alias("chars")
    )
    grouped = copies.groupBy("eventID").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        (
            F.min("hash").eqNullSafe(F.max("hash")) & F.min("chars").eqNullSafe(F.max("chars"))
        ).alias("identical"),
    )
    return grouped.where(F.col("copies") > 1)


def security_digest_daily(ev: DataFrame) -> DataFrame:
    """Per event day, how many events each row-level investigation selects."""
    digest = ev.where(F.col("event_ts").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("all_events"),
        F.count_if(F.coalesce(inv.login_or_error(), F.lit(False))).alias("failed_logins"),
        F.count_if(F.coalesce(inv.escalation(), F.lit(False))).alias("privilege_escalation"),
        F.count_if(F.coalesce(inv.creation(), F.lit(False))).alias("resource_creation"),
        F.count_if(F.coalesce(inv.configuration_change(), F.lit(False))).alias("configuration_changes"),
        F.count_if(F.coalesce(inv.exfiltration(), F.lit(False))).alias("data_exfiltration"),
    )
    return digest.orderBy("event_date")


def new_actions_per_principal(ev: DataFrame, recent_start, recent_end=None) -> DataFrame:
    """Actions a principal performed in the recent window but never before it.

    One aggregation per (principal, action) counts recent calls and history
    calls together; pairs with history are dropped.  Map-side partial
    aggregation keeps a very active principal from concentrating raw rows.
    """
    lo, hi = date_bounds(recent_start, recent_end)
    rows = (
        identity(ev)
        .withColumn("principal", principal())
        .where(F.col("principal").isNotNull() & F.col("eventName").isNotNull())
    )
    recent = F.col("event_date").between(F.lit(lo), F.lit(hi))
    history = F.col("event_date") < F.lit(lo)
    grouped = rows.groupBy("principal", "eventName").agg(
        F.count_if(recent).alias("recent_calls"),
        F.min(F.when(recent, F.col("event_ts"))).alias("first_seen"),
        F.count_if(history).alias("__history"),
    )
    return grouped.where((F.col("recent_calls") > 0) & (F.col("__history") == 0)).drop("__history")


# Actions that stop, delete or narrow audit logging.
LOGGING_TAMPER_EVENTS = (
    "StopLogging",
    "DeleteTrail",
    "UpdateTrail",
    "PutEventSelectors",
    "PutInsightSelectors",
    "DeleteEventDataStore",
    "UpdateEventDataStore",
)


def logging_tampering(ev: DataFrame, event_names=LOGGING_TAMPER_EVENTS) -> DataFrame:
    """Defense evasion: events that stop, delete or narrow audit logging.

    Every attempt is kept, successful or not; ``errorCode`` tells which
    failed (top-level or in the response).
    """
    rows = identity(ev).where(F.col("eventName").isin(*event_names))
    return inv.newest_first(
        rows.withColumn("errorCode", error_code())
    ).select(
        "eventTime", "eventName", "eventSource", "userType", "userName", "userArn",
        "sourceIPAddress", "awsRegion", "errorCode", "eventID", "source_file", "record_index",
    )


def root_account_activity(ev: DataFrame) -> DataFrame:
    """Per account and day: actions taken by the account's root identity.

    Root use should be rare; each row counts the events, distinct actions and
    addresses, and the first and last time for one account-day.
    """
    rows = identity(ev).where((F.col("userType") == "Root") & F.col("event_ts").isNotNull())
    grouped = rows.groupBy("recipientAccountId", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("eventName").alias("actions"),
        F.count_distinct("sourceIPAddress").alias("addresses"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )
    return grouped


def cross_account_role_assumptions(ev: DataFrame) -> DataFrame:
    """Successful role assumptions whose role lives in another account.

    The caller's account is the identity's ``accountId`` (else the
    recipient account); the role's account is the fifth field of the
    requested role ARN.  One row per (caller account, principal, role ARN)
    with the number of assumptions and the first and last time.
    """
    from auditlens.functions.identity import record_error_code
    from auditlens.operators.graphs import ASSUME_ROLE_EVENTS

    rows = identity(ev).withColumn("principal", principal())
    role = F.get_json_object(F.col("requestParameters"), "$.roleArn")
    caller = F.coalesce(F.get_json_object(F.col("userIdentity"), "$.accountId"), F.col("recipientAccountId"))
    picked = rows.where(F.col("eventName").isin(*ASSUME_ROLE_EVENTS) & record_error_code().isNull()).select(
        caller.alias("caller_account"),
        "principal",
        role.alias("role_arn"),
        F.split_part(role, F.lit(":"), F.lit(5)).alias("role_account"),
        "event_ts",
    )
    crossing = picked.where(
        F.col("role_arn").isNotNull()
        & (F.col("role_account") != F.lit(""))
        & (F.col("caller_account").isNull() | (F.col("caller_account") != F.col("role_account")))
    )
    return crossing.groupBy("caller_account", "principal", "role_arn", "role_account").agg(
        F.count(F.lit(1)).alias("assumptions"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def error_hotspots(ev: DataFrame, min_errors: int = 5) -> DataFrame:
    """Per principal and action: how often calls fail, and with which codes.

    An error is a top-level ``errorCode`` or one in the response.  Keeps
    pairs with at least ``min_errors`` failures; ``error_share`` is failures
    over calls, and ``access_denied`` counts the AccessDenied family, the
    usual sign of permission probing.
    """
    code = error_code()
    rows = identity(ev).withColumn("principal", principal()).withColumn("__code", code)
    grouped = rows.groupBy("principal", "eventName").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("__code").alias("errors"),
        F.count_if(F.col("__code").contains("AccessDenied") | F.col("__code").contains("UnauthorizedOperation")).alias("access_denied"),
        F.count_distinct("__code").alias("distinct_codes"),
    )
    return grouped.where(F.col("errors") >= min_errors).withColumn(
        "error_share", F.col("errors") / F.col("calls")
    )
