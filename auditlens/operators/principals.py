"""What each principal does over time: sessions, permissions in use, and bursts of denied calls.

A busy principal may send a large share of all events, so events are summed
per principal and short stretch of time before anything is put in order.  A
window then holds at most one row per principal and stretch of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import error_code, identity, principal
from auditlens.functions.times import epoch_seconds_ntz
from auditlens.session import cut_lineage


def _acting(ev: DataFrame) -> DataFrame:
    rows = identity(ev).withColumns({"principal": principal(), "error": error_code()})
    return rows.where(F.col("principal").isNotNull())


def activity_sessions(ev: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each principal's activity, split where it was silent for more than ``gap_minutes``.

    One row per session with its first and last time, events, distinct actions
    and addresses, and errors.  Events without a parseable time are skipped.

    Events in the same stretch of ``gap_minutes`` always share a session, so
    only these stretches are compared with the ones before them.
    """
    calls = cut_lineage(
        _acting(ev).where(F.col("event_ts").isNotNull())
        .withColumn("stretch", F.floor(epoch_seconds_ntz("event_ts") / (gap_minutes * 60)))
        .groupBy("principal", "stretch", "eventName", "sourceIPAddress")
        .agg(
            F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
            F.count(F.lit(1)).alias("events"), F.count("error").alias("errors"),
        )
    )
    in_order = Window.partitionBy("principal").orderBy("stretch")
    silence_ends = F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    stretches = (
        calls.groupBy("principal", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(F.coalesce(F.col("first") > silence_ends, F.lit(True)), F.col("first")))
        .select("principal", "stretch", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return calls.join(stretches, ["principal", "stretch"]).groupBy("principal", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.count_distinct("eventName").alias("actions"),
        F.count_distinct("sourceIPAddress").alias("addresses"),
        F.sum("errors").alias("errors"),
    )


def used_permissions(ev: DataFrame) -> DataFrame:
    """The actions each principal called with success, per service, to cut its policies down to.

    ``actions`` lists them in order; a service has a fixed set of action
    names, which bounds the list.  Events without a time count as well.
    """
    used = _acting(ev).where("error IS NULL AND eventSource IS NOT NULL AND eventName IS NOT NULL")
    per_action = used.groupBy("principal", "eventSource", "eventName").agg(
        F.count(F.lit(1)).alias("calls"), F.max("event_ts").alias("last_used")
    )
    return per_action.groupBy("principal", "eventSource").agg(
        F.array_sort(F.collect_list("eventName")).alias("actions"),
        F.sum("calls").alias("calls"),
        F.max("last_used").alias("last_used"),
    )


def access_denied_bursts(ev: DataFrame, min_denied: int = 2, times_baseline: int = 3) -> DataFrame:
    """Hours in which a principal's share of denied calls jumps above its own baseline.

    The baseline is the share over all the principal's earlier hours (NULL in
    its first hour).  An hour is reported with at least ``min_denied`` denied
    calls and a share above ``times_baseline`` times the baseline, compared as
    exact fractions, or without a baseline.
    """
    hour = F.col("event_ts") - F.make_dt_interval(mins=F.minute("event_ts"), secs=F.second("event_ts"))
    denied = F.col("error").contains("AccessDenied") | F.col("error").contains("UnauthorizedOperation")
    hours = (
        _acting(ev).where(F.col("event_ts").isNotNull())
        .groupBy("principal", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(denied).alias("denied"))
    )
    earlier = Window.partitionBy("principal").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    compared = hours.withColumns({"past_events": F.sum("events").over(earlier), "past_denied": F.sum("denied").over(earlier)})
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("events", "denied", "past_events", "past_denied")}
    jumps = exact["denied"] * exact["past_events"] > times_baseline * exact["past_denied"] * exact["events"]
    return compared.where((F.col("denied") >= min_denied) & (F.col("past_events").isNull() | jumps)).select(
        "principal", "hour", "events", "denied",
        (F.col("denied") / F.col("events")).alias("denied_share"),
        (F.col("past_denied") / F.col("past_events")).alias("baseline_share"),
    )


def console_login_without_mfa(ev: DataFrame) -> DataFrame:
    """Console sign-ins made without multi-factor authentication, per account, user and day.

    Counts all of them, the successful ones and their distinct addresses.
    Only an explicit ``MFAUsed: "No"`` counts; undated sign-ins have a NULL day.
    """
    rows = identity(ev).where(
        (F.col("eventName") == "ConsoleLogin")
        & (F.get_json_object("raw_record", "$.additionalEventData.MFAUsed") == "No")
    )
    success = F.get_json_object("raw_record", "$.responseElements.ConsoleLogin") == "Success"
    return rows.groupBy(
        F.col("recipientAccountId").alias("account"), F.coalesce("userName", "userArn").alias("identity"), "event_date"
    ).agg(
        F.count(F.lit(1)).alias("sign_ins"),
        F.count_if(success).alias("successful"),
        F.count_distinct("sourceIPAddress").alias("addresses"),
    )
