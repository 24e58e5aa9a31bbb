"""Overview and drill-down analyses over the event frame.

Overview analyses (counts, top services, hourly timeline, top identities)
take an event frame already limited to a date range.  Drill-downs select the
events of one access key or one role; their summaries are aggregations over
the drill-down rows, and the combined investigations compute every section in
a single grouping-sets aggregation so the archive is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import identity
from auditlens.operators.investigations import newest_first


def _in_range(start, end) -> Column:
    from auditlens.functions.times import date_bounds

    lo, hi = date_bounds(start, end)
    return F.coalesce(F.col("event_date").between(F.lit(lo), F.lit(hi)), F.lit(False))


def ranked(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based ``rank`` column.

    The sort and limit run as one top-k operator; the rank window only sees
    the ``n`` surviving rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def event_count(ev: DataFrame, start, end=None) -> DataFrame:
    """``range_events`` (event day in range) and ``all_events`` in one pass."""
    return ev.agg(
        F.count_if(_in_range(start, end)).alias("range_events"),
        F.count(F.lit(1)).alias("all_events"),
    )


def overview(ev: DataFrame) -> DataFrame:
    """One row: events, distinct services, actions and addresses, first and last time."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("eventSource").alias("unique_services"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("sourceIPAddress").alias("unique_ips"),
        F.min("event_ts").alias("earliest_event"),
        F.max("event_ts").alias("latest_event"),
    )


def top_services(ev: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` services with most events (NULL service is a group)."""
    grouped = ev.groupBy("eventSource").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("eventName").alias("unique_events"),
    )
    top = ranked(grouped, n, F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())
    return top.select("rank", "eventSource", "event_count", "unique_events")


def hourly_timeline(ev: DataFrame) -> DataFrame:
    """Events and distinct services per UTC hour that has events."""
    grouped = (
        ev.where(F.col("event_ts").isNotNull())
        .groupBy("event_date", F.hour("event_ts").cast("int").alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("eventSource").alias("unique_services"),
        )
    )
    return grouped.orderBy("event_date", "event_hour")


def top_identities(ev: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active (type, name) identities; nameless identities kept."""
    grouped = (
        identity(ev)
        .where(F.col("userType").isNotNull())
        .groupBy(F.col("userType").alias("user_type"), F.col("userName").alias("user_name"))
        .agg(
            F.count(F.lit(1)).alias("activity_count"),
            F.count_distinct("eventName").alias("unique_actions"),
        )
    )
    top = ranked(
        grouped,
        n,
        F.col("activity_count").desc(),
        F.col("user_type").asc_nulls_last(),
        F.col("user_name").asc_nulls_last(),
    )
    return top.select("rank", "user_type", "user_name", "activity_count", "unique_actions")


def _role_match(role_name: str) -> Column:
    # Literal substring tests: '%' and '_' in a role name are plain characters.
    role = F.lit(role_name)
    hit = (
        F.coalesce(F.col("userName").contains(role), F.lit(False))
        | F.coalesce(F.col("roleName").contains(role), F.lit(False))
        | F.coalesce(F.col("userArn").contains(role), F.lit(False))
    )
    return hit


def key_rows(ev: DataFrame, access_key_id: str) -> DataFrame:
    """Drill-down rows of one access key: events it signed, with identity columns."""
    return identity(ev).where(F.col("accessKeyId") == F.lit(access_key_id))


def role_rows(ev: DataFrame, role_name: str) -> DataFrame:
    """Drill-down rows of one role: its name is a literal substring of the
    user name, the issuing role's name or the ARN."""
    return identity(ev).where(_role_match(role_name))


def access_key_presence(ev: DataFrame, access_key_id: str) -> DataFrame:
    """Over all dates: events signed with the key, first and last time (0, NULL, NULL if none)."""
    return key_rows(ev, access_key_id).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_ts").alias("earliest_event"),
        F.max("event_ts").alias("latest_event"),
    )


def access_key_activity(ev: DataFrame, access_key_id: str) -> DataFrame:
    """Every event signed with one access key, newest first."""
    return newest_first(key_rows(ev, access_key_id)).select(
        "eventTime", "eventName", "eventSource", "sourceIPAddress", "userAgent",
        "accessKeyId", "userType", "userName", "awsRegion", "requestParameters",
        "eventID", "source_file", "record_index",
    )


def role_activity(ev: DataFrame, role_name: str) -> DataFrame:
    """Every event of a role, matched in the user name, issuing role or ARN, newest first."""
    return newest_first(role_rows(ev, role_name)).select(
        "eventTime", "eventName", "eventSource", "sourceIPAddress", "userAgent",
        "userType", "userName", "roleName", "userArn", "awsRegion",
        "requestParameters", "eventID", "source_file", "record_index",
    )


def activity_summary(activity: DataFrame) -> DataFrame:
    """Count, first and last time, distinct services, actions and addresses."""
    return activity.agg(
        F.count(F.lit(1)).alias("events"),
        F.min(_ts(activity)).alias("first_seen"),
        F.max(_ts(activity)).alias("last_seen"),
        F.count_distinct("eventSource").alias("services"),
        F.count_distinct("eventName").alias("actions"),
        F.count_distinct("sourceIPAddress").alias("addresses"),
    )


def _ts(activity: DataFrame) -> Column:
    if "event_ts" in activity.columns:
        return F.col("event_ts")
    from auditlens.functions.times import parse_event_time

    return parse_event_time("eventTime")


def top_actions(activity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL actions."""
    counts = (
        activity.where(F.col("eventName").isNotNull())
        .groupBy("eventName")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    top = ranked(counts, n, F.col("event_count").desc(), F.col("eventName").asc())
    return top.select("rank", "eventName", "event_count")


def source_ip_breakdown(activity: DataFrame) -> DataFrame:
    """Events per non-NULL source address, no limit."""
    counts = (
        activity.where(F.col("sourceIPAddress").isNotNull())
        .groupBy("sourceIPAddress")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return counts.orderBy(F.col("event_count").desc(), F.col("sourceIPAddress").asc())


def user_type_breakdown(activity: DataFrame) -> DataFrame:
    """Events per non-NULL identity type."""
    counts = (
        activity.where(F.col("userType").isNotNull())
        .groupBy("userType")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return counts.orderBy(F.col("event_count").desc(), F.col("userType").asc())


_SECTION_SCHEMA = ["section", "item", "value", "first_seen", "last_seen"]


def _sectioned(matched: DataFrame, in_range: Column, breakdowns: dict[str, str],
               presence: bool, top_n: int) -> DataFrame:
    """Every section of a drill-down from one grouping-sets aggregation.

    ``matched`` holds the drill-down's events; ``in_range`` marks those in the
    analysed range.  The empty grouping set yields the summary (and, when
    asked, the all-dates presence); one grouping set per breakdown column
    yields its per-item counts.  Each aggregated row is then exploded into
    its section rows, so the archive is scanned once and shuffled once, and
    the top-action cut is a window over aggregated rows only.
    """
    cols = list(breakdowns.values())
    needed = sorted(set(cols) | {"event_ts", "eventSource", "eventName", "sourceIPAddress"})
    rows = matched.select(*needed, in_range.alias("__in"), F.lit(False).alias("__anchor"))
    # One all-NULL anchor row guarantees the summary (and presence) rows even
    # when nothing matches; it is excluded from every count.
    anchor = rows.sparkSession.range(1).select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in needed],
        F.lit(False).alias("__in"), F.lit(True).alias("__anchor"),
    )
    rows = rows.unionByName(anchor)
    ts_in = F.when(F.col("__in"), F.col("event_ts"))
    sets = [[]] + [[c] for c in cols]
    agg = rows.groupingSets(sets, *cols).agg(
        F.grouping_id().alias("__gid"),
        F.count_if(~F.col("__anchor")).alias("__all"),
        F.min("event_ts").alias("__all_first"),
        F.max("event_ts").alias("__all_last"),
        F.count_if(F.col("__in")).alias("__n"),
        F.min(ts_in).alias("__first"),
        F.max(ts_in).alias("__last"),
        F.count_distinct(F.when(F.col("__in"), F.col("eventSource"))).alias("__services"),
        F.count_distinct(F.when(F.col("__in"), F.col("eventName"))).alias("__actions"),
        F.count_distinct(F.when(F.col("__in"), F.col("sourceIPAddress"))).alias("__addresses"),
    )

    def entry(section, item, value, first, last):
        return F.struct(
            F.lit(section).alias("section"), item.cast("string").alias("item"),
            value.cast("bigint").alias("value"), first.alias("first_seen"), last.alias("last_seen"),
        )

    full_gid = (1 << len(cols)) - 1
    total_entries = []
    if presence:
        total_entries.append(entry("presence", F.lit(None), F.col("__all"), F.col("__all_first"), F.col("__all_last")))
    for name, src in [("events", "__n"), ("services", "__services"),
                      ("actions", "__actions"), ("addresses", "__addresses")]:
        total_entries.append(entry("summary", F.lit(name), F.col(src), F.col("__first"), F.col("__last")))
    choice = F.when(F.col("__gid") == full_gid, F.array(*total_entries))
    for pos, (section, col) in enumerate(breakdowns.items()):
        # grouping_id has a 0 bit for the column grouped on, 1 bits elsewhere.
        gid = full_gid & ~(1 << (len(cols) - 1 - pos))
        keep = F.col(col).isNotNull() & (F.col("__n") > 0)
        item = entry(section, F.col(col), F.col("__n"), F.col("__first"), F.col("__last"))
        choice = choice.when((F.col("__gid") == gid) & keep, F.array(item))
    out = agg.select(F.explode(choice).alias("e")).select("e.*")
    # Only actions are ranked; every other row is a window of its own, however many addresses there are.
    own = F.when(F.col("section") != "top_action", F.col("item"))
    by_count = Window.partitionBy("section", own).orderBy(F.col("value").desc(), F.col("item").asc())
    ranked = out.withColumn("__rank", F.when(F.col("section") == "top_action", F.row_number().over(by_count)))
    return ranked.where(F.col("__rank").isNull() | (F.col("__rank") <= top_n)).select(*_SECTION_SCHEMA)


def access_key_investigation(ev: DataFrame, access_key_id: str, start, end=None,
                             top_n: int = 10) -> DataFrame:
    """Presence over all dates, plus summary, top actions and addresses in range."""
    matched = key_rows(ev, access_key_id)
    return _sectioned(
        matched, _in_range(start, end),
        {"top_action": "eventName", "source_ip": "sourceIPAddress"},
        presence=True, top_n=top_n,
    )


def role_investigation(ev: DataFrame, role_name: str, start, end=None,
                       top_n: int = 10) -> DataFrame:
    """Summary, top actions, addresses and identity types of a role's events in range."""
    from auditlens.sources.events import date_range_filter

    matched = date_range_filter(role_rows(ev, role_name), start, end)
    return _sectioned(
        matched, F.lit(True),
        {"top_action": "eventName", "source_ip": "sourceIPAddress", "user_type": "userType"},
        presence=False, top_n=top_n,
    )
