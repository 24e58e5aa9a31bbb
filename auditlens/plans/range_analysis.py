"""The standard analyses of one date range, as one table of sections."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.times import date_bounds
from auditlens.operators import analyses, profiling
from auditlens.operators.investigations import escalation, unusual_api_calls
from auditlens.session import cut_lineage
from auditlens.sources.events import date_range_filter

log = logging.getLogger(__name__)

# What the sections read; nothing else of the events is kept.
_COLUMNS = ["eventSource", "eventName", "sourceIPAddress", "userIdentity", "event_ts", "event_date"]


def _section(rows: DataFrame, name: str, item: Column | None = None, detail: Column | None = None,
             value: Column | None = None, variety: Column | None = None) -> DataFrame:
    def column(given: Column | None, kind: str, alias: str) -> Column:
        return (F.lit(None) if given is None else given).cast(kind).alias(alias)

    return rows.select(
        F.lit(name).alias("section"), column(item, "string", "item"), column(detail, "string", "detail"),
        column(value, "bigint", "value"), column(variety, "bigint", "variety"),
    )


def range_analysis(ev: DataFrame, inventory: DataFrame, start, end=None) -> DataFrame:
    """``section, item, detail, value, variety`` for one range of days, both ends included.

    Sections: ``coverage`` (status per day), ``overview`` (events, services,
    actions, addresses), ``top_service``, ``unusual_call``,
    ``privilege_escalation`` (events), ``hour`` and ``top_identity``.  Days
    without processed files are logged as a warning and stay in the range.  A
    reversed range raises ``ValueError``.
    """
    lo, hi = date_bounds(start, end)
    coverage = cut_lineage(profiling.date_coverage(inventory, lo, hi))
    gaps = [str(row["day"]) for row in coverage.where("status != 'processed'").orderBy("day").collect()]
    if gaps:
        log.warning("no processed files for %s", ", ".join(gaps))

    # The range's events are decoded once for all sections.
    rows = cut_lineage(date_range_filter(ev, lo, hi).select(*_COLUMNS))
    totals = {"events": "total_events", "services": "unique_services", "actions": "unique_events", "addresses": "unique_ips"}
    overview = analyses.overview(rows).select(
        F.explode(F.array(*[F.struct(F.lit(item).alias("item"), F.col(total).alias("value")) for item, total in totals.items()])).alias("t")
    )
    sections = [
        _section(coverage, "coverage", F.col("day"), F.col("status")),
        _section(overview, "overview", F.col("t.item"), value=F.col("t.value")),
        _section(analyses.top_services(rows), "top_service", F.col("eventSource"), None, F.col("event_count"), F.col("unique_events")),
        _section(unusual_api_calls(rows), "unusual_call", F.col("eventName"), None, F.col("call_count"), F.col("unique_ips")),
        _section(rows.agg(F.count_if(escalation()).alias("n")), "privilege_escalation", value=F.col("n")),
        _section(analyses.hourly_timeline(rows), "hour", F.col("event_date"), F.format_string("%02d", "event_hour"),
                 F.col("event_count"), F.col("unique_services")),
        _section(analyses.top_identities(rows), "top_identity", F.col("user_type"), F.col("user_name"),
                 F.col("activity_count"), F.col("unique_actions")),
    ]
    result = sections[0]
    for section in sections[1:]:
        result = result.unionByName(section)
    return result
