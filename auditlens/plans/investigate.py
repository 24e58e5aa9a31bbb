"""Named investigations over a chosen date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlens.operators.investigations import get_investigation, list_investigations
from auditlens.sources.events import date_range_filter


def run_investigation(ev: DataFrame, name: str, start=None, end=None, open_ended: bool = False,
                      **params) -> DataFrame:
    """Run the named investigation with the date range applied *before* it.

    Filtering first means grouped investigations (service usage, unusual
    calls, anomalous addresses) count only events in range, and on a table
    partitioned by ``event_date`` the range prunes partitions.  Without a
    start every event is used.  Unknown names raise ``KeyError`` listing the
    known ones.
    """
    inv = get_investigation(name)
    if inv is None:
        raise KeyError(f"unknown investigation {name!r}; known: {', '.join(list_investigations())}")
    if start is not None:
        ev = date_range_filter(ev, start, end, open_ended=open_ended)
    return inv.run(ev, **params)
