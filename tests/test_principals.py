"""Sessions, permissions, denied bursts, sign-ins, unique events and the range analysis against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import json
from fractions import Fraction

import pytest

import brute
from conftest import data_dir
from auditlens.operators import principals as U
from auditlens.schema import EVENT_SCHEMA
from auditlens.sources.archive import bucket_folder

FOLDERS = ["sf0.01", "odd"]


@functools.lru_cache(maxsize=None)
def model(folder: str, name: str = "log_files"):
    return brute.events(brute.table(data_dir(folder), name))


def error(e):
    return e["topErrorCode"] if e["topErrorCode"] is not None else e["errorCode"]


def result(df, *key):
    rows = [r.asDict() for r in df.collect()]
    out = {tuple(r.pop(k) for k in key): r for r in rows}
    assert len(out) == len(rows)
    return out


def sessions(events, gap=dt.timedelta(minutes=30)):
    out = {}
    acting = [e for e in events if e["principal"] is not None and e["event_ts"] is not None]
    for who, own in brute.group(acting, lambda e: e["principal"]).items():
        runs = []
        for e in sorted(own, key=lambda e: e["event_ts"]):
            if not runs or e["event_ts"] - runs[-1][-1]["event_ts"] > gap:
                runs.append([])
            runs[-1].append(e)
        for run in runs:
            out[who, run[0]["event_ts"]] = {
                "session_end": run[-1]["event_ts"], "events": len(run), "actions": brute.distinct_nonnull(run, "eventName"),
                "addresses": brute.distinct_nonnull(run, "sourceIPAddress"), "errors": sum(error(e) is not None for e in run),
            }
    return out


def event_frame(spark, events):
    rows = []
    for n, (who, ts, code) in enumerate(events):
        row = dict.fromkeys(EVENT_SCHEMA.names)
        row |= {"userIdentity": json.dumps({"type": "IAMUser", "arn": who}), "event_ts": ts, "eventName": "A",
                "raw_record": json.dumps({"errorCode": code}), "source_file": "f", "record_index": n}
        rows.append(tuple(row[name] for name in EVENT_SCHEMA.names))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    start = dt.datetime(2026, 3, 1, 23, 50)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, seconds=1)]
    got = result(U.activity_sessions(event_frame(spark, [("u", t, None) for t in times])), "principal", "session_start")
    assert {key: row["events"] for key, row in got.items()} == {("u", times[0]): 2, ("u", times[2]): 1}


def bursts(events):
    hours = collections.defaultdict(lambda: [0, 0])
    for e in events:
        if e["principal"] is not None and e["event_ts"] is not None:
            count = hours[e["principal"], e["event_ts"].replace(minute=0, second=0)]
            count[0] += 1
            count[1] += any(word in (error(e) or "") for word in ("AccessDenied", "UnauthorizedOperation"))
    want, past = {}, collections.defaultdict(lambda: [0, 0])
    for (who, hour), (n, denied) in sorted(hours.items()):
        before = past[who]
        base = Fraction(before[1], before[0]) if before[0] else None
        if denied >= 2 and (base is None or Fraction(denied, n) > 3 * base):
            want[who, hour] = {"events": n, "denied": denied, "denied_share": denied / n,
                               "baseline_share": None if base is None else before[1] / before[0]}
        past[who] = [before[0] + n, before[1] + denied]
    return want


def test_three_times_the_baseline_is_no_burst(spark):
    hour = dt.datetime(2026, 3, 1, 5)
    # Made-up calls: 1 of 6 denied, then 2 of 4 (exactly three times as many) for one user, 3 of 4 for the other.
    events = []
    for who, later in (("even", 2), ("jump", 3)):
        events += [(who, hour, "AccessDenied" if n < 1 else None) for n in range(6)]
        events += [(who, hour + dt.timedelta(hours=1, minutes=n), "AccessDenied" if n < later else None) for n in range(4)]
    assert set(result(U.access_denied_bursts(event_frame(spark, events)), "principal", "hour")) == {("jump", hour + dt.timedelta(hours=1))}


def test_a_bucket_may_be_an_arn():
    assert bucket_folder("arn:aws:s3:::audit-logs") == "s3a://audit-logs"
    assert bucket_folder("s3a://audit-logs/2026") == "s3a://audit-logs/2026"
