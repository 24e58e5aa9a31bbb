"""Ingest, resume, incremental ingest and the report and CSV writers."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from auditlens.operators import analyses as A
from auditlens.plans import ingest as I
from auditlens.schema import EVENT_COLUMNS
from auditlens.sources import events as E

START, MIDDLE, END = "2026-03-01", "2026-03-14", "2026-03-28"


def tables(spark, folder="sf0.01"):
    path = data_dir(folder)
    return spark.read.parquet(f"{path}/log_objects.parquet"), spark.read.parquet(f"{path}/log_files.parquet")


def expected_keys(folder="sf0.01", lo=dt.date(2026, 3, 1), hi=dt.date(2026, 3, 28)):
    files = brute.table(data_dir(folder), "log_files")
    objects = brute.table(data_dir(folder), "log_objects")
    outcomes = brute.outcomes(objects, files)
    ok = {k for k, v in outcomes.items() if v is None and (d := brute.folder_day(k)) and lo <= d <= hi}
    return sorted((e["source_file"], e["record_index"]) for e in brute.events([f for f in files if f["key"] in ok]))


def table_keys(spark, dest):
    rows = spark.read.parquet(dest).select("source_file", "record_index").collect()
    return sorted((r[0], r[1]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_is_idempotent(spark, scratch, folder):
    objects, files = tables(spark, folder)
    dest = os.path.join(scratch, "events")
    status = I.ingest_archive(objects, files, dest, START, END, status_path=os.path.join(scratch, "status"),
                              report_path=os.path.join(scratch, "report"))
    want = expected_keys(folder)
    assert table_keys(spark, dest) == want
    I.ingest_archive(objects, files, dest, START, END)
    assert table_keys(spark, dest) == want
    # One status row per distinct manifest key in range, with the stage flags.
    st = spark.read.parquet(os.path.join(scratch, "status"))
    assert st.count() == st.select("key").distinct().count() == status.count()
    assert set(st.columns) >= {"key", "landed", "size_ok", "decompressed", "json_valid", "folder_day"}
    report = json.loads(open(glob.glob(os.path.join(scratch, "report", "part-*.json"))[0]).read())
    assert set(report) == {"timestamp", "validation_result", "summary"}
    assert report["summary"]["total_files_processed"] == status.count()
    assert report["validation_result"]["validated_json_files"] == status.where("json_valid").count()
    failed = spark.read.parquet(os.path.join(scratch, "report") + "_failed_files")
    assert failed.count() == status.where(F.col("stage").isNotNull()).count()


@pytest.mark.parametrize("middle", ["2026-03-14", "2026-03-21"])
def test_split_runs_equal_one_run(spark, scratch, middle):
    # Splitting at the 21st puts events without a parseable time (the NULL
    # partition) on both sides of the split.
    objects, files = tables(spark)
    dest = os.path.join(scratch, "events")
    I.ingest_archive(objects, files, dest, START, middle)
    assert table_keys(spark, dest) == expected_keys(hi=dt.date.fromisoformat(middle))
    nxt = (dt.date.fromisoformat(middle) + dt.timedelta(days=1)).isoformat()
    I.ingest_archive(objects, files, dest, nxt, END)
    assert table_keys(spark, dest) == expected_keys()


def test_resume_after_interruption(spark, scratch):
    objects, files = tables(spark)
    dest = os.path.join(scratch, "events")
    I.ingest_archive(objects, files, dest, START, MIDDLE)
    table = spark.read.parquet(dest).select(*EVENT_COLUMNS)
    first = table.select("source_file").orderBy("source_file").first()[0]
    copy = table.where(F.col("source_file") == first)
    # A second copy of one file's rows, and rows filed under a key whose
    # content is not valid, as a crashed run could leave behind.
    bad = I.decode_envelopes(files).where("status != 'ok'").orderBy("key").first()["key"]
    copy.unionByName(copy.withColumn("source_file", F.lit(bad))).write.mode("append").partitionBy(
        "event_date").parquet(dest)
    day = sorted(d for d in os.listdir(dest) if d.startswith("event_date="))[0]
    os.makedirs(os.path.join(dest, day, "_temporary", "0"))
    with open(os.path.join(dest, day, "_temporary", "0", "part-0.parquet"), "wb") as fh:
        fh.write(b"half")
    I.resume_ingest(objects, files, dest, START, END)
    assert table_keys(spark, dest) == expected_keys()


def test_incremental_ingest_upserts(spark, scratch):
    path = data_dir("sf0.01")
    files = spark.read.parquet(f"{path}/log_files.parquet")
    inventory = spark.read.parquet(f"{path}/zone_inventory.parquet")
    dest = os.path.join(scratch, "events")
    I.ingest_new_files(files, inventory, dest, status_path=os.path.join(scratch, "status"))
    once = table_keys(spark, dest)
    I.ingest_new_files(files, inventory, dest)
    assert table_keys(spark, dest) == once
    assert len(once) == len(set(once))
    inv = {r["key"] for r in brute.table(path, "zone_inventory")}

    def processed(k):
        base = k[: -len(".json.gz")]
        return f"processed/{base}.json.json" in inv or f"processed/{base}.json" in inv

    raw = brute.table(path, "log_files")
    want = sorted((e["source_file"], e["record_index"]) for e in brute.events([f for f in raw if not processed(f["key"])]))
    assert once == want


def test_typed_table_created_only_when_absent(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_{os.getpid()} LOCATION '{scratch}/db'")
    name = f"t_{os.getpid()}.typed"
    rec = {"eventTime": "2026-03-02T00:00:00Z", "eventName": "A"}
    content = gzip.compress(json.dumps({"Records": [rec]}).encode())
    files = spark.createDataFrame([("k", len(content), dt.datetime(2026, 3, 2), content)],
                                  "key string, size bigint, last_modified timestamp, content binary")
    E.typed_events(E.events(files), name)
    E.typed_events(E.events(files.withColumn("key", F.lit("other"))), name)
    rows = spark.table(name).collect()
    assert [(r["source_file"], r["eventTime"]) for r in rows] == [("k", dt.datetime(2026, 3, 2))]
    assert dict(spark.table(name).dtypes)["eventTime"] == "timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_load_events_from_processed_table(spark, scratch, folder):
    objects, files = tables(spark, folder)
    dest = os.path.join(scratch, "events")
    I.ingest_archive(objects, files, dest, START, END)
    ev = E.load_events(spark, "2026-03-02", "2026-03-03", processed=dest)
    plan = ev._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert ev.where(~F.col("event_date").between("2026-03-02", "2026-03-03")).count() == 0
    with pytest.raises(FileNotFoundError):
        E.load_events(spark, "2026-03-02", processed=os.path.join(scratch, "absent"))


def _event_file(records):
    return gzip.compress(json.dumps({"Records": records}).encode())


def _log_key(account, day, name):
    # Made-up accounts and files.
    return f"AWSLogs/{account}/CloudTrail/us-east-1/{day.replace('-', '/')}/{account}_CloudTrail_us-east-1_{name}.json.gz"


def _landed(spark, rows):
    now = dt.datetime(2026, 3, 9)
    files = spark.createDataFrame([(k, len(c), now, c) for k, c in rows], "key string, size long, last_modified timestamp, content binary")
    return files, files.select("key", "size", F.lit('"x"').alias("etag"), "last_modified")


def _ids(spark, dest):
    return sorted(r["eventID"] for r in I.read_events(spark, dest).collect())


def test_ingest_restarts_after_any_stop_and_keeps_other_files(spark, scratch, monkeypatch):
    first = _log_key("111111111111", "2026-03-01", "a")
    other = _log_key("222222222222", "2026-03-01", "b")
    event = {"eventTime": "2026-03-01T10:00:00Z", "eventName": "ListThings"}
    dest, status = os.path.join(scratch, "events"), os.path.join(scratch, "status")
    os.makedirs(os.path.join(dest, "_temporary", "0"))  # what a stopped first write leaves
    both, listing = _landed(spark, [(first, _event_file([event | {"eventID": "a1"}])), (other, _event_file([event | {"eventID": "b1"}]))])
    I.ingest_archive(listing.where(F.col("key") == first), both, dest, "2026-03-01", status_path=status)
    before = set(glob.glob(f"{dest}/event_date=*/*.parquet"))
    I.ingest_archive(listing.where(F.col("key") == other), both, dest, "2026-03-01", status_path=status)
    assert _ids(spark, dest) == ["a1", "b1"]
    assert before <= set(glob.glob(f"{dest}/event_date=*/*.parquet"))  # new files are appended
    assert spark.read.parquet(status).count() == 2

    # Stopped in the middle of the swap: the day is gone, and the next run brings it back.
    again, _ = _landed(spark, [(first, _event_file([event | {"eventID": "a2"}]))])
    write = I._write_events

    def stopped(rows, path, mode, dynamic=False):
        if dynamic:
            for file in glob.glob(f"{dest}/event_date=2026-03-01/*.parquet"):
                os.remove(file)
            raise RuntimeError("stopped")
        write(rows, path, mode, dynamic)

    monkeypatch.setattr(I, "_write_events", stopped)
    events = I.events_of_valid_files(again)
    with pytest.raises(RuntimeError):
        I.merge_by_source_file(events, again.select("key"), dest)
    monkeypatch.undo()
    I.merge_by_source_file(events, again.select("key"), dest)
    assert _ids(spark, dest) == ["a2", "b1"]

    # A file that became invalid loses its rows, also when it was alone on its day.
    I.merge_by_source_file(events.limit(0), both.select("key"), dest)
    assert _ids(spark, dest) == []


def test_empty_range_gives_an_empty_table(spark, scratch):
    files, listing = _landed(spark, [(_log_key("111111111111", "2026-03-01", "a"), _event_file([]))])
    dest = os.path.join(scratch, "events")
    I.ingest_archive(listing, files, dest, "2027-01-01")
    assert _ids(spark, dest) == []


def test_merge_reads_only_the_touched_days(spark, scratch):
    event = {"eventTime": "2026-03-01T10:00:00Z", "eventID": "a1"}
    files, listing = _landed(spark, [(_log_key("111111111111", "2026-03-01", "a"), _event_file([event]))])
    dest = os.path.join(scratch, "events")
    I.ingest_archive(listing, files, dest, "2026-03-01")
    plan = I.read_events(spark, dest).where(I.in_days({dt.date(2026, 3, 2), None}))
    filters = plan._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert "event_date" in filters.split("]")[0]


def test_stop_while_the_index_is_built_leaves_no_duplicates(spark, scratch, monkeypatch):
    # A table that another job wrote has no index yet, and the merge stops in the index's first write.
    event = {"eventTime": "2026-03-01T10:00:00Z", "eventID": "a1"}
    files, _ = _landed(spark, [(_log_key("111111111111", "2026-03-01", "a"), _event_file([event]))])
    events, dest = I.events_of_valid_files(files), os.path.join(scratch, "events")
    I.write_unique_events(events, dest)
    record = I._record_files

    def stopped(rows, index, mode="append"):
        os.makedirs(os.path.join(index, "_temporary", "0"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "_record_files", stopped)
    with pytest.raises(RuntimeError):
        I.merge_by_source_file(events, files.select("key"), dest)
    monkeypatch.setattr(I, "_record_files", record)
    for _ in range(2):
        I.merge_by_source_file(events, files.select("key"), dest)
        assert _ids(spark, dest) == ["a1"]


def test_stop_in_the_first_write_leaves_no_duplicates(spark, scratch, monkeypatch):
    event = {"eventTime": "2026-03-01T10:00:00Z"}
    files, _ = _landed(spark, [(_log_key("111111111111", "2026-03-01", n), _event_file([event | {"eventID": n}])) for n in "ab"])
    events, dest, write = I.events_of_valid_files(files), os.path.join(scratch, "events"), I._write_events

    def stopped(rows, path, mode, dynamic=False):
        write(rows.where("eventID = 'a'"), path, mode, dynamic)
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "_write_events", stopped)
    with pytest.raises(RuntimeError):
        I.merge_by_source_file(events, files.select("key"), dest)
    monkeypatch.undo()
    I.merge_by_source_file(events, files.select("key"), dest)
    assert _ids(spark, dest) == ["a", "b"]


def _rows_scanned(df):
    """Rows that the scans of a query handed on, after it has run."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), 0
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    waiting = [plan]
    while waiting:
        node = waiting.pop()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            found += node.metrics().apply("numOutputRows").value()
        if hasattr(node, "plan") and "QueryStage" in node.getClass().getSimpleName():
            waiting.append(node.plan())
        children = node.children()
        waiting += [children.apply(k) for k in range(children.length())]
    return found


def test_decoded_records_stay_in_place_when_rejected_files_are_dropped(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(I, "merge_by_source_file", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        I.ingest_archive(*tables(spark), os.path.join(scratch, "events"), START, END)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_copies_are_reduced_without_the_fields_of_their_records(spark):
    _, files = tables(spark)
    plan = I.deduplicate_events(I.events_of_valid_files(files))._jdf.queryExecution().executedPlan().toString()
    reduced = [line for line in plan.splitlines() if "min_by(" in line]
    assert reduced and not any("userAgent" in line for line in reduced)


def test_a_resumed_ingest_rewrites_only_days_that_differ(spark, scratch):
    objects, files = tables(spark)
    dest = os.path.join(scratch, "events")
    I.ingest_archive(objects, files, dest, START, MIDDLE)
    want = table_keys(spark, dest)
    clean = set(glob.glob(f"{dest}/event_date=*/part-*"))
    # One event is in the table twice, as a stopped run may leave it.
    again = spark.read.parquet(dest).select(*EVENT_COLUMNS).where("event_date = '2026-03-05'").limit(1)
    again.write.mode("append").partitionBy("event_date").parquet(dest)
    I.resume_ingest(objects, files, dest, START, MIDDLE)
    assert table_keys(spark, dest) == want
    rewritten = {os.path.basename(os.path.dirname(path)) for path in clean if not os.path.exists(path)}
    assert rewritten == {"event_date=2026-03-05"}
