"""Structured Streaming jobs over a landing folder of arriving log files.

Arriving files land as Parquet files with the log file columns (``key,
size, last_modified, content``); the file source picks them up in
modification order, ``maxFilesPerTrigger`` at a time.  Every job keeps its
progress in a checkpoint folder, so stopping and restarting resumes where it
left off:

* ingest and validation use ``foreachBatch`` with writes keyed by batch id
  or merged by source file, so a replayed batch changes nothing;
* usage, timeline and address totals are streaming aggregations whose state
  lives in the state store; each trigger writes only the totals it changed,
  to a folder of its own, and readers take the latest total of each key;
* sign-in alerts use the file sink, which commits each batch exactly once;
* totals and alerts drop later deliveries of a file key they have already
  counted (one state row per key).

No watermark is set: late events, even days late, still update their own
hour or service, so state grows with distinct keys, not with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlens.functions.identity import identity, response_error_code
from auditlens.operators.investigations import login_or_error
from auditlens.plans.ingest import merge_by_source_file, remove_own
from auditlens.schema import ENVELOPE_SCHEMA
from auditlens.session import path_exists, scratch_path
from auditlens.sources.decode import decode_envelopes
from auditlens.sources.events import RECORDS_PER_ROW, events, events_from_records, explode_records

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LOG_FILE_SCHEMA = "key string, size bigint, last_modified timestamp, content binary"


def arriving_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming log file frame over a landing folder, oldest files first."""
    reader = spark.readStream.schema(LOG_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def first_deliveries(files: DataFrame) -> DataFrame:
    """Drop later deliveries of a key already seen, so totals and alerts
    count each file once.  The state holds one row per file key."""
    return files.dropDuplicates(["key"])


def _start(spark: SparkSession, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream with no more state partitions than the cluster runs at once.

    Every trigger commits each state partition, changed or not, so partitions
    beyond that only add to its time.  A checkpoint keeps the number it began with.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        # The stream takes its own copy of the session's settings here.
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def latest_delivery(batch: DataFrame) -> DataFrame:
    """One row per key within a micro-batch: the latest delivery of that key."""
    w = Window.partitionBy("key").orderBy(F.col("last_modified").desc(), F.col("size").desc())
    return batch.withColumn("__n", F.row_number().over(w)).where("__n = 1").drop("__n")


# ------------------------------------------------------------ ingest and validation


def stream_ingest(spark: SparkSession, landing: str, dest: str, quarantine: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Continuously ingest arriving files into the event table at ``dest``.

    Each micro-batch decodes its files once; invalid files go to
    ``quarantine`` with their status (one folder per batch id, rewritten on
    replay) and the events of valid files are upserted by source file, so a
    restart or a file delivered again leaves the same table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Decoded once, and kept in the shared folder, where it outlives a lost executor.
        decoded = scratch_path(spark, "stream-decoded")
        decode_envelopes(latest_delivery(batch), chunk=RECORDS_PER_ROW).write.option("compression", "zstd").parquet(decoded)
        env = spark.read.schema(ENVELOPE_SCHEMA).parquet(decoded)
        try:
            (
                env.where(F.col("status") != "ok")
                .select("key", "status", F.lit(batch_id).cast("long").alias("batch_id"))
                .write.mode("overwrite")
                .parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
            )
            new_events = events_from_records(explode_records(env.where(F.col("status") == "ok")))
            merge_by_source_file(new_events, env.select("key"), dest)
        finally:
            remove_own(spark, decoded)

    files = arriving_files(spark, landing, max_files_per_trigger)
    return _start(spark, files.writeStream.foreachBatch(handle), checkpoint, available_now)


def stream_envelope_validation(spark: SparkSession, landing: str, statuses: str, quarantine: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Validate each arriving file; bad files also go to ``quarantine``."""
    from auditlens.sources.decode import envelope_status

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = latest_delivery(batch)
        status = envelope_status(files).join(files.select("key", "last_modified"), "key").withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        written = f"{statuses.rstrip('/')}/batch_id={batch_id}"
        status.write.mode("overwrite").parquet(written)
        spark.read.schema(status.schema).parquet(written).where(F.col("status") != "ok").write.mode("overwrite").parquet(
            f"{quarantine.rstrip('/')}/batch_id={batch_id}"
        )

    files = arriving_files(spark, landing, max_files_per_trigger)
    return _start(spark, files.writeStream.foreachBatch(handle), checkpoint, available_now)


def current_statuses(spark: SparkSession, statuses: str) -> DataFrame:
    """Latest status per file key from the per-batch status folders."""
    rows = spark.read.parquet(statuses)
    w = Window.partitionBy("key").orderBy(F.col("batch_id").desc(), F.col("last_modified").desc())
    return rows.withColumn("__n", F.row_number().over(w)).where("__n = 1").select("key", "status")


# ------------------------------------------------------------ running totals


def _write_changes(path: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def _latest_totals(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    # Counts only grow and time spans only widen, so the extremes are the latest totals.
    changes = spark.read.parquet(path)
    spans = {"events": F.max, "first_event": F.min, "last_event": F.max}
    return changes.groupBy(*keys).agg(*[latest(name).alias(name) for name, latest in spans.items() if name in changes.columns])


def stream_service_usage(spark: SparkSession, landing: str, state_table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-service usage current as files arrive.

    The state is one row per (service, action, user) with its event count
    and time span; distinct counts per service are exact sums over it (see
    :func:`service_usage_from_state`).
    """
    files = first_deliveries(arriving_files(spark, landing, max_files_per_trigger))
    ev = identity(events(files, fields=("eventSource", "eventName", "userIdentity")))
    state = ev.groupBy("eventSource", "eventName", "userName").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(_write_changes(state_table))
    return _start(spark, writer, checkpoint, available_now)


def service_usage_from_state(spark: SparkSession, state_table: str) -> DataFrame:
    state = _latest_totals(spark, state_table, "eventSource", "eventName", "userName")
    out = state.groupBy("eventSource").agg(
        F.sum("events").alias("event_count"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("userName").alias("unique_users"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    return out.orderBy(F.col("event_count").desc(), F.col("eventSource").asc_nulls_last())


def stream_hourly_timeline(spark: SparkSession, landing: str, state_table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per-hour event counts kept current; late events update their own hour."""
    files = first_deliveries(arriving_files(spark, landing, max_files_per_trigger))
    ev = events(files, fields=("eventSource",)).where(F.col("event_ts").isNotNull())
    state = ev.groupBy(
        "event_date", F.hour("event_ts").cast("int").alias("event_hour"), "eventSource"
    ).agg(F.count(F.lit(1)).alias("events"))
    writer = state.writeStream.outputMode("update").foreachBatch(_write_changes(state_table))
    return _start(spark, writer, checkpoint, available_now)


def hourly_timeline_from_state(spark: SparkSession, state_table: str) -> DataFrame:
    state = _latest_totals(spark, state_table, "event_date", "event_hour", "eventSource")
    out = state.groupBy("event_date", "event_hour").agg(
        F.sum("events").alias("event_count"),
        F.count_distinct("eventSource").alias("unique_services"),
    )
    return out.orderBy("event_date", "event_hour")


# ------------------------------------------------------------ alerts


def stream_failed_login_alerts(spark: SparkSession, landing: str, alerts: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit sign-in, authentication and error-response events as alerts.

    A stateless filter into the Parquet file sink: the sink's commit log
    makes each event alert exactly once across restarts.
    """
    files = first_deliveries(arriving_files(spark, landing, max_files_per_trigger))
    fields = ("eventTime", "eventName", "sourceIPAddress", "userIdentity", "responseElements", "eventID")
    ev = identity(events(files, fields=fields))
    out = ev.where(F.coalesce(login_or_error(), F.lit(False))).select(
        "source_file", "record_index", "eventTime", "eventName", "sourceIPAddress", "userName",
        response_error_code().alias("errorCode"), "eventID",
    )
    writer = out.writeStream.format("parquet").option("path", alerts).outputMode("append")
    return _start(spark, writer, checkpoint, available_now)


ADDRESS_TOTALS = "sourceIPAddress string, event_count long, regions_accessed long"


def stream_address_alerts(spark: SparkSession, landing: str, state_table: str, alerts: str,
                          checkpoint: str, events_over: int = 100, regions_over: int = 2,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Alert once when an address first exceeds the volume or region thresholds.

    State is one row per address with its count and its regions, so a trigger
    decides from the totals it changed, whatever came before.  Of the earlier
    triggers it reads only the alerts.  Addresses over a threshold that have not
    alerted yet are appended to ``alerts`` (one folder per batch id, so a replay
    rewrites, never repeats).
    """
    ev = events(first_deliveries(arriving_files(spark, landing, max_files_per_trigger)), fields=("sourceIPAddress", "awsRegion"))
    state = ev.groupBy("sourceIPAddress").agg(
        F.count(F.lit(1)).alias("event_count"), F.size(F.collect_set("awsRegion")).cast("long").alias("regions_accessed")
    )

    write_changes = _write_changes(state_table)

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, batch_id)
        totals = spark.read.schema(ADDRESS_TOTALS).parquet(f"{state_table.rstrip('/')}/batch_id={batch_id}")
        over = totals.where((F.col("event_count") > events_over) | (F.col("regions_accessed") > regions_over))
        fresh = over
        if path_exists(spark, alerts):
            earlier = spark.read.schema(f"{ADDRESS_TOTALS}, batch_id long").parquet(alerts).where(F.col("batch_id") != batch_id)
            fresh = over.join(
                earlier.select("sourceIPAddress"),
                over["sourceIPAddress"].eqNullSafe(earlier["sourceIPAddress"]),
                "left_anti",
            )
        fresh.write.mode("overwrite").parquet(f"{alerts.rstrip('/')}/batch_id={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(handle)
    return _start(spark, writer, checkpoint, available_now)


def address_totals(spark: SparkSession, state_table: str) -> DataFrame:
    # Both totals only grow, so the largest are the latest.
    changes = spark.read.schema(ADDRESS_TOTALS).parquet(state_table)
    return changes.groupBy("sourceIPAddress").agg(*[F.max(name).alias(name) for name in ("event_count", "regions_accessed")])


def alerted_addresses(spark: SparkSession, state_table: str, alerts: str) -> DataFrame:
    """Alerted addresses with their final totals over the whole stream."""
    totals = address_totals(spark, state_table)
    alerted = spark.read.schema(ADDRESS_TOTALS).parquet(alerts).select("sourceIPAddress").distinct()
    return totals.join(
        alerted, totals["sourceIPAddress"].eqNullSafe(alerted["sourceIPAddress"]), "left_semi"
    ).orderBy(F.col("event_count").desc(), F.col("sourceIPAddress").asc_nulls_last())
