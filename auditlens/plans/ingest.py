"""Ingest: from listed gzip logs to the processed event table.

The processed table is Parquet partitioned by ``event_date``.  Writes are
*merges by source file*: the rows of every file a run handles are replaced,
and rows of other files in the touched partitions are kept.  Because the
days that change are first staged in the shared folder and then swapped in
with a dynamic partition overwrite, a run can be stopped at any point and
simply started again; a rerun leaves the table exactly as one clean run
would, and running twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.identity import identity
from auditlens.functions.times import date_bounds
from auditlens.operators.integrity import file_outcomes
from auditlens.schema import ENVELOPE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, SEARCH_COLUMNS
from auditlens.session import path_exists, scratch_path
from auditlens.sources.archive import log_key_parts, manifest
from auditlens.sources.decode import decode_envelopes
from auditlens.sources.events import RECORDS_PER_ROW, events_from_records, explode_records


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _in_folder_range(start, end):
    lo, hi = date_bounds(start, end)
    _, _, day = log_key_parts(F.col("key"))
    return day.between(F.lit(lo), F.lit(hi))


def events_of_valid_files(files: DataFrame, keys: DataFrame | None = None,
                          excluded: DataFrame | None = None) -> DataFrame:
    """Event frame of the valid files among ``files``.

    ``keys`` keeps only the named files (a semi-join, for a small selection);
    ``excluded`` drops the named files (an anti-join, for a small rejection
    list).  Either way the small side is the one that can be broadcast after
    AQE has measured it, and the compressed contents stay where they are.
    """
    if keys is not None:
        files = files.join(keys.select("key").distinct(), "key", "left_semi")
    if excluded is not None:
        files = files.join(excluded.select("key").distinct(), "key", "left_anti")
    env = decode_envelopes(files, chunk=RECORDS_PER_ROW).where(F.col("status") == "ok")
    return events_from_records(explode_records(env))


def file_index_path(dest: str) -> str:
    """Beside an event table: which days each source file's rows were written to, by the file's own day."""
    return dest.rstrip("/") + "_file_days"


INDEX_SCHEMA = "source_file string, event_date date, folder_day date"


def _record_files(rows: DataFrame, index: str, mode: str = "append") -> None:
    """Note the days of each file's rows; a file's own day is the part of the index that a later merge reads."""
    found = rows.select("source_file", "event_date").distinct().withColumn("folder_day", log_key_parts(F.col("source_file"))[2])
    found.repartition("folder_day").write.mode(mode).partitionBy("folder_day").parquet(index)


def read_events(spark: SparkSession, path: str, search: bool = False) -> DataFrame:
    """The event table at ``path``; a table that a stopped first write left without files is empty.

    With ``search``, the frame also has the ``SEARCH_COLUMNS``.
    """
    schema = T.StructType([*EVENT_SCHEMA.fields, *(T.StructField(name, T.StringType()) for name in SEARCH_COLUMNS)])
    return spark.read.schema(schema).parquet(path).select(*EVENT_COLUMNS, *(SEARCH_COLUMNS if search else []))


def _days(rows: DataFrame, column: str = "event_date") -> set:
    # Bounded by the calendar, whatever the number of rows.
    return {row[0] for row in rows.select(column).distinct().collect()}


def in_days(days: set, column: str = "event_date") -> Column:
    # A static filter, so that only these partitions are read; None is the partition of undated rows.
    dated = F.col(column).isin([day for day in days if day is not None])
    return dated | F.col(column).isNull() if None in days else dated


def merge_by_source_file(new_events: DataFrame, handled_keys: DataFrame, dest: str) -> None:
    """Replace the rows of ``handled_keys`` files in ``dest`` with ``new_events``.

    An index beside the table records each file's days before its rows are
    written, so after any stop it covers every row.  It is complete once its
    first write has succeeded; until then a merge builds it from the table.
    Days without rows of handled files get the new rows appended, written once,
    and no existing file is touched.  Days that already hold exactly the new
    rows are left alone, as most are when a stopped run is resumed.  The other
    days are rewritten: merged in the shared folder, recorded as a pending swap,
    then swapped in.  A swap that a stop interrupted is finished by the next
    merge, so other files' rows are never lost.  A day left without rows is
    emptied.

    ``new_events`` is read more than once, so it should come from decoded files
    rather than decode them.
    """
    spark = new_events.sparkSession
    index = file_index_path(dest)
    _finish_swap(spark, dest)
    handled = handled_keys.select(F.col("key").alias("source_file")).distinct()
    old_days: set = set()
    if not path_exists(spark, dest):
        _record_files(new_events, index, mode="overwrite")
    else:
        if not path_exists(spark, f"{index}/_SUCCESS"):
            _record_files(read_events(spark, dest), index, mode="overwrite")
        own_days = _days(handled.select(log_key_parts(F.col("source_file"))[2].alias("day")), "day")
        known = spark.read.schema(INDEX_SCHEMA).parquet(index).where(in_days(own_days, "folder_day"))
        old_days = _days(known.join(handled, "source_file", "left_semi"))
        if not old_days:
            _record_files(new_events, index)
    if not old_days:
        _write_events(new_events, dest, mode="append")
        return
    # Both are written first, so that the join below moves a row per file and day, never events.
    contents_path = scratch_path(spark, "ingest-contents")
    _contents(new_events).write.parquet(f"{contents_path}/new")
    _contents(read_events(spark, dest, search=True).where(in_days(old_days))).write.parquet(f"{contents_path}/old")
    contents, old_contents = (spark.read.schema(CONTENTS_SCHEMA).parquet(f"{contents_path}/{part}") for part in ("new", "old"))
    _record_files(contents, index)
    old_contents = old_contents.join(handled, "source_file", "left_semi")
    # What is the same before and after comes twice.
    differing = old_contents.select(contents.columns).unionByName(contents).groupBy(contents.columns).count().where("count = 1")
    changed = _days(differing)
    remove_own(spark, contents_path)
    if changed - old_days:
        _write_events(new_events.where(in_days(changed - old_days)), dest, mode="append")
    days = changed & old_days
    if not days:
        return
    kept = read_events(spark, dest).where(in_days(days)).join(handled, "source_file", "left_anti")
    new_events = new_events.where(in_days(days))
    staging = scratch_path(spark, "ingest-stage")
    _write_events(kept.unionByName(new_events.select(*EVENT_COLUMNS)), staging, mode="overwrite")
    _record_swap(spark, staging, days, dest)
    _apply_swap(spark, staging, days, dest)
    _record_swap(spark, None, set(), dest)
    remove_own(spark, staging)


CONTENTS_SCHEMA = "source_file string, event_date date, events long, checksum decimal(30,0)"


def _contents(ev: DataFrame) -> DataFrame:
    """Per file and day, the number of rows and a checksum over all that the table stores of them."""
    stored = [name for name in (*EVENT_COLUMNS, *SEARCH_COLUMNS) if name not in ("source_file", "event_date")]
    return identity(ev).groupBy("source_file", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.xxhash64(*stored).cast("decimal(20,0)")).alias("checksum")
    )


SWAP_SCHEMA = "staging string, days array<date>"


def _swap_path(dest: str) -> str:
    return dest.rstrip("/") + "_swap"


def _record_swap(spark: SparkSession, staging: str | None, days: set, dest: str) -> None:
    """Say which swap is under way, if any.  A stop in this write leaves no record, and then none is needed."""
    row = spark.createDataFrame([(staging, list(days))], SWAP_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(_swap_path(dest))


def _apply_swap(spark: SparkSession, staging: str, days: set, dest: str) -> None:
    staged = read_events(spark, staging)
    _write_events(staged, dest, mode="overwrite", dynamic=True)
    nothing = spark.createDataFrame([], EVENT_SCHEMA).drop("event_date")
    for day in days - _days(staged):
        # A dynamic overwrite leaves days without new rows alone.
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        nothing.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/event_date={folder}")


def _finish_swap(spark: SparkSession, dest: str) -> None:
    if path_exists(spark, _swap_path(dest)):
        for swap in spark.read.schema(SWAP_SCHEMA).parquet(_swap_path(dest)).where("staging IS NOT NULL").collect():
            _apply_swap(spark, swap["staging"], set(swap["days"]), dest)
            _record_swap(spark, None, set(), dest)


def deduplicate_events(ev: DataFrame) -> DataFrame:
    """Each delivered event once: the event columns and ``copies``, the number of deliveries.

    Events with the same ``eventID`` are copies, whatever else differs; the one
    from the earliest file stays (by ``last_modified`` where the frame has it,
    then by file and position).  Events without an id are never copies.  Copies
    are reduced before the shuffle, so an id delivered very often costs no more
    than others.
    """
    unique = events_from_records(_unique_records(ev), keep=("copies",))
    return unique.select(*EVENT_COLUMNS, "copies")


def _unique_records(ev: DataFrame) -> DataFrame:
    # Only whole records are moved; their fields, which hold the same text again, are read out afterwards.
    order = [name for name in ("last_modified", "source_file", "record_index") if name in ev.columns]
    without_id = F.when(F.col("eventID").isNull(), F.struct("source_file", "record_index"))
    record = F.struct(F.col("raw_record").alias("record"), "source_file", "record_index", "event_date")
    return (
        ev.groupBy("eventID", without_id.alias("own"))
        .agg(F.min_by(record, F.struct(*order)).alias("kept"), F.count(F.lit(1)).alias("copies"))
        .select("kept.*", "copies")
    )


def write_unique_events(ev: DataFrame, dest: str) -> DataFrame:
    """Write :func:`deduplicate_events` as a new table partitioned by day, and return it."""
    # Days are brought together for the write, and busy days are split again.
    records = _unique_records(ev).hint("rebalance", "event_date")
    _write_events(events_from_records(records, keep=("copies",)), dest, mode="errorifexists")
    return ev.sparkSession.read.schema(T.StructType([*EVENT_SCHEMA.fields, T.StructField("copies", T.LongType())])).parquet(dest)


def merge_status(status: DataFrame, status_path: str) -> None:
    """Write per-file status rows, replacing earlier rows of the same keys and keeping all others."""
    spark = status.sparkSession
    new = status.withColumn("run_time", F.current_timestamp())
    if path_exists(spark, status_path):
        old = spark.read.schema(new.schema).parquet(status_path).where(in_days(_days(status, "folder_day"), "folder_day"))
        new = old.select(new.columns).join(status.select("key"), "key", "left_anti").select(new.columns).unionByName(new)
    staging = scratch_path(spark, "status-stage")
    new.write.mode("overwrite").parquet(staging)
    spark.read.schema(new.schema).parquet(staging).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("folder_day").parquet(status_path)
    remove_own(spark, staging)


SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Compressed events take some twenty times their size in a sort, which should fit a task's memory.
SORTED_SPLIT = 16 * 1024 * 1024


@contextmanager
def _small_splits(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks read at most ``SORTED_SPLIT`` bytes of files, so that sorts don't spill to disk."""
    before = spark.conf.get(SPLIT_SETTING)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(SPLIT_SETTING, str(min(size, SORTED_SPLIT)))
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def _write_decoded(envelopes: DataFrame, path: str) -> None:
    """Stage decoded files in row groups small enough for one sorting task each."""
    envelopes.write.option("compression", "zstd").option("parquet.block.size", str(SORTED_SPLIT)).parquet(path)


def _write_events(ev: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    """Write events by day, so that a search for an address, a user or an access key can skip most of the table.

    Rows are sorted by address, which narrows the range of each page, and
    user names and access keys get Bloom filters.  Sorting within partitions
    also keeps one open file per task and date, with no shuffle: log files hold
    events of a few neighbouring days.
    """
    others = [name for name in ev.columns if name not in SEARCH_COLUMNS]
    rows = identity(ev).select(*others, *SEARCH_COLUMNS)
    writer = rows.sortWithinPartitions("event_date", "sourceIPAddress", "source_file", "record_index").write.mode(mode)
    writer = writer.option("compression", "zstd")
    for name in SEARCH_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true").option(f"parquet.bloom.filter.expected.ndv#{name}", "20000")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with _small_splits(ev.sparkSession):
        writer.partitionBy("event_date").parquet(path)


def ingest_status(objects: DataFrame, files: DataFrame, start, end=None,
                  decoded: DataFrame | None = None) -> DataFrame:
    """One status row per distinct manifest key whose folder day is in range.

    Both sides are limited to the range first (a key names its folder day),
    so only the range's files are decoded - or none, when ``decoded``
    envelopes of those files are passed in.
    """
    in_range = _in_folder_range(start, end)
    status = None if decoded is None else decoded.select("key", "status").distinct()
    out = file_outcomes(objects.where(in_range), files.where(in_range), status)
    _, _, day = log_key_parts(F.col("key"))
    return out.select(
        "key", day.alias("folder_day"), "landed", "size_ok", "decompressed", "json_valid", "stage"
    )


def ingest_archive(
    objects: DataFrame,
    files: DataFrame,
    dest: str,
    start,
    end=None,
    status_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Ingest manifest files of a folder-day range into the event table at ``dest``.

    A file is ingested when it landed, its landed size equals the listed
    size, and its envelope is valid; repeated listing rows count once.
    Writes the per-file status table (``status_path``, partitioned by folder
    day, rewritten for the run's days) and the integrity report
    (``report_path``).  Rerunning after a stop, or twice, leaves the same
    table.  Returns the status frame of the run (materialised once).
    """
    spark = files.sparkSession
    in_range = files.where(_in_folder_range(start, end))
    # Decode the range once; the status table and the events both read the
    # decoded envelopes, staged in the shared folder for this run.
    decoded_path = scratch_path(spark, "ingest-decoded")
    _write_decoded(decode_envelopes(in_range, chunk=RECORDS_PER_ROW), decoded_path)
    decoded = spark.read.schema(ENVELOPE_SCHEMA).parquet(decoded_path)
    try:
        status = ingest_status(objects, files, start, end, decoded=decoded)
        stage_path = scratch_path(spark, "ingest-status")
        status.write.mode("overwrite").parquet(stage_path)
        status = spark.read.parquet(stage_path)
        # Landed files of the range that are unlisted or differ in size are
        # few; dropping them by key (and invalid envelopes by status) selects
        # the same files as "listed, same size, valid" with a small join side.
        # They are written first: Spark then knows their size before it plans
        # the join, and leaves the decoded records where they are.
        listed = manifest(objects).select("key", "size")
        rejected_path = scratch_path(spark, "ingest-rejected")
        in_range.select("key", "size").join(listed, ["key", "size"], "left_anti").select("key").write.parquet(rejected_path)
        rejected = spark.read.schema("key string").parquet(rejected_path)
        valid = decoded.where(F.col("status") == "ok").join(rejected, "key", "left_anti")
        new_events = events_from_records(explode_records(valid))
        merge_by_source_file(new_events, status.select("key"), dest)
    finally:
        remove_own(spark, decoded_path)
    if status_path is not None:
        merge_status(status, status_path)
    if report_path is not None:
        write_report_from_status(status, report_path)
    return status


def resume_ingest(objects: DataFrame, files: DataFrame, dest: str, start, end=None,
                  status_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Rerun or resume an ingest after a stop or crash.

    Ingest is a merge by source file, so resuming is running it again: files
    of the range are re-decoded and their rows replace whatever a stopped run
    left, while rows of other files in the same partitions are kept.
    """
    return ingest_archive(objects, files, dest, start, end, status_path, report_path)


def already_processed(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Log keys with a processed copy in the working-bucket inventory.

    A log key ``k`` ending ``.json.gz`` has been processed when the inventory
    holds ``processed/`` + ``k`` with that final ``.json.gz`` written as
    ``.json.json`` or as ``.json``.  Each processed key therefore names at
    most two candidate log keys, which are matched by a semi-join.
    """
    rest = F.substring(F.col("key"), len("processed/") + 1, 1 << 30)
    candidates = F.array(
        F.when(rest.endswith(".json.json"),
               F.concat(F.expr("substring(key, 11, length(key) - 15)"), F.lit(".gz"))),
        F.when(rest.endswith(".json"), F.concat(rest, F.lit(".gz"))),
    )
    proc = inventory.where(F.col("key").startswith("processed/"))
    mapped = proc.select(F.explode(candidates).alias("key")).where(F.col("key").isNotNull()).distinct()
    return files.select("key").join(mapped, "key", "left_semi")


def ingest_new_files(files: DataFrame, inventory: DataFrame, dest: str,
                     status_path: str | None = None) -> DataFrame:
    """Add events of landed files that no earlier run processed.

    A file is already processed when the inventory holds its processed copy
    (``.json.json`` or ``.json`` naming).  New valid files are merged into
    the event table by source file (upsert), and each new file gets a status
    row.  Returns the status of the new files.
    """
    spark = files.sparkSession
    new_keys = files.select("key").join(already_processed(files, inventory), "key", "left_anti")
    new_files = files.join(new_keys, "key", "left_semi")
    # One decode serves both the status rows and the events.
    decoded_path = scratch_path(spark, "ingest-decoded")
    _write_decoded(decode_envelopes(new_files, chunk=RECORDS_PER_ROW), decoded_path)
    decoded = spark.read.schema(ENVELOPE_SCHEMA).parquet(decoded_path)
    try:
        stage_path = scratch_path(spark, "incremental-status")
        statuses = decoded.groupBy("key").agg(F.first("status").alias("status"), F.first("record_count").alias("record_count"))
        statuses = statuses.withColumn("folder_day", log_key_parts(F.col("key"))[2])
        statuses.write.mode("overwrite").parquet(stage_path)
        status = spark.read.parquet(stage_path)
        new_events = events_from_records(explode_records(decoded.where(F.col("status") == "ok")))
        merge_by_source_file(new_events, status.select("key"), dest)
    finally:
        remove_own(spark, decoded_path)
    if status_path is not None:
        merge_status(status, status_path)
    return status


def write_report_from_status(status: DataFrame, report_path: str) -> None:
    """Write the integrity report JSON and, beside it, the failed keys in full."""
    from auditlens.plans.reports import report_document

    failures = status.where(F.col("stage").isNotNull()).select("key", "stage")
    failures.write.mode("overwrite").parquet(report_path.rstrip("/") + "_failed_files")
    report_document(status).coalesce(1).write.mode("overwrite").json(report_path)
