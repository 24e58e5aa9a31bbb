"""From log files to the audit event frame.

    log files --decode--> envelopes --explode--> records --project--> events

Each step is its own operator so that callers can stop at the level they
need: envelope validation stops after decoding, duplicate detection after
exploding, and every investigation starts from the event frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.times import EVENT_TIME_PATTERN, date_bounds
from auditlens.schema import DECLARED_FIELDS, EVENT_COLUMNS, RECORD_TEXT_SCHEMA
from auditlens.session import path_exists
from auditlens.sources.decode import decode_envelopes, decode_texts

DEFAULT_VIEW = "cloudtrail"
# event_ts: the exact-form event time as UTC wall time, else NULL.
# (SQL string literals unescape backslashes, hence the doubling.)
EVENT_TS_SQL = (
    "CASE WHEN __r.eventTime RLIKE '" + EVENT_TIME_PATTERN.replace("\\", "\\\\") + "' "
    "THEN try_cast(__r.eventTime AS TIMESTAMP_NTZ) END"
)
# Records per decoded row on the way to events: bounds a row's size however
# large one log file is.
RECORDS_PER_ROW = 2000


def read_gzip_logs(files: DataFrame) -> DataFrame:
    """``key, decompressed, text, text_chars`` per log file; a bad file is a row, not an error."""
    return decode_texts(files).withColumn(
        "text_chars", F.char_length("text").cast("bigint")
    )


def scan_envelopes(files: DataFrame) -> DataFrame:
    """One envelope row per log file: ``key, record_count, records``.

    ``records`` holds each element of a valid ``Records`` list as JSON text;
    both are NULL for an invalid file.  Records of differing shapes across
    files are all kept: nothing is inferred.
    """
    return decode_envelopes(files).select("key", "record_count", "records")


def explode_records(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``Records``: ``source_file, record_index, eventID, record``.

    Empty and invalid envelopes give no rows; repeated records stay separate.
    ``keep`` names file-level columns to carry onto every record.
    """
    offset = F.coalesce(F.col("first_index"), F.lit(0)) if "first_index" in envelopes.columns else F.lit(0)
    rows = envelopes.select(
        F.col("key").alias("source_file"),
        *keep,
        offset.alias("__offset"),
        F.posexplode("records").alias("__pos", "record"),
    )
    is_object = F.col("record").startswith("{")
    return rows.select(
        "source_file",
        (F.col("__offset") + F.col("__pos")).cast("int").alias("record_index"),
        F.when(is_object, F.get_json_object("record", "$.eventID")).alias("eventID"),
        "record",
        *keep,
    )


def events_from_records(records: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """Project object records into the audit event frame.

    The 17 declared fields are read as text in one ``from_json`` pass with an
    explicit schema (strings as themselves, nested values as compact JSON,
    null as NULL), so no inference pass is made; ``raw_record`` keeps the
    whole record, so unknown fields survive there.  ``event_ts`` is the UTC
    time of an exact-form ``eventTime`` (else NULL) and ``event_date`` its
    day.  Non-object elements of ``Records`` give no row.  With ``fields``, the
    frame has only these declared fields and no ``raw_record``.
    """
    names = [name for name in DECLARED_FIELDS if fields is None or name in fields]
    whole = ["raw_record"] if fields is None else []
    schema = T.StructType([field for field in RECORD_TEXT_SCHEMA if field.name in (*names, "eventTime")])
    parsed = records.where(F.col("record").startswith("{")).select(
        F.from_json("record", schema).alias("__r"),
        F.col("record").alias("raw_record"),
        "source_file",
        "record_index",
        *keep,
    )
    # One projection, sent as a single expression list.
    columns = [f"__r.{name} AS {name}" for name in names]
    with_ts = parsed.selectExpr(*columns, *whole, f"{EVENT_TS_SQL} AS event_ts", "source_file",
                                "record_index", *keep)
    return with_ts.selectExpr(*names, *whole, "event_ts", "to_date(event_ts) AS event_date",
                              "source_file", "record_index", *keep)


def events(files: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None) -> DataFrame:
    """The audit event frame of a log file frame (decode, explode, project).

    ``keep`` names columns of ``files`` (such as ``last_modified``) to carry
    onto every event; they pass through the decode with their file.
    ``fields`` names the declared fields a query needs: the frame then has
    only these, with the event's time and place, and is decoded faster.
    """
    needed = None if fields is None else (*fields, "eventTime")
    env = decode_envelopes(files, carry=tuple(keep), chunk=RECORDS_PER_ROW, fields=needed)
    return events_from_records(explode_records(env, keep), keep, fields)


def audit_view(ev: DataFrame, view_name: str = DEFAULT_VIEW) -> DataFrame:
    """Register the event frame as a replaceable temp view, with the SQL helpers."""
    ev.createOrReplaceTempView(view_name)
    register_sql_helpers(ev.sparkSession)
    return ev


def register_sql_helpers(spark: SparkSession) -> None:
    """SQL helpers for ad hoc queries over the event view.

    ``json_extract_string(json, path)`` reads a string at a JSON path, so
    queries written against the event view keep their familiar form.  It is
    a SQL function over ``get_json_object`` and stays inside the JVM.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION json_extract_string(j STRING, p STRING) "
        "RETURNS STRING RETURN get_json_object(j, p)"
    )


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run ad hoc Spark SQL with bound named parameters (``:name``).

    Values are bound, never spliced into the text, so quotes, ``%`` and ``_``
    in them are plain characters.  Errors propagate to the caller.
    """
    register_sql_helpers(spark)
    return spark.sql(sql, args=args or {})


def typed_events(ev: DataFrame, table_name: str | None = None, path: str | None = None) -> DataFrame:
    """The 17 declared fields with ``eventTime`` as a UTC ``TIMESTAMP_NTZ``.

    With ``table_name`` the result is saved as that table only when the table
    does not exist yet; an existing table is never overwritten.  ``path``
    places a new table's files outside the warehouse.
    """
    cols = [
        F.col("event_ts").alias("eventTime") if name == "eventTime" else F.col(name)
        for name in DECLARED_FIELDS
    ]
    typed = ev.select(*cols, "source_file", "record_index")
    if table_name is not None:
        place = {} if path is None else {"path": path}
        typed.write.mode("ignore").saveAsTable(table_name, **place)
    return typed


def date_range_filter(ev: DataFrame, start, end=None, open_ended: bool = False) -> DataFrame:
    """Events from the start day through the end day, inclusive.

    No end means the start day only, unless ``open_ended`` is set, in which
    case every day from the start on passes.  Events without a parseable time
    never pass.  The filter is on ``event_date``, so a table partitioned by
    that column prunes whole partitions.
    """
    if open_ended:
        lo, _ = date_bounds(start)
        return ev.where(F.col("event_date") >= F.lit(lo))
    lo, hi = date_bounds(start, end)
    return ev.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def load_events(
    spark: SparkSession,
    start=None,
    end=None,
    processed: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Event frame for a date range, from the processed table if there is one.

    ``processed`` is the Parquet event table written by ingest (partitioned by
    ``event_date``, so the range prunes partitions).  Without it the raw log
    files are decoded directly; events filed under another day's folder are
    still found, because the range applies to the event's own day.  No start
    means all events with a parseable time.  No source at all raises
    ``FileNotFoundError``.
    """
    if processed is not None and path_exists(spark, processed):
        ev = spark.read.parquet(processed).select(*EVENT_COLUMNS)
    elif files is not None:
        if files.select("key").isEmpty():
            raise FileNotFoundError("no log files to load")
        ev = events(files)
    else:
        raise FileNotFoundError(f"no processed events at {processed!r} and no raw files")
    if start is None:
        return ev.where(F.col("event_ts").isNotNull())
    return date_range_filter(ev, start, end)

