"""Log files, bucket listings and manifests.

A *log file frame* has one row per object: ``key, size, last_modified,
content``.  It comes either from a table of landed files or straight from an
archive folder through Spark's ``binaryFile`` source.  Listings
(``key, size, etag, last_modified``) are ordinary tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.times import date_bounds
from auditlens.session import matches_path

# Keys of delivered audit logs: AWSLogs/<account>/CloudTrail/<region>/YYYY/MM/DD/<name>
LOG_KEY_PATTERN = (
    r"(?s)^AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)\z"
)


# Schemas of the archive tables; reading with them skips footer inference.
TABLE_SCHEMAS = {
    "log_files": "key string, size bigint, last_modified timestamp, content binary",
    "log_objects": "key string, size bigint, etag string, last_modified timestamp",
    "zone_inventory": "key string, size bigint, last_modified timestamp, storage_class string",
    "signin_files": "key string, size bigint, last_modified timestamp, content binary",
}

BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def bucket_folder(place: str) -> str:
    """The folder a bucket's ARN names; any other path or URI stays as it is."""
    return f"s3a://{place.rsplit(':::', 1)[1]}" if place.startswith("arn:") else place


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``; the folder may be a bucket's ARN.

    The archive tables are read with their known schema, so no job is spent
    inferring it from file footers.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{bucket_folder(folder).rstrip('/')}/{name}.parquet")


def day_folders(start, end=None, account: str = "*", region: str = "*") -> list[str]:
    """Path patterns of the delivery folders of an inclusive range of days, one for each month."""
    lo, hi = date_bounds(start, end)
    months: dict[str, list[str]] = {}
    for k in range((hi - lo).days + 1):
        day = lo + dt.timedelta(days=k)
        months.setdefault(f"{day:%Y/%m}", []).append(f"{day:%d}")
    return [f"AWSLogs/{account}/CloudTrail/{region}/{month}/{{{','.join(days)}}}" for month, days in months.items()]


def archive_files(spark: SparkSession, root: str, pattern: str = "*.gz", start=None, end=None,
                  account: str = "*", region: str = "*") -> DataFrame:
    """Log file frame of the files under ``root`` matching ``pattern``.

    With ``start``, only the folders of that range of delivery days are listed
    (of one account or region, if given), however large the archive is; a
    range without folders gives no rows.  Without it, everything under
    ``root`` is.

    Keys are paths relative to ``root``, so a local copy and the bucket give
    the same keys.  ``binaryFile`` skips zero-byte files and names starting
    with ``_`` or ``.``; reconcile against a listing to see those.
    """
    root_uri = bucket_folder(root).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    if start is None:
        if (account, region) != ("*", "*"):
            raise ValueError("an account or region needs a range of days")
        files = reader.load(root_uri)
    else:
        folders = [root_uri + folder for folder in day_folders(start, end, account, region)]
        found = [folder for folder in folders if matches_path(spark, folder)]
        files = reader.load(found) if found else spark.createDataFrame([], BINARY_FILES)
    # Paths come back as file:/... or scheme://...; keep the part below root.
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(_strip_scheme(root_uri)), "")
    return files.select(
        rel.alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
        F.col("content"),
    )


def list_archive(spark: SparkSession, root: str, pattern: str = "*.gz", start=None, end=None,
                 account: str = "*", region: str = "*") -> DataFrame:
    """Listing of an archive folder, or of a range of its days: ``key, size, etag, last_modified``.

    Only the file index is read (``content`` is pruned away), so this lists
    without fetching bytes.  ``etag`` is NULL: file systems have none.
    """
    files = archive_files(spark, root, pattern, start, end, account, region)
    return files.select("key", "size", F.lit(None).cast("string").alias("etag"), "last_modified")


def _strip_scheme(uri: str) -> str:
    if "://" in uri:
        uri = uri.split("://", 1)[1]
        uri = "/" + uri.split("/", 1)[1] if not uri.startswith("/") else uri
    elif uri.startswith("file:"):
        uri = uri[len("file:"):]
    return "/" + uri.lstrip("/")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def log_key_parts(key=None):
    """``account, region, folder_day`` of a log key; NULL parts when the key
    does not have the delivery layout or its folder is not a real date."""
    key = F.col("key") if key is None else key
    # One regex checks the layout; one split takes it apart.
    parts = F.split(key, "/", 8)
    matches = key.rlike(LOG_KEY_PATTERN)
    day = F.try_to_date(F.concat_ws("-", parts[4], parts[5], parts[6]), "yyyy-MM-dd")
    return (
        F.when(matches, parts[1]).alias("account"),
        F.when(matches, parts[3]).alias("region"),
        F.when(matches, day).alias("folder_day"),
    )


def manifest(objects: DataFrame) -> DataFrame:
    """Distinct delivered-log objects of a bucket listing.

    Keeps keys that start ``AWSLogs/<account>/CloudTrail/`` and end ``.gz``;
    repeated listing rows (equal key, identical row) count once.
    """
    keep = F.col("key").rlike(r"^AWSLogs/[^/]+/CloudTrail/") & F.col("key").endswith(".gz")
    return objects.where(keep).dropDuplicates(["key"])


def list_log_objects(
    objects: DataFrame, account: str, region: str, start, end=None
) -> DataFrame:
    """Manifest of gzip log objects of one account and region, inclusive days.

    A key qualifies when it starts ``AWSLogs/<account>/CloudTrail/<region>/
    YYYY/MM/DD/`` for a day in range and ends with ``.gz``; the match is
    literal and case-sensitive.  A reversed range raises ``ValueError``.
    """
    lo, hi = date_bounds(start, end)
    base = f"AWSLogs/{account}/CloudTrail/{region}/"
    days = [
        (lo + dt.timedelta(days=i)).strftime("%Y/%m/%d/")
        for i in range((hi - lo).days + 1)
    ]
    folder = F.substring(F.col("key"), len(base) + 1, 11)
    rows = objects.where(
        F.col("key").startswith(base) & F.col("key").endswith(".gz") & folder.isin(days)
    )
    return rows.select("key", "size", "etag", "last_modified").dropDuplicates(["key"])


# DuckDB SQL stating the standard manifest listing (one account and region,
# 2026-03-01 through 2026-03-07), for tests.
LIST_LOG_OBJECTS_SQL = r"""
SELECT DISTINCT key, size, etag, last_modified FROM log_objects
WHERE starts_with(key, 'AWSLogs/004417285930/CloudTrail/us-east-1/') AND ends_with(key, '.gz')
  AND substr(key, 43, 11) IN ('2026/03/01/', '2026/03/02/', '2026/03/03/', '2026/03/04/',
                              '2026/03/05/', '2026/03/06/', '2026/03/07/')
"""
