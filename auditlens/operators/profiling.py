"""Coverage and volume profiling of the archive.

Date coverage, available days, file counts and volume come from the working
bucket's inventory (``key, size, ...``), where processed objects carry their
decompressed size.  The sampled structure profiles read a handful of log
files chosen by key order, so they are cheap on any archive size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.times import date_bounds
from auditlens.session import cut_lineage
from auditlens.sources.decode import decode_envelopes

# <zone>/AWSLogs/<account>/CloudTrail/<region>/YYYY/MM/DD/<name>
ZONE_KEY_PATTERN = (
    r"(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/"
    r"([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)\z"
)

MB = 1024.0 * 1024.0
GB = MB * 1024.0
# Size classes of the decompressed archive.
SMALL_BELOW_GB = 0.1
MEDIUM_BELOW_GB = 1.0


def zone_files(inventory: DataFrame) -> DataFrame:
    """Parse inventory keys into ``zone, account, region, day, name, size``.

    Keys that do not follow the layout, or whose folders are not a real
    4/2/2-digit date, are dropped.
    """
    k = F.col("key")
    # One regex checks the layout; one split (at most 9 parts, so a name
    # keeps any further slashes) takes it apart.
    parts = F.split(k, "/", 9)
    day = F.try_to_date(F.concat_ws("-", parts[5], parts[6], parts[7]), "yyyy-MM-dd")
    parsed = inventory.where(k.rlike(ZONE_KEY_PATTERN)).select(
        k.alias("key"),
        parts[0].alias("zone"),
        parts[2].alias("account"),
        parts[4].alias("region"),
        day.alias("day"),
        parts[8].alias("name"),
        F.col("size"),
    )
    return parsed.where(F.col("day").isNotNull())


def _is_processed() -> Column:
    return (F.col("zone") == "processed") & F.col("name").endswith(".json")


def _is_raw() -> Column:
    return (F.col("zone") == "raw") & F.col("name").endswith(".gz")


def processed_files(inventory: DataFrame) -> DataFrame:
    """Processed JSON files with their folder day and decompressed size."""
    return zone_files(inventory).where(_is_processed())


def _calendar(spark, start, end) -> DataFrame:
    lo, hi = date_bounds(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def date_coverage(inventory: DataFrame, start, end=None) -> DataFrame:
    """Per day of the range: ``processed``, ``raw_only`` or ``missing``.

    ``all_available`` is true on every row when no day is missing.  A
    reversed range raises ``ValueError``.
    """
    lo, hi = date_bounds(start, end)
    flags = (
        zone_files(inventory)
        .where(F.col("day").between(F.lit(lo), F.lit(hi)))
        .groupBy("day")
        .agg(
            F.max(_is_processed().cast("int")).alias("p"),
            F.max(_is_raw().cast("int")).alias("r"),
        )
    )
    days = _calendar(inventory.sparkSession, lo, hi)
    joined = days.join(flags, "day", "left")
    status = (
        F.when(F.col("p") == 1, "processed").when(F.col("r") == 1, "raw_only").otherwise("missing")
    )
    out = joined.select("day", status.alias("status")).withColumn(
        "available", F.col("status") != "missing"
    )
    # The calendar has one row per requested day, so this window is small.
    everything = Window.partitionBy(F.lit(0))
    out = out.withColumn("all_available", F.min(F.col("available").cast("int")).over(everything) == 1)
    return out.orderBy("day")


def available_dates(inventory: DataFrame) -> DataFrame:
    """Sorted distinct days holding processed files."""
    return processed_files(inventory).select("day").distinct().orderBy("day")


def file_count_in_range(inventory: DataFrame, start, end=None) -> DataFrame:
    """Number of processed files (not events) whose folder day is in range."""
    lo, hi = date_bounds(start, end)
    return (
        processed_files(inventory)
        .where(F.col("day").between(F.lit(lo), F.lit(hi)))
        .agg(F.count(F.lit(1)).alias("files"))
    )


def daily_volume(inventory: DataFrame) -> DataFrame:
    """Processed file count and megabytes per day."""
    return (
        processed_files(inventory)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            (F.sum("size") / MB).cast("double").alias("size_mb"),
        )
        .orderBy("day")
    )


def archive_profile(inventory: DataFrame) -> DataFrame:
    """Volume, per-day spread and size class of the processed archive (one row)."""
    agg = processed_files(inventory).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("double").alias("__bytes"),
        F.avg("size").alias("__avg"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("total_days"),
    )
    gb = F.col("__bytes") / GB
    return agg.select(
        "total_files",
        (F.col("__bytes") / MB).alias("total_size_mb"),
        gb.alias("total_size_gb"),
        (F.col("__avg") / 1024.0).cast("double").alias("avg_file_size_kb"),
        "first_day",
        "last_day",
        "total_days",
        F.try_divide(F.col("total_files").cast("double"), F.col("total_days")).alias("files_per_day"),
        F.try_divide(F.col("__bytes") / MB, F.col("total_days")).alias("mb_per_day"),
        F.when(gb < SMALL_BELOW_GB, "SMALL").when(gb < MEDIUM_BELOW_GB, "MEDIUM").otherwise("LARGE").alias("size_class"),
    )


def coverage_by_account_region(inventory: DataFrame, start, end=None) -> DataFrame:
    """Per account, region and day of the range: processed, raw only or missing.

    The grid is built per (account, region) pair by expanding the range with
    a generator, then left-joined to per-day key counts.
    """
    lo, hi = date_bounds(start, end)
    keys = zone_files(inventory)
    pairs = keys.select("account", "region").distinct()
    grid = pairs.select(
        "account",
        "region",
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    counts = (
        keys.where(F.col("day").between(F.lit(lo), F.lit(hi)))
        .groupBy("account", "region", "day")
        .agg(
            F.count_if(F.col("zone") == "raw").alias("raw_files"),
            F.count_if(F.col("zone") == "processed").alias("processed_files"),
        )
    )
    joined = grid.join(counts, ["account", "region", "day"], "left").fillna(
        0, subset=["raw_files", "processed_files"]
    )
    status = (
        F.when(F.col("processed_files") > 0, "processed")
        .when(F.col("raw_files") > 0, "raw_only")
        .otherwise("missing")
    )
    return joined.select(
        "account", "region", "day", status.alias("status"),
        F.col("raw_files").cast("bigint"), F.col("processed_files").cast("bigint"),
    )


# ---------------------------------------------------------------- sampling


def sample_envelopes(files: DataFrame, sample_files: int | None = 5) -> DataFrame:
    """Decoded envelopes of the first ``sample_files`` log files by key.

    The keys are chosen first, from the key column alone, and pushed down as a
    filter, so only the sample's contents are read; ``None`` profiles every
    file.
    """
    chosen = files.select("key", "content")
    if sample_files is not None:
        first = [row["key"] for row in files.select("key").orderBy("key").limit(sample_files).collect()]
        chosen = chosen.where(F.col("key").isin(first))
    return decode_envelopes(chosen)


def event_count_estimate(files: DataFrame, sample_files: int | None = 5) -> DataFrame:
    """Mean records per sampled file times the number of files, truncated.

    Invalid sampled files count with zero records.  No row when the sample
    holds no records at all.
    """
    sample = sample_envelopes(files, sample_files).agg(
        F.count(F.lit(1)).alias("sampled_files"),
        F.coalesce(F.sum(F.coalesce("record_count", F.lit(0))), F.lit(0)).cast("bigint").alias("sampled_records"),
    )
    # Whole numbers only: a product of doubles can fall just short of the exact value.
    counted = sample.withColumn("total_files", files.select(F.count(F.lit(1))).scalar())
    return counted.where(F.col("sampled_records") > 0).select(
        "sampled_files", "sampled_records",
        F.expr("sampled_records * total_files DIV sampled_files").alias("estimated_events"),
    )


def _sampled_records(files: DataFrame, sample_files: int | None, per_file: int) -> DataFrame:
    env = sample_envelopes(files, sample_files).where(F.col("status") == "ok")
    objs = F.filter("records", lambda r: r.startswith("{"))
    return env.select(F.explode(F.slice(objs, 1, per_file)).alias("record"))


def field_frequency(files: DataFrame, sample_files: int | None = 5, per_file: int = 10,
                    n: int = 10) -> DataFrame:
    """How many sampled records carry each top-level key (null values count)."""
    # The sample is a handful of records; materialise it once for both counts.
    recs = cut_lineage(_sampled_records(files, sample_files, per_file))
    sampled = recs.select(F.count(F.lit(1))).scalar()
    counts = (
        recs.select(F.explode(F.json_object_keys("record")).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records_with_field"))
        .withColumn("sampled_records", sampled)
    )
    order = [F.col("records_with_field").desc(), F.col("field").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "field", "records_with_field", "sampled_records",
    )


def sampled_source_frequency(files: DataFrame, sample_files: int | None = 5, per_file: int = 10,
                             n: int = 5) -> DataFrame:
    """The ``n`` most common services among the sampled records."""
    recs = _sampled_records(files, sample_files, per_file)
    counts = (
        recs.select(F.get_json_object("record", "$.eventSource").alias("eventSource"))
        .where(F.col("eventSource").isNotNull())
        .groupBy("eventSource")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    order = [F.col("records").desc(), F.col("eventSource").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "eventSource", "records",
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating the same answers over tables registered under their own
# names, for tests.  Parameters are the standard ranges of the jobs.

_ZONE_FILES_SQL = r"""
WITH parsed AS (
  SELECT key, size,
    regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 1) AS zone,
    regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 2) AS account,
    regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 3) AS region,
    CAST(try_strptime(
      regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 4) || '-' ||
      regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 5) || '-' ||
      regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 6),
      '%Y-%m-%d') AS DATE) AS day,
    regexp_extract(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$', 7) AS name
  FROM zone_inventory
  WHERE regexp_matches(key, '(?s)^(raw|processed)/AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)$')
),
zf AS (SELECT * FROM parsed WHERE day IS NOT NULL),
processed AS (SELECT * FROM zf WHERE zone = 'processed' AND ends_with(name, '.json')),
raw AS (SELECT * FROM zf WHERE zone = 'raw' AND ends_with(name, '.gz'))
"""

AVAILABLE_DATES_SQL = _ZONE_FILES_SQL + "SELECT DISTINCT day FROM processed ORDER BY day"

FILE_COUNT_IN_RANGE_SQL = _ZONE_FILES_SQL + (
    "SELECT CAST(count(*) AS BIGINT) AS files FROM processed "
    "WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'"
)

DAILY_VOLUME_SQL = _ZONE_FILES_SQL + (
    "SELECT day, CAST(count(*) AS BIGINT) AS files, CAST(sum(size) AS DOUBLE) / 1048576.0 AS size_mb "
    "FROM processed GROUP BY day ORDER BY day"
)

ARCHIVE_PROFILE_SQL = _ZONE_FILES_SQL + r"""
, a AS (
  SELECT CAST(count(*) AS BIGINT) AS total_files, CAST(coalesce(sum(size), 0) AS DOUBLE) AS bytes,
         avg(size) AS avg_size, min(day) AS first_day, max(day) AS last_day,
         CAST(count(DISTINCT day) AS BIGINT) AS total_days
  FROM processed
)
SELECT total_files, bytes / 1048576.0 AS total_size_mb, bytes / 1073741824.0 AS total_size_gb,
       avg_size / 1024.0 AS avg_file_size_kb, first_day, last_day, total_days,
       CASE WHEN total_days = 0 THEN NULL ELSE total_files / total_days END AS files_per_day,
       CASE WHEN total_days = 0 THEN NULL ELSE bytes / 1048576.0 / total_days END AS mb_per_day,
       CASE WHEN bytes / 1073741824.0 < 0.1 THEN 'SMALL' WHEN bytes / 1073741824.0 < 1 THEN 'MEDIUM' ELSE 'LARGE' END AS size_class
FROM a
"""

DATE_COVERAGE_SQL = _ZONE_FILES_SQL + r"""
, days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-29', INTERVAL 1 DAY)),
flags AS (
  SELECT d.day,
         EXISTS (SELECT 1 FROM processed p WHERE p.day = d.day) AS p,
         EXISTS (SELECT 1 FROM raw r WHERE r.day = d.day) AS r
  FROM days d
),
s AS (
  SELECT day, CASE WHEN p THEN 'processed' WHEN r THEN 'raw_only' ELSE 'missing' END AS status FROM flags
)
SELECT day, status, status <> 'missing' AS available, bool_and(status <> 'missing') OVER () AS all_available
FROM s ORDER BY day
"""

COVERAGE_BY_ACCOUNT_REGION_SQL = _ZONE_FILES_SQL + r"""
, days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-29', INTERVAL 1 DAY)),
pairs AS (SELECT DISTINCT account, region FROM zf),
counts AS (
  SELECT account, region, day,
         count(*) FILTER (WHERE zone = 'raw') AS raw_files,
         count(*) FILTER (WHERE zone = 'processed') AS processed_files
  FROM zf GROUP BY account, region, day
)
SELECT p.account, p.region, d.day,
       CASE WHEN coalesce(c.processed_files, 0) > 0 THEN 'processed'
            WHEN coalesce(c.raw_files, 0) > 0 THEN 'raw_only' ELSE 'missing' END AS status,
       CAST(coalesce(c.raw_files, 0) AS BIGINT) AS raw_files,
       CAST(coalesce(c.processed_files, 0) AS BIGINT) AS processed_files
FROM pairs p JOIN days d ON TRUE
LEFT JOIN counts c ON c.account = p.account AND c.region = p.region AND c.day = d.day
ORDER BY p.account, p.region, d.day
"""
