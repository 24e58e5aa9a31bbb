"""Validation and reconciliation of an archive, as joins over file tables.

``objects`` is a bucket listing (``key, size, etag, last_modified``),
``files`` a log file frame (``key, size, content, ...``) and ``inventory`` a
listing of the working bucket (``raw/...``, ``processed/...``).  Every check
is a column expression or an equi-join on ``key``; the only per-file Python
is the envelope decode and the SHA-3 digests, which Spark lacks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.schema import REQUIRED_FIELDS
from auditlens.sources.archive import manifest
from auditlens.sources.decode import decode_envelopes, envelope_status

# Digest algorithms accepted for file checksums.
SHA2_BITS = {"sha256": 256, "sha384": 384, "sha512": 512}
SHA3_ALGORITHMS = ("sha3_256", "sha3_384", "sha3_512")

# Key and file-name safety limits.
MAX_KEY_CHARS = 1024
MAX_NAME_CHARS = 255
SAFE_NAME_PATTERN = r"^[A-Za-z0-9._-]+\z"
CONTROL_CHAR_PATTERN = r"[\x00-\x1f]"
# Text scrubbing: cap and the characters replaced by '_' (CR, LF, TAB, NUL, ESC).
SCRUB_MAX_CHARS = 500
SCRUB_PATTERN = r"[\r\n\t\x00\x1b]"


def verify_landed_sizes(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest key: ``missing``, ``size_mismatch`` or ``ok``.

    Only ``key`` and ``size`` of the landed files are read; ETags and content
    hashes do not affect the verdict.
    """
    m = manifest(objects).select("key", F.col("size").alias("manifest_size"))
    landed = files.select("key", F.col("size").alias("landed_size"))
    joined = m.join(landed, "key", "left")
    verdict = (
        F.when(F.col("landed_size").isNull(), "missing")
        .when(F.col("landed_size") != F.col("manifest_size"), "size_mismatch")
        .otherwise("ok")
    )
    return joined.select("key", "manifest_size", "landed_size", verdict.alias("verdict"))


def _sha3_digest(algorithm: str):
    @F.pandas_udf(T.StringType())
    def digest(content: pd.Series) -> pd.Series:
        return content.map(lambda b: None if b is None else hashlib.new(algorithm, b).hexdigest())

    return digest


def file_checksums(files: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Lowercase hex digest of each file's exact bytes.

    SHA-256/384/512 run as Spark's ``sha2``; SHA3-256/384/512 run in an
    Arrow-batched UDF over ``hashlib``.  Any other name (``md5`` included)
    raises ``ValueError`` before a plan is built.
    """
    algo = algorithm.lower()
    if algo in SHA2_BITS:
        digest = F.sha2(F.col("content"), SHA2_BITS[algo])
    elif algo in SHA3_ALGORITHMS:
        digest = _sha3_digest(algo)(F.col("content"))
    else:
        raise ValueError(f"unsupported digest algorithm: {algorithm!r}")
    return files.select("key", F.lit(algo).alias("algorithm"), digest.alias("digest"))


def validate_envelopes(files: DataFrame) -> DataFrame:
    """``key, status, record_count`` per file, by the first failing envelope check."""
    return envelope_status(files).select(
        "key", "status", F.when(F.col("status") == "ok", F.col("record_count")).alias("record_count")
    )


def _missing_keys(record: Column) -> Column:
    required = F.array(*[F.lit(k) for k in sorted(REQUIRED_FIELDS)])
    return F.when(
        record.startswith("{"), F.array_sort(F.array_except(required, F.json_object_keys(record)))
    ).otherwise(required)


def validate_required_fields(files: DataFrame) -> DataFrame:
    """Per valid file: does the first record carry the four required keys?

    A key with a null value counts as present and an empty list passes.
    ``records_failing`` counts every element that is not an object or lacks
    a required key.
    """
    env = decode_envelopes(files).where(F.col("status") == "ok")
    first = F.get(F.col("records"), 0)
    missing_first = F.when(F.size("records") == 0, F.array().cast("array<string>")).otherwise(
        _missing_keys(first)
    )
    failing = F.size(F.filter("records", lambda r: F.size(_missing_keys(r)) > 0)).cast("bigint")
    return env.select(
        "key",
        (F.size(missing_first) == 0).alias("first_ok"),
        missing_first.alias("missing_fields"),
        failing.alias("records_failing"),
    )


def _raw_copies(inventory: DataFrame) -> DataFrame:
    raw = inventory.where(F.col("key").startswith("raw/"))
    return raw.select(F.substring("key", len("raw/") + 1, 1 << 30).alias("key")).distinct()


def _processed_copies(inventory: DataFrame) -> DataFrame:
    """Log keys that have a processed copy: ``x.json.gz`` may lie there as ``x.json.json`` or as ``x.json``."""
    rest = F.substring("key", len("processed/") + 1, 1 << 30)
    log_keys = F.array(F.regexp_replace(rest, r"\.json\z", ".gz"), F.concat(rest, F.lit(".gz")))
    proc = inventory.where(F.col("key").startswith("processed/") & F.col("key").endswith(".json"))
    return proc.select(F.explode(log_keys).alias("key"), "size").groupBy("key").agg(
        F.max((F.col("size") > 0).cast("int")).alias("__nonempty")
    )


def _reached(objects: DataFrame, inventory: DataFrame) -> DataFrame:
    m = manifest(objects).select("key")
    raw = _raw_copies(inventory).withColumn("__raw", F.lit(1))
    proc = _processed_copies(inventory).withColumn("__proc", F.lit(1))
    return m.join(raw, "key", "left").join(proc, "key", "left")


def stage_counts(objects: DataFrame, inventory: DataFrame) -> DataFrame:
    """Manifest files that reached the raw and processed zones (one row)."""
    return _reached(objects, inventory).agg(
        F.count(F.lit(1)).alias("s3_files"),
        F.count_if(F.col("__raw").isNotNull()).alias("downloaded_files"),
        F.count_if(F.col("__proc").isNotNull()).alias("processed_files"),
    )


def _status_word(rate: Column) -> Column:
    return F.when(rate >= 100, "SUCCESS").when(rate > 0, "PARTIAL_SUCCESS").otherwise("FAILURE")


def _rate(part: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0)).cast("double")


def integrity_summary(objects: DataFrame, inventory: DataFrame) -> DataFrame:
    """Counts, success rate and status of an earlier ingest, from the listings.

    A processed copy of size 0 is a failed decompression and does not count.
    """
    counts = _reached(objects, inventory).agg(
        F.count(F.lit(1)).alias("total_s3_files"),
        F.count_if(F.col("__raw").isNotNull()).alias("downloaded_files"),
        F.count_if(F.col("__nonempty") == 1).alias("processed_files"),
    )
    rate = _rate(F.col("processed_files"), F.col("total_s3_files"))
    return counts.select(
        "total_s3_files", "downloaded_files", "processed_files",
        rate.alias("success_rate"), _status_word(rate).alias("status"),
        (F.col("total_s3_files") - F.col("processed_files")).alias("issues_found"),
    )


def file_outcomes(objects: DataFrame, files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Per manifest key: ``landed, size_ok, decompressed, json_valid`` and ``stage``.

    Landed files are decoded where they lie (status only, nothing shuffled
    but keys), then joined to the manifest; a caller that has decoded the
    files already passes their ``key, status`` instead.  ``stage`` is the
    first stage the file fails - ``download``, ``decompression`` or
    ``validation`` - or NULL.
    """
    m = manifest(objects).select("key", F.col("size").alias("__msize"))
    landed = files.select("key", F.col("size").alias("__lsize"))
    if status is None:
        status = envelope_status(files)
    status = status.select("key", "status")
    joined = m.join(landed, "key", "left").join(status, "key", "left")
    landed_flag = F.col("__lsize").isNotNull()
    size_ok = landed_flag & (F.col("__lsize") == F.col("__msize"))
    decompressed = size_ok & F.coalesce(F.col("status") != "unreadable", F.lit(False))
    valid = decompressed & F.coalesce(F.col("status") == "ok", F.lit(False))
    stage = (
        F.when(~size_ok, "download")
        .when(~decompressed, "decompression")
        .when(~valid, "validation")
    )
    return joined.select(
        "key",
        landed_flag.alias("landed"),
        size_ok.alias("size_ok"),
        decompressed.alias("decompressed"),
        valid.alias("json_valid"),
        stage.alias("stage"),
    )


def failed_files(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Real manifest keys lost at download, decompression or validation."""
    out = file_outcomes(objects, files)
    return out.where(F.col("stage").isNotNull()).select("key", "stage")


def integrity_report(objects: DataFrame, files: DataFrame) -> DataFrame:
    """One row: files passing each stage, success rate, status and issues."""
    return integrity_report_from_outcomes(file_outcomes(objects, files))


def integrity_report_from_outcomes(out: DataFrame) -> DataFrame:
    """The counts row of :func:`integrity_report` from per-file outcomes."""
    counts = out.agg(
        F.count(F.lit(1)).alias("total_s3_files"),
        F.count_if("size_ok").alias("downloaded_files"),
        F.count_if("decompressed").alias("decompressed_files"),
        F.count_if("json_valid").alias("validated_json_files"),
    )
    rate = _rate(F.col("validated_json_files"), F.col("total_s3_files"))
    return counts.select(
        "total_s3_files", "downloaded_files", "decompressed_files", "validated_json_files",
        rate.alias("success_rate"), _status_word(rate).alias("status"),
        (F.col("total_s3_files") - F.col("validated_json_files")).alias("issues_found"),
    )


# The failed-key lists of a report, by the stage whose failures they hold.
FAILURE_LISTS = {
    "failed_downloads": "download",
    "failed_decompressions": "decompression",
    "failed_validations": "validation",
}


def document_from_outcomes(out: DataFrame, list_keys: bool = False) -> DataFrame:
    """The integrity report row from per-file outcomes (see :func:`file_outcomes`).

    ``list_keys`` embeds the sorted failed keys of each stage.  One row then
    holds them all, so for large archives read the failure table instead
    (:func:`failed_files`), which is written beside every report.
    """

    def keys_at(stage: str) -> Column:
        return F.array_sort(
            F.coalesce(
                F.collect_list(F.when(F.col("stage") == stage, F.col("key"))),
                F.array().cast("array<string>"),
            )
        )

    agg = out.agg(
        F.count(F.lit(1)).alias("total_s3_files"),
        F.count_if("size_ok").alias("downloaded_files"),
        F.count_if("decompressed").alias("decompressed_files"),
        F.count_if("json_valid").alias("validated_json_files"),
        *[keys_at(stage).alias(name) for name, stage in FAILURE_LISTS.items() if list_keys],
    )
    rate = _rate(F.col("validated_json_files"), F.col("total_s3_files"))
    return agg.select(
        F.current_timestamp().alias("report_time"),
        "total_s3_files", "downloaded_files", "decompressed_files", "validated_json_files",
        *[name for name in FAILURE_LISTS if list_keys],
        rate.alias("success_rate"), _status_word(rate).alias("status"),
        (F.col("total_s3_files") - F.col("validated_json_files")).alias("issues_found"),
    )


def screen_object_keys(objects: DataFrame) -> DataFrame:
    """Per distinct key: accepted, or the first safety rule it breaks."""
    k = F.col("key")
    reason = (
        F.when(F.char_length(k) == 0, "empty")
        .when(F.char_length(k) > MAX_KEY_CHARS, "too_long")
        .when(k.contains(".."), "dot_dot")
        .when(k.startswith("/"), "leading_slash")
        .when(k.rlike(CONTROL_CHAR_PATTERN), "control_char")
    )
    keys = objects.select("key").distinct()
    return keys.select("key", reason.isNull().alias("accepted"), reason.alias("reason"))


def screen_file_names(objects: DataFrame) -> DataFrame:
    """Per distinct key: its name after the last '/', and whether the name is safe."""
    name = F.substring_index(F.col("key"), "/", -1)
    reason = (
        F.when(F.char_length("name") == 0, "empty")
        .when(F.char_length("name") > MAX_NAME_CHARS, "too_long")
        .when(F.col("name").contains(".."), "dot_dot")
        .when(F.col("name").startswith("."), "leading_dot")
        .when(~F.col("name").rlike(SAFE_NAME_PATTERN), "bad_char")
    )
    keys = objects.select("key").distinct().withColumn("name", name)
    return keys.select("key", "name", reason.isNull().alias("accepted"), reason.alias("reason"))


def scrub(col: Column | str) -> Column:
    """Safe-to-log text: NULL becomes 'None', then cap at 500 code points and
    replace CR, LF, TAB, NUL and ESC with '_' one for one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("None")).otherwise(
        F.regexp_replace(F.substring(c, 1, SCRUB_MAX_CHARS), SCRUB_PATTERN, "_")
    )


def scrub_text(df: DataFrame, columns=("userAgent", "sourceIPAddress")) -> DataFrame:
    """Apply :func:`scrub` to the named columns, keeping the others."""
    out = df
    for name in columns:
        out = out.withColumn(name, scrub(name))
    return out


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating the same answers over tables registered under their own
# names, for tests.

_MANIFEST_SQL = r"""
WITH m AS (
  SELECT key, any_value(size) AS size FROM log_objects
  WHERE regexp_matches(key, '^AWSLogs/[^/]+/CloudTrail/') AND ends_with(key, '.gz')
  GROUP BY key
),
raw_copies AS (SELECT DISTINCT substr(key, 5) AS key FROM zone_inventory WHERE starts_with(key, 'raw/')),
proc_copies AS (
  SELECT k AS key, bool_or(size > 0) AS nonempty FROM (
    SELECT unnest([substr(r, 1, length(r) - 5) || '.gz', r || '.gz']) AS k, size
    FROM (SELECT substr(key, 11) AS r, size FROM zone_inventory WHERE starts_with(key, 'processed/') AND ends_with(key, '.json'))
  ) GROUP BY k
),
reached AS (
  SELECT m.key, rc.key IS NOT NULL AS downloaded, pc.key IS NOT NULL AS processed,
         coalesce(pc.nonempty, false) AS nonempty
  FROM m LEFT JOIN raw_copies rc ON rc.key = m.key LEFT JOIN proc_copies pc ON pc.key = m.key
)
"""

STAGE_COUNTS_SQL = _MANIFEST_SQL + (
    "SELECT CAST(count(*) AS BIGINT) AS s3_files, CAST(count(*) FILTER (WHERE downloaded) AS BIGINT) AS downloaded_files, "
    "CAST(count(*) FILTER (WHERE processed) AS BIGINT) AS processed_files FROM reached"
)

INTEGRITY_SUMMARY_SQL = _MANIFEST_SQL + r"""
, c AS (
  SELECT CAST(count(*) AS BIGINT) AS total_s3_files,
         CAST(count(*) FILTER (WHERE downloaded) AS BIGINT) AS downloaded_files,
         CAST(count(*) FILTER (WHERE nonempty) AS BIGINT) AS processed_files
  FROM reached
), r AS (
  SELECT *, CASE WHEN total_s3_files = 0 THEN 0.0 ELSE processed_files * 100.0 / total_s3_files END AS success_rate FROM c
)
SELECT total_s3_files, downloaded_files, processed_files, CAST(success_rate AS DOUBLE) AS success_rate,
       CASE WHEN success_rate >= 100 THEN 'SUCCESS' WHEN success_rate > 0 THEN 'PARTIAL_SUCCESS' ELSE 'FAILURE' END AS status,
       total_s3_files - processed_files AS issues_found
FROM r
"""

VERIFY_LANDED_SIZES_SQL = _MANIFEST_SQL + r"""
SELECT m.key, m.size AS manifest_size, f.size AS landed_size,
       CASE WHEN f.size IS NULL THEN 'missing' WHEN f.size <> m.size THEN 'size_mismatch' ELSE 'ok' END AS verdict
FROM m LEFT JOIN log_files f ON f.key = m.key
"""

FILE_CHECKSUMS_SQL = "SELECT key, 'sha256' AS algorithm, sha256(content) AS digest FROM log_files"

SCREEN_OBJECT_KEYS_SQL = r"""
SELECT key, reason IS NULL AS accepted, reason FROM (
  SELECT key, CASE WHEN length(key) = 0 THEN 'empty'
                   WHEN length(key) > 1024 THEN 'too_long'
                   WHEN contains(key, '..') THEN 'dot_dot'
                   WHEN starts_with(key, '/') THEN 'leading_slash'
                   WHEN regexp_matches(key, '[\x00-\x1f]') THEN 'control_char' END AS reason
  FROM (SELECT DISTINCT key FROM log_objects)
)
"""

SCREEN_FILE_NAMES_SQL = r"""
SELECT key, name, reason IS NULL AS accepted, reason FROM (
  SELECT key, name, CASE WHEN length(name) = 0 THEN 'empty'
                         WHEN length(name) > 255 THEN 'too_long'
                         WHEN contains(name, '..') THEN 'dot_dot'
                         WHEN starts_with(name, '.') THEN 'leading_dot'
                         WHEN NOT regexp_full_match(name, '[A-Za-z0-9._-]+') THEN 'bad_char' END AS reason
  FROM (SELECT key, regexp_extract(key, '([^/]*)$', 1) AS name FROM (SELECT DISTINCT key FROM log_objects))
)
"""
