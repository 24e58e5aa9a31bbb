"""Schemas of the audit event and of the files that carry it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 declared audit fields, in declared order.
DECLARED_FIELDS = [
    "eventVersion",
    "userIdentity",
    "eventTime",
    "eventSource",
    "eventName",
    "awsRegion",
    "sourceIPAddress",
    "userAgent",
    "requestParameters",
    "responseElements",
    "requestID",
    "eventID",
    "eventType",
    "recipientAccountId",
    "sharedEventID",
    "vpcEndpointId",
    "eventCategory",
]

# Keys a record must carry to count as a well-formed audit record.
REQUIRED_FIELDS = ["eventVersion", "eventTime", "eventSource", "eventName"]

# Every top-level field is read as text: strings as themselves, nested values
# as compact JSON, null or absent as NULL.  No schema inference pass is made.
RECORD_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in DECLARED_FIELDS]
)

# The identity paths the investigations read out of userIdentity.
IDENTITY_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField("userName", T.StringType(), True),
        T.StructField("arn", T.StringType(), True),
        T.StructField("accessKeyId", T.StringType(), True),
        T.StructField(
            "sessionContext",
            T.StructType(
                [
                    T.StructField(
                        "sessionIssuer",
                        T.StructType(
                            [
                                T.StructField("userName", T.StringType(), True),
                                T.StructField("arn", T.StringType(), True),
                            ]
                        ),
                        True,
                    )
                ]
            ),
            True,
        ),
    ]
)

# The audit event frame: the 17 fields, the whole record, and our own
# parsed time, date and provenance columns.
EVENT_COLUMNS = DECLARED_FIELDS + [
    "raw_record",
    "event_ts",
    "event_date",
    "source_file",
    "record_index",
]

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in DECLARED_FIELDS]
    + [
        T.StructField("raw_record", T.StringType(), True),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("record_index", T.IntegerType(), True),
    ]
)

# Identity values that an ingested event table also keeps as columns of their
# own, so that looking for one of them can skip files.
SEARCH_COLUMNS = ["userName", "accessKeyId"]

# One row per log file after decoding (or per run of records of a large file):
# its key, the first envelope check it fails (or "ok"), the record count, the
# position of the row's first record, and the records as compact JSON text.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("record_count", T.IntegerType(), True),
        T.StructField("first_index", T.IntegerType(), True),
        T.StructField("records", T.ArrayType(T.StringType(), True), True),
    ]
)

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("decompressed", T.BooleanType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

# Envelope checks in the order they are applied; the first failure is reported.
ENVELOPE_STATUSES = [
    "unreadable",
    "invalid_json",
    "not_object",
    "missing_records",
    "records_not_list",
    "ok",
]
