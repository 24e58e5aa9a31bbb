"""Decoding of gzipped JSON envelopes, one log file at a time.

Spark has no gzip function for binary columns, and its JSON reader is looser
than the envelope rules (it accepts a second document after the first, and
turns malformed, missing and non-list ``Records`` alike into NULL).  So this
is the one place where Python runs per file: Arrow batches of ``(key,
content)`` rows go through ``mapInArrow``, each file is decompressed and
parsed by the standard library, and the result comes back as columns.
Everything after this step - exploding records, projecting fields, filtering
and aggregating - is plain Spark.
"""

from __future__ import annotations

import functools
import gzip
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from auditlens.schema import ENVELOPE_SCHEMA, TEXT_SCHEMA

# Flush an output batch once this many characters of records are buffered, so
# that a partition of large files never builds one huge Arrow batch.
_FLUSH_CHARS = 32 * 1024 * 1024

_ENVELOPE_ARROW = pa.schema(
    [
        ("key", pa.string()),
        ("status", pa.string()),
        ("record_count", pa.int32()),
        ("first_index", pa.int32()),
        ("records", pa.list_(pa.string())),
    ]
)
_TEXT_ARROW = pa.schema(
    [("key", pa.string()), ("decompressed", pa.bool_()), ("text", pa.string())]
)


# Begins the text of a number until its record is written again.  It is random,
# so no log text holds it.
_NUMBER_MARK = uuid.uuid4().hex
_MARKED_NUMBER = re.compile(f'"{_NUMBER_MARK}([^"]*)"')


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _whole_number(text: str) -> int | str:
    return int(text) if len(text) < 19 and text != "-0" else _NUMBER_MARK + text


def _parse(text: str):
    # Numbers that Python would round or rewrite stay marked text, for _compact.
    return json.loads(text, parse_constant=_reject_constant, parse_float=_NUMBER_MARK.__add__,
                      parse_int=_whole_number)


def decompress_text(content: bytes | None) -> str | None:
    """Decode one or more complete gzip members as UTF-8; None when that fails.

    Empty content decodes to empty text.
    """
    if content is None:
        return None
    try:
        raw = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse_envelope(content: bytes | None) -> tuple[str, list | None]:
    """Classify one log file by the first envelope check it fails.

    Returns ``(status, records)``; ``records`` is the ``Records`` list when
    the status is ``ok``, to be written by ``_compact``.  A repeated key inside
    an object keeps its last occurrence, as the standard parser does.
    """
    text = decompress_text(content)
    if text is None:
        return "unreadable", None
    try:
        doc = _parse(text)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if "Records" not in doc:
        return "missing_records", None
    records = doc["Records"]
    if not isinstance(records, list):
        return "records_not_list", None
    return "ok", records


def _compact(value, ensure_ascii: bool = False) -> str:
    # Compact text in the record's own key order, numbers as they were read; a
    # repeated key appears once.
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=ensure_ascii)
    return _MARKED_NUMBER.sub(r"\1", text) if _NUMBER_MARK in text else text


def _only(record, fields: tuple[str, ...] | None):
    if fields is None or not isinstance(record, dict):
        return record
    return {name: record[name] for name in fields if name in record}


def _records_array(rows: list) -> pa.Array:
    try:
        return pa.array(rows, type=pa.list_(pa.string()))
    except (UnicodeEncodeError, pa.ArrowException):
        # A JSON escape can denote a lone surrogate, which UTF-8 cannot carry;
        # fall back to ASCII escapes for the records of this batch.
        fixed = [
            None
            if recs is None
            else [_compact(_parse(r), ensure_ascii=True) for r in recs]
            for recs in rows
        ]
        return pa.array(fixed, type=pa.list_(pa.string()))


def _envelope_batches(batches, keep_records: bool = True, carry: tuple[str, ...] = (),
                      chunk: int | None = None, fields: tuple[str, ...] | None = None):
    """Decode Arrow batches of ``key, content`` (plus carried columns).

    One output row per file, or - with ``chunk`` - one row per run of at most
    ``chunk`` records, whose ``first_index`` is the position of its first
    record in ``Records``.  Output batches are flushed once they hold about
    ``_FLUSH_CHARS`` characters of records.
    """
    rows: dict[str, list] = {n: [] for n in ("key", "status", "record_count", "first_index", "records")}
    carried: dict[str, list] = {name: [] for name in carry}
    types: dict[str, pa.DataType] = {}
    buffered = 0

    def flush():
        arrays = [
            pa.array(rows["key"], type=pa.string()),
            pa.array(rows["status"], type=pa.string()),
            pa.array(rows["record_count"], type=pa.int32()),
            pa.array(rows["first_index"], type=pa.int32()),
            _records_array(rows["records"]),
        ]
        columns = list(_ENVELOPE_ARROW)
        for name in carry:
            arrays.append(pa.array(carried[name], type=types[name]))
            columns.append(pa.field(name, types[name]))
        for values in list(rows.values()) + list(carried.values()):
            values.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(columns))

    for batch in batches:
        extra = {name: batch.column(name).to_pylist() for name in carry}
        for name in carry:
            types[name] = batch.schema.field(name).type
        # One content at a time, so that a batch isn't held twice.
        contents = zip(batch.column("key").to_pylist(), (content.as_py() for content in batch.column("content")))
        for i, (key, content) in enumerate(contents):
            status, recs = parse_envelope(content)
            count = None if recs is None else len(recs)
            if recs is None or not keep_records:
                pieces = [(None, None)]
            else:
                texts = [_compact(_only(r, fields)) for r in recs]
                step = chunk or max(len(texts), 1)
                pieces = [(start, texts[start:start + step]) for start in range(0, max(len(texts), 1), step)]
            for first, texts in pieces:
                rows["key"].append(key)
                rows["status"].append(status)
                rows["record_count"].append(count)
                rows["first_index"].append(first)
                rows["records"].append(texts)
                for name in carry:
                    carried[name].append(extra[name][i])
                buffered += sum(len(t) for t in texts) if texts else 0
                if buffered >= _FLUSH_CHARS:
                    yield flush()
                    buffered = 0
    if rows["key"]:
        yield flush()


def _text_batches(batches):
    """Decompress Arrow batches of ``key, content``; output is flushed by size, as for envelopes."""
    rows: list[dict] = []
    buffered = 0
    for batch in batches:
        for key, content in zip(batch.column("key").to_pylist(), batch.column("content")):
            text = decompress_text(content.as_py())
            rows.append({"key": key, "decompressed": text is not None, "text": text})
            buffered += len(text or "")
            if buffered >= _FLUSH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=_TEXT_ARROW)
                rows, buffered = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_TEXT_ARROW)


# Session setting: how many tasks at least decode a batch of log files.  Unset, files are decoded where they are scanned.
DECODE_TASKS_SETTING = "spark.auditlens.decode.tasks"


def spread_files(files: DataFrame) -> DataFrame:
    """Deal the (still compressed) files to as many tasks as the session asks for, or more.

    A table stored as one large row group scans as a single partition, which
    would leave all decoding to one core; setting ``DECODE_TASKS_SETTING``
    spreads it.  Shares over Spark's advisory partition size are split again,
    so what one task holds in memory doesn't grow with the table.
    """
    tasks = files.sparkSession.conf.get(DECODE_TASKS_SETTING, None)
    if tasks is None or files.isStreaming:
        return files
    return files.hint("rebalance", int(tasks))


def decode_envelopes(files: DataFrame, carry: tuple[str, ...] = (), chunk: int | None = None,
                     fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per log file: ``key, status, record_count, records``.

    ``files`` needs ``key`` and ``content`` columns.  ``status`` is the first
    failing envelope check (``unreadable``, ``invalid_json``, ``not_object``,
    ``missing_records``, ``records_not_list``) or ``ok``; ``records`` holds
    each element of a valid ``Records`` list as compact JSON text.  Columns
    named in ``carry`` (such as ``last_modified``) pass through unchanged, so
    file-level facts reach the records without a join.  With ``chunk``, a
    file's records come as several rows of at most ``chunk`` records each,
    ``first_index`` giving each row's offset, so no single row grows with the
    size of one file.  With ``fields``, only these top-level fields of a record
    are written out again, which saves most of the work where few are needed.
    """
    pairs = spread_files(files.select("key", "content", *carry))
    schema = T.StructType(
        list(ENVELOPE_SCHEMA.fields) + [files.schema[name] for name in carry]
    )
    if not carry and chunk is None and fields is None:
        return pairs.mapInArrow(_envelope_batches, schema)
    return pairs.mapInArrow(
        functools.partial(_envelope_batches, carry=tuple(carry), chunk=chunk, fields=fields), schema
    )


def decode_texts(files: DataFrame) -> DataFrame:
    """One row per log file: ``key, decompressed, text``."""
    pairs = spread_files(files.select("key", "content"))
    return pairs.mapInArrow(_text_batches, TEXT_SCHEMA)


def _status_batches(batches):
    return _envelope_batches(batches, keep_records=False)


def envelope_status(files: DataFrame) -> DataFrame:
    """``key, status, record_count`` per file; records are not serialised."""
    pairs = spread_files(files.select("key", "content"))
    return pairs.mapInArrow(_status_batches, ENVELOPE_SCHEMA).drop("records", "first_index")

