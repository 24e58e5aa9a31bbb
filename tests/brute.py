"""A deliberately naive, single-process model of the archive semantics.

It decodes every log file with the standard library and answers the same
questions with plain Python loops.  Tests compare the Spark jobs with it on
small tables; it has no Spark code and shares no code with the library.
"""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import hashlib
import json
import re
import zlib

import pyarrow.parquet as pq

FIELDS = [
    "eventVersion", "userIdentity", "eventTime", "eventSource", "eventName", "awsRegion",
    "sourceIPAddress", "userAgent", "requestParameters", "responseElements", "requestID",
    "eventID", "eventType", "recipientAccountId", "sharedEventID", "vpcEndpointId", "eventCategory",
]
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
LOG_KEY_RE = re.compile(r"AWSLogs/([^/]+)/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/(.+)", re.S)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def gunzip_text(content: bytes):
    try:
        raw = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def classify(content: bytes):
    text = gunzip_text(content)
    if text is None:
        return "unreadable", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if "Records" not in doc:
        return "missing_records", None
    if not isinstance(doc["Records"], list):
        return "records_not_list", None
    return "ok", doc["Records"]


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def parse_time(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def path(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or obj.get(k) is None:
            return None
        obj = obj[k]
    return as_text(obj)


def events(files: list[dict]) -> list[dict]:
    out = []
    for f in files:
        status, recs = classify(f["content"])
        if status != "ok":
            continue
        for i, rec in enumerate(recs):
            if not isinstance(rec, dict):
                continue
            e = {name: as_text(rec.get(name)) for name in FIELDS}
            e["_rec"] = rec
            e["event_ts"] = parse_time(rec.get("eventTime")) if isinstance(rec.get("eventTime"), str) else None
            e["event_date"] = e["event_ts"].date() if e["event_ts"] else None
            e["source_file"] = f["key"]
            e["record_index"] = i
            e["last_modified"] = f.get("last_modified")
            ui = rec.get("userIdentity")
            e["userType"] = path(ui, "type")
            e["userName"] = path(ui, "userName")
            e["accessKeyId"] = path(ui, "accessKeyId")
            e["userArn"] = path(ui, "arn")
            e["roleName"] = path(ui, "sessionContext", "sessionIssuer", "userName")
            e["issuerArn"] = path(ui, "sessionContext", "sessionIssuer", "arn")
            e["errorCode"] = path(rec.get("responseElements"), "errorCode")
            e["topErrorCode"] = path(rec, "errorCode")
            e["principal"] = e["issuerArn"] if e["userType"] == "AssumedRole" else e["userArn"]
            out.append(e)
    return out


def in_range(e, lo, hi):
    return e["event_date"] is not None and lo <= e["event_date"] <= hi


def contains_any(name, frags):
    return name is not None and any(f in name for f in frags)


def group(rows, keyf):
    g = collections.defaultdict(list)
    for r in rows:
        g[keyf(r)].append(r)
    return g


def distinct_nonnull(rows, col):
    return len({r[col] for r in rows if r[col] is not None})


def manifest(objects):
    keys = {}
    for o in objects:
        k = o["key"]
        if re.match(r"AWSLogs/[^/]+/CloudTrail/", k) and k.endswith(".gz"):
            keys[k] = o
    return keys


def outcomes(objects, files):
    landed = {f["key"]: f for f in files}
    out = {}
    for k, o in manifest(objects).items():
        f = landed.get(k)
        if f is None or f["size"] != o["size"]:
            out[k] = "download"
            continue
        status, _ = classify(f["content"])
        if status == "unreadable":
            out[k] = "decompression"
        elif status != "ok":
            out[k] = "validation"
        else:
            out[k] = None
    return out


def folder_day(key):
    m = LOG_KEY_RE.fullmatch(key)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


def components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def reach(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for src in list(adj):
        seen = {}
        frontier = [src]
        hop = 0
        while frontier:
            hop += 1
            nxt = []
            for node in frontier:
                for d in adj.get(node, ()):
                    if d not in seen:
                        seen[d] = hop
                        nxt.append(d)
            frontier = nxt
        for d, h in seen.items():
            out[(src, d)] = h
    return out


def digest(content, algorithm):
    return hashlib.new(algorithm, content).hexdigest()
