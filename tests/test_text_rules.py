"""Key, file-name and text-safety rules on random text, against direct Python rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditlens.operators import integrity as V

T0 = dt.datetime(2026, 3, 1)
# Random text mixing path characters, dots, controls and non-ASCII letters.
TEXT = st.text(alphabet=st.sampled_from(list("ab/._-Z9 \t\n\r\x00\x1b\x7fé字😀")), max_size=40)


def key_reason(k: str):
    if len(k) == 0:
        return "empty"
    if len(k) > 1024:
        return "too_long"
    if ".." in k:
        return "dot_dot"
    if k.startswith("/"):
        return "leading_slash"
    if any(ord(c) < 32 for c in k):
        return "control_char"
    return None


def name_reason(k: str):
    name = k.rsplit("/", 1)[-1]
    if len(name) == 0:
        return "empty"
    if len(name) > 255:
        return "too_long"
    if ".." in name:
        return "dot_dot"
    if name.startswith("."):
        return "leading_dot"
    if not re.fullmatch(r"[A-Za-z0-9._-]+", name):
        return "bad_char"
    return None


def scrub(v):
    if v is None:
        return "None"
    v = v[:500]
    for ch in "\r\n\t\x00\x1b":
        v = v.replace(ch, "_")
    return v


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_key_and_name_rules(spark, keys):
    objects = spark.createDataFrame([(k, 1, '"e"', T0) for k in keys],
                                    "key string, size bigint, etag string, last_modified timestamp")
    got = {r["key"]: r["reason"] for r in V.screen_object_keys(objects).collect()}
    assert got == {k: key_reason(k) for k in keys}
    got = {r["key"]: (r["name"], r["reason"]) for r in V.screen_file_names(objects).collect()}
    assert got == {k: (k.rsplit("/", 1)[-1], name_reason(k)) for k in keys}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT, st.text(max_size=700)), min_size=1, max_size=40))
def test_scrub_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, userAgent string")
    got = {r["i"]: r["userAgent"] for r in V.scrub_text(df, ["userAgent"]).collect()}
    assert got == {i: scrub(v) for i, v in enumerate(values)}
