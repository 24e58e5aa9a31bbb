"""An archive read from a folder tree agrees with the same files read from a table."""

from __future__ import annotations

import os

from conftest import data_dir
from auditlens.sources import archive as S
from auditlens.sources import events as E


def test_folder_and_table_agree(spark, scratch):
    table = S.read_table(spark, data_dir("sf0.001"), "log_files")
    root = os.path.join(scratch, "archive")
    for row in table.select("key", "content").collect():
        path = os.path.join(root, row["key"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(row["content"])
    folder = S.archive_files(spark, root)
    # binaryFile skips zero-byte files, so compare the non-empty ones.
    nonempty = table.where("size > 0")
    assert sorted(r["key"] for r in folder.select("key").collect()) == sorted(r["key"] for r in nonempty.select("key").collect())
    listing = {r["key"]: r["size"] for r in S.list_archive(spark, root).collect()}
    assert listing == {r["key"]: r["size"] for r in nonempty.select("key", "size").collect()}
    a = sorted(map(tuple, E.events(folder).select("source_file", "record_index", "eventID", "event_ts").collect()))
    b = sorted(map(tuple, E.events(table).select("source_file", "record_index", "eventID", "event_ts").collect()))
    assert a == b


def test_only_folders_of_the_range_are_listed(spark, scratch):
    root = os.path.join(scratch, "archive")
    days = ["2026/02/27", "2026/02/28", "2026/03/01", "2026/03/02"]
    keys = [f"AWSLogs/{account}/CloudTrail/{region}/{day}/a.json.gz" for account in ("1", "2") for region in ("r", "s") for day in days]
    for key in keys:
        os.makedirs(os.path.dirname(os.path.join(root, key)))
        with open(os.path.join(root, key), "wb") as fh:
            fh.write(b"x")

    def found(*args, **options):
        return sorted(row["key"] for row in S.list_archive(spark, root, "*.gz", *args, **options).collect())

    assert found() == keys
    assert found("2026-02-28", "2026-03-01") == [key for key in keys if "02/28" in key or "03/01" in key]
    assert found("2026-03-02", account="2", region="s") == [keys[-1]]
    assert found("2026-04-01", "2026-05-01") == [] and found("2026-03-01", account="3") == []
    listed = S.archive_files(spark, root, start="2026-02-28", end="2026-03-31").inputFiles()
    assert len(listed) == 12 and not any("02/27" in path for path in listed)
