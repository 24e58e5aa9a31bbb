"""Streaming jobs across a restart, compared with the batch answers."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from auditlens.streaming import jobs as S

FOLDER = "sf0.01"


def stage(spark, landing, batches, of=4):
    """Land the given quarters of the log files, oldest first, one file each."""
    files = spark.read.parquet(f"{data_dir(FOLDER)}/log_files.parquet")
    ranked = files.withColumn("__b", F.ntile(of).over(Window.orderBy("last_modified", "key")) - 1)
    for b in batches:
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(landing)


def redeliver_first(spark, landing):
    files = spark.read.parquet(f"{data_dir(FOLDER)}/log_files.parquet")
    files.orderBy("last_modified", "key").limit(1).coalesce(1).write.mode("append").parquet(landing)


def two_starts(spark, scratch, start, redeliver=False):
    landing = os.path.join(scratch, "landing")
    stage(spark, landing, [0, 1])
    start(landing).awaitTermination()
    stage(spark, landing, [2, 3])
    if redeliver:
        redeliver_first(spark, landing)
    start(landing).awaitTermination()


@pytest.fixture(scope="module")
def model():
    files = brute.table(data_dir(FOLDER), "log_files")
    return files, brute.events(files)


def test_a_stream_has_no_more_state_partitions_than_the_cluster_runs_at_once(spark, scratch):
    before = spark.conf.get(S.SHUFFLE_PARTITIONS)
    spark.conf.set(S.SHUFFLE_PARTITIONS, "40")
    try:
        landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
        stage(spark, landing, [0])
        S.stream_service_usage(spark, landing, os.path.join(scratch, "usage"), checkpoint).awaitTermination()
        assert spark.conf.get(S.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(S.SHUFFLE_PARTITIONS, before)
    partitions = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
