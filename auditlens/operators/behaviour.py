"""Behavioural baselines beyond fixed thresholds.

* address clusters: k-means over per-address behaviour features, with the
  distance to the cluster centre as an outlier score;
* principal anomaly scores: each principal-day against that principal's own
  earlier days;
* hourly volume forecast: per service and hour, the expected volume from the
  same hour on earlier days, with gaps and bursts flagged.

All features are aggregated in Spark first, so the models see one row per
address, principal-day or service-hour, never raw events.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import identity, principal, record_error_code, response_error_code
from auditlens.session import cut_lineage

ADDRESS_FEATURES = [
    "log_events", "log_actions", "log_users", "log_regions", "error_share",
]


def address_features(ev: DataFrame) -> DataFrame:
    """Per non-NULL source address: volume, distinct actions, users, regions, error share."""
    rows = identity(ev).where(F.col("sourceIPAddress").isNotNull())
    is_error = record_error_code().isNotNull() | response_error_code().isNotNull()
    agg = rows.groupBy("sourceIPAddress").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("eventName").alias("unique_events"),
        F.count_distinct("userName").alias("unique_users"),
        F.count_distinct("awsRegion").alias("regions_accessed"),
        F.avg(is_error.cast("double")).alias("error_share"),
    )
    return agg.select(
        "*",
        F.log1p("event_count").alias("log_events"),
        F.log1p("unique_events").alias("log_actions"),
        F.log1p("unique_users").alias("log_users"),
        F.log1p("regions_accessed").alias("log_regions"),
    )


def address_behavior_clusters(ev: DataFrame, k: int = 4, outlier_sigmas: float = 3.0,
                              minority_share: float = 0.1, seed: int = 7) -> DataFrame:
    """Cluster addresses by behaviour and flag the unusual ones.

    Features are log-scaled counts and the error share, standardised; k-means
    (Spark ML, distributed) assigns clusters.  ``distance`` is the Euclidean
    distance to the assigned centre and ``cluster_size`` the number of
    addresses in the cluster.  ``outlier`` marks an address that is far from
    its centre (beyond the mean plus ``outlier_sigmas`` standard deviations
    of all distances) or that belongs to a minority cluster: taking clusters
    from the smallest up, those that together hold at most
    ``minority_share`` of all addresses (the large/small cluster split of
    cluster-based outlier scoring).  Extreme addresses can pull a centre onto
    themselves; they are then few rather than far.
    """
    # Materialised once: k-means makes several passes over the features.  A
    # fixed row order keeps the seeded initialisation reproducible.
    feats = cut_lineage(address_features(ev)).sortWithinPartitions("sourceIPAddress")
    n = feats.count()
    vec = VectorAssembler(inputCols=ADDRESS_FEATURES, outputCol="__raw").transform(feats)
    scaled = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    spark = ev.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(scaled).withColumn("__f", vector_to_array("features"))
    # The centre table has k rows; broadcasting it is bounded by k, not the data.
    with_centre = assigned.join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("__f", "centre", lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    scored = with_centre.withColumn("distance", dist)
    # Mean and spread of all distances: a global aggregate over the
    # (materialised) features, read back as one scalar.
    cut = scored.select(
        F.avg("distance") + outlier_sigmas * F.coalesce(F.stddev_pop("distance"), F.lit(0.0))
    ).scalar()
    # Cluster sizes: k rows, so the window and the broadcast are bounded by k.
    sizes = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    smallest_first = Window.orderBy("cluster_size", "cluster").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("__minority", F.sum("cluster_size").over(smallest_first) <= F.lit(minority_share * n))
    scored = scored.join(F.broadcast(sizes), "cluster")
    outlier = (F.col("distance") > cut) | F.col("__minority")
    return scored.select(
        "sourceIPAddress", "event_count", "unique_events", "unique_users", "regions_accessed",
        "error_share", F.col("cluster").cast("int"), "cluster_size", "distance", outlier.alias("outlier"),
    ).orderBy(F.col("distance").desc(), "sourceIPAddress")


def principal_anomaly_scores(ev: DataFrame, min_history_days: int = 3) -> DataFrame:
    """Score each principal-day against the principal's own earlier days.

    Daily features: events, distinct actions, distinct addresses, errors.
    For each feature the baseline is the mean and standard deviation over the
    principal's previous active days; the score is the largest absolute
    z-score (standard deviation floored at 1 so quiet baselines do not
    explode).  Days with fewer than ``min_history_days`` earlier days get a
    NULL score.  The window partitions principal-days, one row per active
    day, so even a very busy principal is a short partition.
    """
    rows = identity(ev).withColumn("principal", principal()).where(
        F.col("principal").isNotNull() & F.col("event_date").isNotNull()
    )
    is_error = record_error_code().isNotNull() | response_error_code().isNotNull()
    daily = rows.groupBy("principal", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("eventName").alias("actions"),
        F.count_distinct("sourceIPAddress").alias("addresses"),
        F.count_if(is_error).alias("errors"),
    )
    before = Window.partitionBy("principal").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    out = daily.withColumn("history_days", F.count(F.lit(1)).over(before))
    zs = []
    for feat in ["events", "actions", "addresses", "errors"]:
        mean = F.avg(feat).over(before)
        sd = F.greatest(F.coalesce(F.stddev_pop(feat).over(before), F.lit(0.0)), F.lit(1.0))
        out = out.withColumn(f"{feat}_z", (F.col(feat) - mean) / sd)
        zs.append(F.abs(F.col(f"{feat}_z")))
    score = F.when(F.col("history_days") >= min_history_days, F.greatest(*zs))
    return out.withColumn("score", score).select(
        "principal", "event_date", "events", "actions", "addresses", "errors",
        "history_days", "score",
    )


def hourly_volume_forecast(ev: DataFrame, lookback_days: int = 7, burst_sigmas: float = 3.0,
                           min_expected: float = 1.0) -> DataFrame:
    """Expected events per service and UTC hour, with gaps and bursts flagged.

    A service has a row for every hour from its first to its last active one,
    silent hours included, except those more than ``lookback_days`` days after
    its latest event: nothing is expected there, and so one absurd event time
    adds no more than a week of rows.  The forecast for an hour is the mean of
    the same hour of day over the previous ``lookback_days`` days, silent ones
    counting as 0; a gap is a silent hour whose forecast is at least
    ``min_expected``; a burst exceeds the forecast by more than
    ``burst_sigmas`` standard deviations (floored at 1).
    """
    rows = ev.where(F.col("event_ts").isNotNull())
    hour = F.floor(F.unix_timestamp("event_ts") / 3600)
    counts = rows.groupBy("eventSource", hour.alias("at")).agg(F.count(F.lit(1)).alias("events"))
    # Each active hour brings the silent ones up to the next, as far as its events are looked back at.
    service = Window.partitionBy("eventSource")
    following = F.coalesce(F.lead("at").over(service.orderBy("at")), F.col("at") + 1)
    last = F.least(following - 1, F.col("at") + 24 * lookback_days)
    filled = (
        counts.withColumns({"first": F.min("at").over(service), "last": last})
        .select("eventSource", "first", "events", F.posexplode(F.sequence("at", "last")).alias("silent", "at"))
        .withColumns({"events": F.when(F.col("silent") == 0, F.col("events")).otherwise(0), "day": F.floor(F.col("at") / 24)})
    )
    same_hour = Window.partitionBy("eventSource", F.pmod("at", F.lit(24))).orderBy("day").rangeBetween(-lookback_days, -1)
    # Days without a row had no events, so totals are shared among all days since the first.
    history = F.least(F.lit(lookback_days), F.floor((F.col("at") - F.col("first")) / 24))
    out = (
        filled.withColumns({
            "hour": F.timestamp_seconds(F.col("at") * 3600), "history": history,
            "sum": F.coalesce(F.sum("events").over(same_hour), F.lit(0)),
            "squares": F.coalesce(F.sum(F.col("events").cast("double") * F.col("events")).over(same_hour), F.lit(0.0)),
        })
        .withColumn("forecast", F.when(F.col("history") > 0, F.col("sum") / F.col("history")))
        .withColumn("__sd", F.sqrt(F.greatest(F.col("squares") / F.col("history") - F.col("forecast") * F.col("forecast"), F.lit(1.0))))
    )
    flag = (
        F.when(F.col("forecast").isNull(), None)
        .when((F.col("events") == 0) & (F.col("forecast") >= min_expected), "gap")
        .when(F.col("events") > F.col("forecast") + burst_sigmas * F.col("__sd"), "burst")
        .otherwise("normal")
    )
    return out.select(
        "eventSource", "hour", F.col("events").cast("bigint"), "forecast", "history", flag.alias("flag")
    )
