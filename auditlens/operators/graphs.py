"""Graph views of the archive: who shares addresses, and who can become whom.

Both are iterative joins over a distinct edge table.  Each round is a few
shuffle joins and aggregations, and the working tables are checkpointed to
the shared folder between rounds so plans stay short and a lost executor
costs one round, not the whole job.  The loops only collect a count or a
checksum per round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import identity, principal, record_error_code
from auditlens.session import cut_lineage

# Actions whose success lets the caller act as another role.
ASSUME_ROLE_EVENTS = ("AssumeRole", "AssumeRoleWithSAML", "AssumeRoleWithWebIdentity")


def _signature(edges: DataFrame) -> tuple:
    # Count and XOR of edge hashes: order-free and overflow-free.
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return (row[0], row[1])


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node points its larger neighbours at the smallest node it sees.
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    low = both.groupBy("src").agg(F.least(F.first("src"), F.min("dst")).alias("m"))
    return (
        both.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours point at the smallest of them.
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected edge list ``src, dst``.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) contract every component
    to a star around its smallest node in O(log n) rounds; ``component`` is
    that smallest node.  Each round is two joins and two aggregations over
    the current edges, checkpointed to the shared folder; the loop only
    compares a count and a checksum of the edges.
    """
    current = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    before = _signature(current)
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        after = _signature(current)
        if after == before:
            break
        before = after
    # At the fixed point every edge joins a node to its component's smallest node.
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    ).distinct()


def principal_address_components(ev: DataFrame) -> DataFrame:
    """Connected components of the principal-address graph.

    Principals and addresses become nodes of one graph, principals tagged so
    that they sort before every address; the smallest node of a component is
    therefore its smallest principal, which names the component.  Principals
    that share no address are their own component.
    """
    # One scan of the archive: distinct (principal, address-or-NULL) pairs.
    pairs = cut_lineage(
        identity(ev)
        .select(principal().alias("principal"), F.col("sourceIPAddress").alias("address"))
        .where(F.col("principal").isNotNull())
        .distinct()
    )
    edges = pairs.where(F.col("address").isNotNull()).select(
        F.concat(F.lit("0"), "principal").alias("src"), F.concat(F.lit("1"), "address").alias("dst")
    )
    nodes = connected_components(edges)
    labelled = nodes.select(
        F.when(F.col("node").startswith("0"), "principal").otherwise("address").alias("kind"),
        F.expr("substring(node, 2)").alias("name"),
        F.expr("substring(component, 2)").alias("component"),
    )
    principals = pairs.select("principal").distinct()
    principal_labels = principals.join(
        labelled.where(F.col("kind") == "principal").select(F.col("name").alias("principal"), "component"),
        "principal",
        "left",
    ).select("principal", F.coalesce("component", "principal").alias("component"))
    sizes_p = principal_labels.groupBy("component").agg(F.count(F.lit(1)).alias("principals_in_component"))
    sizes_a = (
        labelled.where(F.col("kind") == "address")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("addresses_in_component"))
    )
    out = (
        principal_labels.join(sizes_p, "component")
        .join(sizes_a, "component", "left")
        .fillna(0, subset=["addresses_in_component"])
    )
    return out.select(
        "principal",
        "component",
        "principals_in_component",
        F.col("addresses_in_component").cast("bigint"),
    )


def role_assumption_edges(ev: DataFrame) -> DataFrame:
    """Distinct principal -> role ARN edges of successful role assumptions."""
    rows = identity(ev).withColumn("principal", principal())
    role = F.get_json_object(F.col("requestParameters"), "$.roleArn")
    return (
        rows.where(
            F.col("eventName").isin(*ASSUME_ROLE_EVENTS)
            & record_error_code().isNull()
            & F.col("principal").isNotNull()
        )
        .select(F.col("principal").alias("src"), role.alias("dst"))
        .where(F.col("dst").isNotNull())
        .distinct()
    )


def role_assumption_reach(ev: DataFrame) -> DataFrame:
    """Every role reachable from each principal, with the shortest hop count.

    Breadth-first expansion: the frontier holds pairs first reached in the
    last round; joining it to the edges and removing known pairs gives the
    next frontier.  Cycles end because known pairs are never re-added.
    """
    edges = cut_lineage(role_assumption_edges(ev))
    reached = cut_lineage(edges.select("src", "dst", F.lit(1).alias("hops")))
    frontier = reached
    for hop in itertools.count(2):
        step = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(edges.select(F.col("src").alias("mid"), "dst"), "mid")
            .select("src", "dst")
            .distinct()
        )
        fresh = cut_lineage(
            step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti").withColumn(
                "hops", F.lit(hop)
            )
        )
        if fresh.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(fresh))
        frontier = fresh
    return reached.select(
        F.col("src").alias("principal"), F.col("dst").alias("role_arn"), F.col("hops").cast("int")
    )
