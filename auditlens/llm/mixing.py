"""Mixing sources to target weights down a tree of domains, languages and sources.

Budgets are shared out level by level, from the root to the leaves; whole
documents are then taken from each leaf in a seeded order until its budget is
met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.session import cut_lineage

Path = tuple[str, ...]
STEPS = 1024
SENT_LEAVES = 20_000


def _share_out(children: DataFrame) -> DataFrame:
    """Split each parent's ``total`` among its children: ``node, budget``.

    Children get tokens in proportion to their ``weight``, but no more than
    they have ``room`` for.  With children ordered by how soon they are full,
    running sums tell which ones are; the others share what those leave.
    """
    counted = children.withColumns({
        "room": F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0), "weight": F.when(F.col("room") > 0, F.col("weight")).otherwise(0.0),
    }).withColumn("full_at", F.coalesce(F.try_divide("room", "weight"), F.lit(0.0)))
    siblings = Window.partitionBy("parent")
    soonest = siblings.orderBy("full_at", "node")
    fuller = F.coalesce(F.sum("room").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    full = counted.withColumn("full", fuller + others * F.col("full_at") <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
    each = F.try_divide(left, F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings))
    return full.withColumn("each", each).select("node", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.col("each")).alias("budget"))


def leaf_budgets(leaves: DataFrame, depth: int, total: float, weights: dict[Path, float] | None = None,
                 smoothing: float = 0.7, max_epochs: float = 1) -> DataFrame:
    """Tokens to take from each leaf of the tree: ``leaf, budget``, for ``leaves`` with ``leaf`` (its path) and ``tokens``.

    A node's weight is given in ``weights`` by its path, or else its tokens to
    the power ``smoothing``, which lifts small sources.  A node holds
    ``max_epochs`` times its tokens.  Budgets run from the root down, and each
    node asks its children for no more than they hold: a leaf's shortage falls
    to its siblings, and to its parent's siblings only when those are full too.
    """
    spark = leaves.sparkSession
    given = spark.createDataFrame([(list(path), float(w)) for path, w in (weights or {}).items()], "node array<string>, given double")
    above = None
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("leaf", 1, level).alias("node")).agg(F.sum("tokens").cast("double").alias("held"))
        nodes = nodes.join(given, "node", "left").select(
            "node", F.slice("node", 1, level - 1).alias("parent"), (F.col("held") * max_epochs).alias("room"),
            F.coalesce("given", F.pow("held", F.lit(smoothing))).alias("weight"),
        )
        nodes = nodes.withColumn("total", F.lit(float(total))) if above is None else nodes.join(above, "parent")
        below = _share_out(nodes)
        above = below.select(F.col("node").alias("parent"), F.col("budget").alias("total"))
    return below.withColumnRenamed("node", "leaf")


def _with_leaf(rows: DataFrame, leaves: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a checkpointed table of leaves, which goes to every task if it is small enough."""
    return rows.join(F.broadcast(leaves) if leaves.count() <= SENT_LEAVES else leaves, "leaf", how)


def word_count(text: str = "text") -> Column:
    """White-space separated words of a text: the token measure unless another is given."""
    return F.size(F.array_remove(F.split(whole_text(text), r"\s+"), "")).cast("long")


def mix_sources(docs: DataFrame, levels: list[Column], share: float = 1.0, weights: dict[Path, float] | None = None,
                smoothing: float = 0.7, max_epochs: float = 1, seed: int = 0, id_column: str = "doc_id",
                tokens: Column | None = None) -> DataFrame:
    """Documents drawn so that sources meet their target weights: ``row, leaf, tokens, epoch``.

    ``levels`` are the columns of the tree from the root down (null is a
    member of its own), and ``share`` is the wanted total as a share of all
    tokens.  ``row`` is the whole input row, so no column name can clash.  A
    leaf whose budget exceeds its tokens is passed over in full epochs 0, 1,
    ...; the last epoch takes a prefix of the leaf's documents in seeded
    order, up to and including the document that reaches the budget.

    Only that last document's neighbourhood is sorted: the order's range is
    cut into ``STEPS`` steps whose token sums show where the budget ends.
    Documents without tokens come along in the steps taken.  Repeated rows
    count one by one; an empty table gives no rows.
    """
    leaf = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])
    sized = docs.select(
        F.struct("*").alias("row"), leaf.alias("leaf"), (word_count() if tokens is None else tokens).alias("tokens"),
        F.col(id_column).alias("_id"),
    )
    leaves = cut_lineage(sized.groupBy("leaf").agg(F.sum("tokens").alias("tokens")))
    held = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, len(levels), min(share, max_epochs) * held, weights, smoothing, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)).cast("int")
    plans = cut_lineage(
        leaves.join(budgets, "leaf").withColumn("epochs", epochs)
        .select("leaf", "epochs", F.rint(F.col("budget") - F.col("epochs") * F.col("tokens")).cast("long").alias("rest"))
    )

    # The order of the last epoch: a hash seeded by the epoch's number.
    ordered = _with_leaf(sized, plans).withColumn("_order", F.xxhash64(F.lit(seed), "epochs", "_id"))
    ordered = ordered.withColumn("_step", F.pmod(F.shiftrightunsigned("_order", 32), F.lit(STEPS)))
    steps = ordered.groupBy("leaf", "_step").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    up_to = Window.partitionBy("leaf").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    last = cut_lineage(
        steps.withColumn("sum", F.sum("n").over(up_to))
        .where((F.col("sum") >= F.col("rest")) & (F.col("rest") > 0))
        .groupBy("leaf").agg(F.min(F.struct("_step", (F.col("rest") - F.col("sum") + F.col("n")).alias("rest"))).alias("last"))
        .select("leaf", F.col("last._step").alias("last_step"), F.col("last.rest").alias("last_rest"))
    )
    placed = _with_leaf(ordered, last, "left")
    sure = placed.withColumn("copies", F.col("epochs") + F.coalesce(F.col("_step") < F.col("last_step"), F.lit(False)).cast("int"))
    before = Window.partitionBy("leaf").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        placed.where(F.col("_step") == F.col("last_step"))
        .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where(F.col("before") < F.col("last_rest"))
    )
    columns = ["row", "leaf", "tokens"]
    taken = sure.where("copies > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
    return taken.unionByName(edge.select(*columns, F.col("epochs").alias("epoch")))
