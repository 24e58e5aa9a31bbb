"""The trie of conversation prefixes: what conversations share, and what sharing it would save.

A node is a sequence of first turns; its members are the conversations that
start with it.  Totals run from the leaves to the root by time-forward
processing: nodes are sorted by reverse level order, and each one passes its
subtree's totals to its parent through a priority queue, which spills to disk.

The trie is cut below its busy nodes, those with more than one in ``SHARDS``
of all conversations.  What hangs below them are small subtrees, each settled
inside one shard.  The busy nodes themselves, at most ``SHARDS`` on a level and
so at most ``SHARDS`` times the mean number of turns in all, then take the
totals of the shards' roots.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.session import cut_lineage

SHARDS = 1000
TURNS_PER_BLOCK = 1024
IDS_PER_ROW = 4096
KEY = ["depth", "k1", "k2"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory."""

    def __init__(self, limit: int = 100_000):
        self._limit, self._near, self._runs = limit, [], []

    def push(self, item: tuple) -> None:
        heappush(self._near, item)
        if len(self._near) > self._limit:
            self._near.sort()
            kept = self._limit // 2
            run = self._spilled(self._near[kept:])
            del self._near[kept:]
            heappush(self._runs, (next(run), len(self._runs), run))

    @staticmethod
    def _spilled(items: list[tuple], block: int = 1000) -> Iterator[tuple]:
        file = TemporaryFile()
        for at in range(0, len(items), block):
            pickle.dump(items[at : at + block], file)
        blocks = -(-len(items) // block)
        items = []
        file.seek(0)
        with file:
            for _ in range(blocks):
                yield from pickle.load(file)

    def first(self) -> tuple | None:
        heads = [heap[0] for heap in (self._near, [self._runs[0][0]] if self._runs else []) if heap]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self._runs or self._near and self._near[0] <= self._runs[0][0]:
            return heappop(self._near)
        item, number, run = heappop(self._runs)
        following = next(run, None)
        if following is not None:
            heappush(self._runs, (following, number, run))
        return item


NODE = "conv_id long, depth long, k1 long, k2 long, n_convs long, n_children long, n_leaves long, saved long"
SETTLED = NODE + ", parent_conv_id long, p1 long, p2 long, is_top boolean"


def pass_totals_up(batches: Iterator[pa.RecordBatch], limit: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Settle the nodes of whole subtrees, which come deepest level first.

    Columns are those of ``NODE``, where the last three hold what is known
    already, then ``p1, p2`` (the parent's key), ``is_top`` and ``chars``.  A
    node waits in the queue until its parent comes, which also tells the name
    of the parent; a shard's top nodes leave with their parent's key instead.
    """
    queue, done = SpillingQueue(limit), []
    names = [column.split()[0] for column in SETTLED.split(", ")]
    kinds = [pa.bool_() if column.endswith("boolean") else pa.int64() for column in SETTLED.split(", ")]

    def flushed() -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in names]
        batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
        done.clear()
        return batch

    for batch in batches:
        for conv, depth, k1, k2, members, children, leaves, saved, p1, p2, top, chars in zip(*(c.to_pylist() for c in batch.columns)):
            saved += (members - 1) * chars
            here = (-depth, k1, k2)
            while (first := queue.first()) is not None and first[:3] == here:
                child = queue.pop()[3]
                children, leaves, saved = children + 1, leaves + child[6], saved + child[7]
                done.append((*child, conv, None, None, False))
            node = (conv, depth, k1, k2, members, children, max(leaves, 1), saved)
            if top:
                done.append((*node, None, p1, p2, True))
            else:
                queue.push((1 - depth, p1, p2, node))
            if len(done) >= 10_000:
                yield flushed()
    yield flushed()


def _running(rows: DataFrame, aggregate, plus: str, *names: str) -> DataFrame:
    """Replace columns by their running totals over a conversation's turns.

    Turns are summed in blocks, and a block starts from the total of the
    earlier ones, so that a very long conversation is no single task's work.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "t1", "t2")
    inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[aggregate(name).alias(name) for name in names])
    before = blocks.select("conv_id", "block", *[aggregate(name).over(earlier).alias(f"before_{name}") for name in names])
    summed = rows.withColumns({name: aggregate(name).over(inside) for name in names})
    started = summed.join(before.where(F.col(f"before_{names[0]}").isNotNull()), ["conv_id", "block"], "left")
    return started.withColumns({name: F.expr(f"{name} {plus} coalesce(before_{name}, 0L)") for name in names}).drop(
        *[f"before_{name}" for name in names]
    )


def _prefixes(turns: DataFrame, id_column: str, turn: str, role: str, text: str) -> DataFrame:
    """A row for each turn: the 128-bit key of all turns up to it, its parent's key, and the length of its text."""
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), whole_text(role).alias("role"),
        F.xxhash64(whole_text(role), whole_text(text)).alias("t1"), F.xxhash64(F.lit(1), whole_text(text), whole_text(role)).alias("t2"),
        F.length(whole_text(text)).alias("chars"), F.lit(1).cast("long").alias("depth"),
    )
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 62)))
    placed = _running(cut_lineage(rows.withColumn("block", block)), F.sum, "+", "depth")
    # Turns are hashed with their places, so the hashes of a prefix can be joined in any order.
    own = placed.withColumns({"k1": F.xxhash64("depth", "t1", "t2"), "k2": F.xxhash64("t2", "t1", "depth")}).withColumns({"o1": F.col("k1"), "o2": F.col("k2")})
    return _running(own, F.bit_xor, "^", "k1", "k2").select(
        "conv_id", *KEY, F.expr("k1 ^ o1").alias("p1"), F.expr("k2 ^ o2").alias("p2"), "chars"
    )


def _digest_ids(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there: ascending, joined by commas."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for k1, k2, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (k1, k2) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, state.hexdigest()))
                node, state = (k1, k2), sha256(ids.encode())
            yield _digests(found)
        yield _digests([] if node is None else [(*node, state.hexdigest())])

    def _digests(found: list[tuple]) -> pa.RecordBatch:
        k1, k2, digests = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(digests, pa.string())], ["k1", "k2", "ends_sha256"])

    # Ids are joined in runs first, so a node where very many conversations end is a stream of few rows.
    runs = ends.groupBy("k1", "k2", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    sorted_runs = runs.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "run").select("k1", "k2", "ids")
    return sorted_runs.mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                          turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns) down.

    Columns: ``conv_id`` (the smallest member), ``depth`` (its number of
    turns), ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved`` (characters that its subtree's members need not
    repeat when each node is kept once) and ``ends_sha256`` (of the ascending,
    comma-joined ids of members without further turns).

    Turns are equal when role and text are; null counts as empty.  They are
    ordered by ``turn``, null first, and turns of equal number by role and the
    hash of their text.  ``conversations`` adds ids that may have no turns:
    these end at the root.  Rows without an id belong to no conversation and are
    left out; without any conversation there are no rows.  Other columns are
    ignored.
    """
    placed = cut_lineage(_prefixes(turns, id_column, turn, role, text))
    last = placed.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        turnless = conversations.select(F.col(id_column).cast("long").alias("conv_id")).dropna().distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(turnless.select("conv_id", *[F.lit(0).cast("long").alias(name) for name in KEY]))
    last = cut_lineage(last)
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    all_conversations = last.count()
    zeros = [F.lit(0).cast("long").alias(name) for name in (*KEY, "p1", "p2", "chars")]
    nodes = placed.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.first("chars").cast("long").alias("chars"),
    )
    nodes = cut_lineage(nodes.unionByName(root.select("*", *zeros)))
    busy = nodes.where(F.col("n_convs") * SHARDS > all_conversations)
    busy_keys = F.broadcast(busy.select(*KEY))
    quiet = nodes.join(busy_keys, KEY, "left_anti")

    # Along a conversation: the top of its quiet subtree, and the first turn that no other shares.
    tops = placed.join(busy_keys, KEY, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*KEY)).alias("top"), F.max("depth").alias("end"))
    alone = quiet.where("n_convs = 1").groupBy("conv_id").agg(F.min("depth").alias("alone"))
    paths = quiet.join(tops.join(alone, "conv_id", "left"), "conv_id").withColumns({
        "is_top": F.col("top") == F.struct(*KEY), "more": (F.col("depth") < F.col("end")).cast("long"),
    })
    # Below a turn that only one conversation has, there is one branch and nothing to save.
    only_one = (F.col("n_convs") == 1) & (F.col("depth") > F.col("alone")) & ~F.col("is_top")
    chains = paths.where(only_one).select(
        "conv_id", *KEY, "n_convs", F.col("more").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved"), F.col("conv_id").alias("parent_conv_id"),
    )
    known = F.when(F.col("n_convs") == 1, F.col("more")).otherwise(F.lit(0).cast("long"))
    columns = ["conv_id", *KEY, "n_convs", "n_children", "n_leaves", "saved", "p1", "p2", "is_top", "chars"]
    shards = (
        paths.where(~F.coalesce(only_one, F.lit(False)))
        .withColumns({"n_children": known, "n_leaves": known, "saved": F.lit(0).cast("long")})
        .repartition("top").sortWithinPartitions(F.col("depth").desc(), "k1", "k2").select(*columns)
    )
    settled = cut_lineage(shards.mapInArrow(pass_totals_up, SETTLED))

    roots = settled.where("is_top")
    passed = roots.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    crown = busy.withColumn("is_top", F.col("depth") == 0).join(passed, KEY, "left").fillna(0, ["n_children", "n_leaves", "saved"])
    crown = crown.repartition(1).sortWithinPartitions(F.col("depth").desc(), "k1", "k2").select(*columns).mapInArrow(pass_totals_up, SETTLED)
    parents = F.broadcast(busy.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent")))
    below = roots.drop("parent_conv_id").join(parents, ["depth", "p1", "p2"]).withColumnRenamed("parent", "parent_conv_id")
    found = chains
    for part in (settled.where("NOT is_top"), below, crown):
        found = found.unionByName(part.select(*chains.columns))
    return found.join(_digest_ids(last), ["k1", "k2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
