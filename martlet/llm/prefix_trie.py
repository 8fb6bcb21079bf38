"""The trie of conversation beginnings, with the figures of every subtree.

Conversations that start with the same turns share those nodes. Spark finds the distinct beginnings by their digests.
Sums over subtrees are then made in shards of conversations: each shard keeps the nodes on its conversations' paths in
flat arrays, at the slots of a minimal perfect hash, and adds them up from the deepest nodes to the first. A node's
value is in one shard only, that of the conversation it is named after, so the shards' sums add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.joins import join_to_groups
from martlet.llm.storage import cut_lineage
from martlet.llm.words import mix
from martlet.operators.sequence import running_total

#: Longer conversations are cut into spans of as many turns, which different tasks can work on.
SPAN = 4096
_SHARD_ROWS = 1 << 18
#: Members of a node are joined in pieces of at most as many ids.
_PIECE = 4096
_HEAD = 5


class NodeTable:
    """A minimal perfect hash of 128-bit digests (n x 2): each has its own slot from 0 to n - 1.

    On each level, digests that share their place with no other take it; the rest go to the next level. A slot is the
    rank of the place. Every slot keeps its digest, so that a look-up is verified.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.first = [0]
        rest = digests
        while len(rest):
            places = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.first.append(self.first[-1] + int(alone.sum()))
            rest = rest[~alone[places]]
        self.digests = np.zeros_like(digests)
        slots = self._find(digests)
        self.digests[slots] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        for k, level in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            found = level[self._places(digests[open_], k, len(level))]
            slots[open_] = np.where(found >= 0, found + self.first[k], -1)
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, which must be in the table."""
        slots = self._find(digests)
        if len(digests) and not (self.digests[slots] == digests).all():
            raise ValueError("a digest isn't in the node table")
        return slots


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray,
                 span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes on some paths, and the sums of ``values`` (a row per path row) over their subtrees.

    A node's parent must be on the paths too, unless its depth is a multiple of ``span``; there the sums end.
    """
    distinct = np.unique(nodes, axis=0)
    table = NodeTable(distinct)
    slots = table.slots(nodes)
    sums = np.zeros((len(distinct), values.shape[1]), np.int64)
    np.add.at(sums, slots, values)
    depth, parent = np.zeros(len(distinct), np.int64), np.full(len(distinct), -1)
    depth[slots] = depths
    inner = depths % span > 0
    parent[slots[inner]] = table.slots(parents[inner])
    order = np.flatnonzero(parent >= 0)
    order = order[np.argsort(-depth[order], kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(sums, parent[level], sums[level])
    return table.digests, sums


def _add_up(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of shards of whole spans; rows arrive sorted by conversation and depth."""
    held: list[pa.RecordBatch] = []

    def sums(rows: pa.Table) -> pa.RecordBatch:
        digests = [np.stack([rows[c].to_numpy() for c in pair], axis=1).view(np.uint64) for pair in (("n1", "n2"), ("p1", "p2"))]
        values = np.stack([rows[c].to_numpy() for c in ("leaves", "saved")], axis=1)
        nodes, found = subtree_sums(*digests, rows["depth"].to_numpy(), values, span)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*nodes.view(np.int64).T, *found.T)], ["n1", "n2", "leaves", "saved"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _SHARD_ROWS:
            rows = pa.Table.from_batches(held).combine_chunks()
            conversation, part = rows["conv_id"].to_numpy(), rows["depth"].to_numpy() // span
            ends = np.flatnonzero((conversation[1:] != conversation[:-1]) | (part[1:] != part[:-1])) + 1
            if len(ends):
                yield sums(rows.slice(0, int(ends[-1])))
                held = rows.slice(int(ends[-1])).to_batches()
    if sum(b.num_rows for b in held):
        yield sums(pa.Table.from_batches(held))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members; their pieces arrive in order."""
    node, running = None, sha256()
    for batch in batches:
        done = []
        for n1, n2, ids in zip(*[batch.column(c).to_pylist() for c in ("n1", "n2", "ids")], strict=True):
            if (n1, n2) != node:
                done.append((node, running.hexdigest()))
                node, running = (n1, n2), sha256()
                running.update(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield _digests(done)
    yield _digests([(node, running.hexdigest())])


def _digests(done: list[tuple[tuple[int, int] | None, str]]) -> pa.RecordBatch:
    done = [d for d in done if d[0]]
    columns = [d[0][0] for d in done], [d[0][1] for d in done], [d[1] for d in done]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                      ["n1", "n2", "ends_sha256"])


def _wide(*columns: Column | str) -> Column:
    """A hash as a decimal, so that sums of many don't overflow."""
    return F.xxhash64(*columns).cast("decimal(20,0)")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn's place in its conversation (from 0), two hashes of role and text, and the text's code points.

    Turns go by ``turn`` with nulls first, ties by role and text; null roles and texts are empty. Rows without conv_id
    belong to no conversation.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.expr(f"floor(turn / {SPAN})").alias("span"), F.lit(1).cast("long").alias("one"))
    rows = running_total(rows, ["conv_id"], ["turn", "role", "text"], "span", "one", "place")
    return rows.select("conv_id", (F.col("place") - 1).alias("place"), F.xxhash64(F.lit(1), "role", "text").alias("h1"),
                       F.xxhash64(F.lit(2), "role", "text").alias("h2"), F.length("text").cast("long").alias("chars"))


def share_beginnings(turns: DataFrame) -> DataFrame:
    """Rebuild conversations so that they start like the first of their hundred.

    Of conversation c, the first crc32(c) % 6 turns are replaced by those of conversation c - c % 100, as many as it
    has. Takes ``ordered_turns``; returns the same columns, with a row of place -1 for each conversation's start and
    ``length``, its number of turns.
    """
    head = F.array_sort(F.collect_list(F.struct("place", "h1", "h2", "chars"))).alias("head")
    heads = turns.where(f"conv_id % 100 = 0 AND place < {_HEAD}").groupBy(F.col("conv_id").alias("base")).agg(head)
    plans = turns.groupBy("conv_id").agg(F.count("*").alias("own")).select(
        "conv_id", "own", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6).cast("int").alias("cut"),
        F.expr("conv_id - conv_id % 100").alias("base"))
    plans = plans.join(heads, "base", "left").withColumn("head", F.expr("coalesce(slice(head, 1, cut), array())"))
    plans = plans.withColumn("length", F.expr("size(head) + greatest(own - cut, 0)"))
    starts = F.array(F.expr("named_struct('place', -1L, 'h1', 0L, 'h2', 0L, 'chars', 0L)"))
    shared = plans.select("conv_id", "length", F.explode(F.concat(starts, "head")).alias("turn")).select("conv_id", "turn.*", "length")
    own = turns.join(plans.select("conv_id", "length", "cut", F.size("head").alias("shared")), "conv_id").where("place >= cut")
    return shared.unionByName(own.withColumn("place", F.expr("place - cut + shared")).drop("cut", "shared"))


def prefix_trie(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """The distinct beginnings of conversations as a tree, the empty one as root.

    ``turns`` has conv_id, place (from 0; -1 marks the start that every conversation needs), h1 and h2 (hashes of the
    turn), chars and length (turns of the conversation). Returns a row per node: conv_id, the smallest conversation that
    starts with it; depth; parent_conv_id; n_convs, how many start with it; n_children; n_leaves, the childless nodes of
    its subtree; saved_tokens, the characters that storing each node of the subtree once saves; and ends_sha256, a
    digest of the conversations that end there. Paths are cut every ``span`` turns so that tasks can share a long one.
    Fails if two beginnings share a digest.
    """
    paths = turns.select("conv_id", F.expr("place + 1").alias("depth"), "chars", "length",
                         F.expr(f"(place + 1) div {span}").alias("span"), _wide(F.lit(1), "place", "h1").alias("v1"),
                         _wide(F.lit(2), "place", "h2").alias("v2"))
    paths = running_total(paths, ["conv_id"], ["depth"], "span", ["v1", "v2"], ["s1", "s2"])
    sums = [F.col(c).cast("decimal(38,0)") for c in ("s1", "s2")]
    before = [F.expr(f"s{k} - v{k}").cast("decimal(38,0)") for k in (1, 2)]
    paths = cut_lineage(paths.select(
        "conv_id", "depth", "span", "chars", (F.col("depth") == F.col("length")).alias("ends"),
        *[F.xxhash64(x).alias(name) for x, name in zip([*sums, *before], ("n1", "n2", "p1", "p2"), strict=True)]))

    same = F.struct("depth", "chars", "p1", "p2")
    nodes = paths.groupBy("n1", "n2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.when(F.min(same) == F.max(same), F.min(same)).otherwise(F.raise_error(F.lit("two beginnings share a digest"))).alias("same"))
    nodes = cut_lineage(nodes.select("n1", "n2", "conv_id", "n_convs", "same.*", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
                                     F.expr("(n_convs - 1) * same.chars").alias("saved")))

    rows = paths.select("conv_id", "depth", "span", "n1", "n2", "p1", "p2").join(
        nodes.select("conv_id", "depth", "leaves", "saved"), ["conv_id", "depth"], "left").na.fill(0, ["leaves", "saved"])
    beyond = Window.partitionBy("conv_id").orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    spans = paths.where(f"depth >= {span}").select("conv_id").distinct().join(nodes, "conv_id").groupBy(
        "conv_id", F.expr(f"depth div {span}").alias("span")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = paths.where(f"depth % {span} = {span - 1}").select("conv_id", "span", "depth").join(spans, ["conv_id", "span"], "full").select(
        "conv_id", "span", "depth", *[F.sum(c).over(beyond).alias(c) for c in ("leaves", "saved")]).where("saved IS NOT NULL AND depth IS NOT NULL")
    later = later.join(paths.select("conv_id", "depth", "n1", "n2", "p1", "p2"), ["conv_id", "depth"])
    columns = ["conv_id", "depth", "n1", "n2", "p1", "p2", "leaves", "saved"]
    rows = rows.select(*columns, "span").unionByName(later.select(*columns, "span"))
    rows = rows.repartition("conv_id", "span").sortWithinPartitions("conv_id", "depth").select(*columns)
    sums = rows.mapInArrow(partial(_add_up, span), "n1 long, n2 long, leaves long, saved long")
    sums = sums.groupBy("n1", "n2").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    piece = F.expr(f"floor(conv_id / {_PIECE})").alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    ends = paths.where("ends").groupBy("n1", "n2", piece).agg(ids).repartition("n1", "n2").sortWithinPartitions("n1", "n2", "piece")
    ends = ends.mapInArrow(_digest_members, "n1 long, n2 long, ends_sha256 string")

    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("n1"), F.col("p2").alias("n2")).agg(F.count("*").alias("n_children"))
    whole = cut_lineage(nodes.select("n1", "n2", "p1", "p2", "conv_id", "depth", "n_convs").join(sums, ["n1", "n2"])
                        .join(children, ["n1", "n2"], "left").join(ends, ["n1", "n2"], "left"))
    parents = whole.where("n_children > 0").select(F.struct("n1", "n2").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("size"))
    below = whole.where("depth > 0").withColumn("parent", F.struct(F.col("p1").alias("n1"), F.col("p2").alias("n2")))
    below = join_to_groups(below, parents, "parent", "size").drop("parent", "size")
    return below.unionByName(whole.where("depth = 0"), allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))


def prefix_trie_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the folder's conversations, rebuilt so that they share beginnings."""
    turns = ordered_turns(spark.read.parquet(f"{folder}/conversations.parquet"))
    return prefix_trie(share_beginnings(cut_lineage(turns)))
