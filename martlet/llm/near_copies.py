"""Near-duplicate documents by SimHash fingerprints that are compared bit-sliced.

Two fingerprints that differ in at most as many bits as the radius agree in most of their parts, so only fingerprints
that share those parts are compared. A block of fingerprints is stored as bit planes: one machine word holds the same
bit of 64 fingerprints, and distances to all of them are counted together with bitwise carry-save adders. As soon as
every distance in a block exceeds the radius, the rest of its planes is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connect
from martlet.llm.storage import cut_lineage
from martlet.llm.words import map_texts

SHINGLE = 3
RADIUS = 2
_SEED = 42
#: Fingerprints sharing the same parts that are compared in one piece; larger groups are split into pairs of pieces.
_PIECE = 2048
#: Small groups are compared together in blocks of about this many fingerprints.
_BLOCK = 512


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text: each bit is what most hashes of its shingles have there."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])[: len(words) - size + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED)
                          for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)), ">u8", len(starts))
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int, texts: list[bytes | None]) -> list[pa.Array]:
    return [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of fingerprint i as bit i % 64 of word i // 64 in row b; missing ones have all bits set."""
    padded = np.full(-(-len(prints) // 64) * 64, -1, np.int64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def within(queries: np.ndarray, planes: np.ndarray, count: int, radius: int) -> np.ndarray:
    """For each query and each of ``count`` fingerprints, whether they differ in at most ``radius`` bits."""
    shape = (len(queries), planes.shape[1])
    digits = [np.zeros(shape, np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(shape, np.uint64)
    flips = np.uint64(0) - (queries.view(np.uint64) >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1))
    limit = radius + 1
    for b in range(64):
        carry = planes[b] ^ flips[b][:, None]
        for digit in digits:  # add one bit to all counters
            digit ^= carry
            carry &= ~digit
        reached = ~np.zeros((), np.uint64)
        for k, digit in enumerate(digits):
            reached = reached & (digit if limit >> k & 1 else ~digit)
        over |= reached
        if b % 8 == 7 and (over == ~np.uint64(0)).all():
            break
    return np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :count].astype(bool)


def stars(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join what lies within the radius: from each fingerprint of a component to its smallest."""
    prints = np.unique(prints)
    planes = bit_planes(prints)
    near = np.concatenate([within(prints[k : k + 256], planes, len(prints), radius) for k in range(0, len(prints), 256)])
    left = np.zeros(len(prints), bool)
    left[near.sum(axis=1) > 1] = True
    nodes, roots = [], []
    while left.any():
        root = int(left.argmax())
        left[root] = False
        frontier = np.array([root])
        while len(frontier):
            frontier = np.flatnonzero(near[frontier].any(axis=0) & left)
            left[frontier] = False
            nodes += prints[frontier].tolist()
            roots += [int(prints[root])] * len(frontier)
    return nodes, roots


def _compare(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints that arrive sorted by group; groups are never torn apart."""
    groups, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(some: np.ndarray) -> pa.RecordBatch:
        nodes, roots = stars(some, radius)
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])

    for batch in batches:
        groups = np.concatenate([groups, batch.column("group").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        at = 0
        for end in ends[np.flatnonzero(np.diff(ends // _BLOCK, append=-1))].tolist():
            yield links(prints[at:end])
            at = end
        groups, prints = groups[at:], prints[at:]
    if len(prints):
        yield links(prints)


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints which differ in at most ``radius`` bits."""
    parts = radius + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("table", "parts")
    rows = prints.select("fingerprint", shared)
    sizes = rows.groupBy("table", "parts").agg(F.count("*").alias("size")).where("size > 1")
    pieces = F.ceil(F.col("size") / _PIECE)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    other = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other")
    pairs = rows.join(sizes, ["table", "parts"]).select("fingerprint", "table", "parts", own.alias("own"), other)
    group = F.xxhash64("table", "parts", F.least("own", "other"), F.greatest("own", "other"))
    pairs = pairs.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")
    return pairs.mapInArrow(partial(_compare, radius), "a long, b long")


def _members(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Every row's doc_id, content (a hash of its text), fingerprint and group: component_id, size and the row to keep."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    rows = map_texts(hashed, ["doc_id", "content"], partial(_fingerprints, shingle), "fingerprint long")
    rows = cut_lineage(rows.select("row.doc_id", "row.content", "fingerprint"))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.min(_rank()).alias("keep"), F.count("*").alias("size")))
    roots = connect(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    members = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("first").alias("component_id"), F.min("keep").alias("keep"), F.sum("size").alias("size"))
    groups = members.select("fingerprint", "root").join(groups, "root").drop("root")
    return rows.join(groups, "fingerprint")


def _rank() -> Column:
    """Order of the rows of a group: by doc_id with nulls last, then by content."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` differing bits.

    Shingles are ``shingle`` consecutive words with A-Z lower-cased, repeats included; a shorter text is one shingle,
    and texts without words (null, too) have fingerprint 0, which is compared like any other. Returns a row per input
    row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group. Null doc_ids never
    name a group unless it has no other.
    """
    return _members(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``near_copies`` of the folder's documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id, in the columns it came with.

    Documents are told apart by doc_id and text together, so one that shares its doc_id with a copy stays.
    """
    rows = _members(docs, SHINGLE, RADIUS).where("size > 1")
    rows = cut_lineage(rows.select("doc_id", "content", _rank().eqNullSafe(F.col("keep")).alias("kept")))
    gone = rows.where("NOT kept").select("doc_id", "content").distinct()
    repeated = rows.where("kept").groupBy("doc_id", "content").count().where("count > 1").select("doc_id", "content")
    if repeated.isEmpty():
        return docs.join(*_matching(docs, gone), "left_anti")
    once = docs.join(*_matching(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(*_matching(docs, gone.union(repeated)), "left_anti").union(once)


def _matching(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, Column]:
    """The rows (doc_id, content), and the condition that a document is one of them."""
    named = rows.select(F.col("doc_id").alias("match_id"), F.col("content").alias("match_content"))
    return named, docs["doc_id"].eqNullSafe(named["match_id"]) & (F.xxhash64(docs["text"]) == named["match_content"])
