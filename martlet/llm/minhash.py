"""Near-duplicate documents by MinHash: banded minima find candidates, signatures and whole sets confirm them.

A text is the set of its word shingles. Each of many universal hash functions keeps its least value over the set; two
sets agree on a minimum with the probability of their similarity. Sets that agree on all minima of a band meet in a
bucket. In a bucket, pairs whose signatures agree too rarely are dropped and the others are compared on their whole
sets. Links that survive are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connect
from martlet.llm.joins import join_to_groups
from martlet.llm.storage import cut_lineage
from martlet.llm.words import hash_words, map_texts, mix, sequence_codes

SHINGLE = 5
SIMILARITY = 80  # percent
#: Two sets with the least similarity of 0.8 miss each other in all bands once in 300,000 times.
BANDS, ROWS = 32, 5
_HASHES = BANDS * ROWS
#: Standard deviations by which a signature may agree less often than expected before its pair is dropped.
_DEVIATIONS = 6
#: Sets of a bucket compared in one piece; larger buckets are split into pairs of pieces.
_PIECE = 2048

_random = np.random.default_rng(1997)
_FACTORS = _random.integers(0, 1 << 31, (_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, (_HASHES, 1), np.uint32)


def shingle_sets(texts: list[bytes | None], shingle: int) -> list[np.ndarray]:
    """The sorted distinct codes of each text's shingles, A-Z lower-cased; fewer words make one shingle, none make none."""
    words = hash_words([(t or b"").lower() for t in texts])
    codes = sequence_codes(words.codes, shingle)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        out.append(np.unique(codes[a : b - shingle + 1]) if b - a >= shingle else
                   sequence_codes(words.codes[a:b], int(b - a)) if b > a else codes[:0])
    return out


def signature(codes: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    upper = (codes >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(upper), 1024):
        np.minimum(least, (upper[k : k + 1024] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def band_codes(least: np.ndarray) -> np.ndarray:
    """One code for the minima of each band of a signature."""
    codes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in least.reshape(BANDS, ROWS).T:
        codes = mix(codes + part)
    return codes.view(np.int64)


def _describe(shingle: int, texts: list[bytes | None]) -> list[pa.Array]:
    """Each text's set size, a code of its set, and its band codes (none without words)."""
    sets = shingle_sets(texts, shingle)
    names = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
    bands = [band_codes(signature(s)) if len(s) else None for s in sets]
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array(names), pa.array(bands, pa.list_(pa.int64()))]


def _details(shingle: int, texts: list[bytes | None]) -> list[pa.Array]:
    sets = shingle_sets(texts, shingle)
    return [pa.array([s.tobytes() for s in sets]), pa.array([signature(s).tobytes() for s in sets])]


def links_within(names: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, band: int,
                 percent: int) -> list[tuple[int, int]]:
    """Links that join all of some sets which are at least ``percent`` similar.

    A pair that also meets in an earlier band is left to that band.
    """
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes) - sizes
    bands = signatures.reshape(len(sets), BANDS, ROWS)
    expected = percent / 100
    enough = expected * _HASHES - _DEVIATIONS * np.sqrt(_HASHES * expected * (1 - expected))
    group = np.arange(len(sets))
    marked = np.zeros(flat.max() + 1, bool)
    links = []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        others = others[np.minimum(sizes[others], sizes[i]) * 100 >= np.maximum(sizes[others], sizes[i]) * percent]
        others = others[(signatures[others] == signatures[i]).sum(axis=1) >= enough]
        if band and len(others):
            others = others[~(bands[others, :band] == bands[i, :band]).all(axis=2).any(axis=1)]
        if not len(others):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        if len(others) * 4 > len(sets):
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(marked[flat[starts[j] : starts[j] + sizes[j]]]) for j in others])
        marked[own] = False
        for j in others[common * 100 >= percent * (sizes[others] + sizes[i] - common)].tolist():
            if group[j] != group[i]:
                links.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sets that arrive sorted by group."""
    held: list[pa.RecordBatch] = []

    def links() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        sets = [np.frombuffer(s, np.uint64) for s in rows["codes"].to_pylist()]
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, _HASHES)
        found = links_within(rows["name"].to_numpy(), sets, signatures, rows["band"][0].as_py(), percent)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        groups = batch.column("group").to_numpy()
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        for a, b in zip(edges, edges[1:], strict=False):
            if held and a < b and held[0].column("group")[0].as_py() != groups[a]:
                yield links()
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield links()


def _links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between the names of similar sets; ``sets`` has a row per distinct set."""
    met = sets.select("name", F.posexplode("bands").alias("band", "code"))
    buckets = met.groupBy("band", "code").agg(
        F.count("*").alias("size"), F.min("name").alias("least"), F.expr("bit_xor(xxhash64(name))").alias("members"))
    buckets = buckets.where("size > 1").groupBy("size", "least", "members").agg(F.min(F.struct("band", "code")).alias("first"))
    pieces = F.ceil(F.col("size") / _PIECE)
    rows = met.join(buckets.select("first.*", pieces.alias("pieces")), ["band", "code"])
    own = F.pmod(F.xxhash64("name"), F.col("pieces"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other")
    rows = rows.select("name", "band", "code", own.alias("own"), other)
    group = F.xxhash64("band", "code", F.least("own", "other"), F.greatest("own", "other"))
    rows = cut_lineage(rows.select("name", "band", group.alias("group")))

    wanted = rows.select("name").distinct().join(sets.select("name", "shown"), "name").select("name", "shown.*")
    wanted = wanted.withColumnsRenamed({"doc_id": "shown_id", "content": "shown_content"})
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    texts = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["shown_id"]) & (texts["content"] == wanted["shown_content"]))
    details = map_texts(texts, ["name"], partial(_details, shingle), "codes binary, signature binary")
    details = details.select("row.name", "codes", "signature").dropDuplicates(["name"])
    rows = rows.join(details, "name").repartition("group").sortWithinPartitions("group")
    return rows.mapInArrow(partial(_compare, percent), "a long, b long")


def similar_texts(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` percent similarity (shared by all distinct shingles).

    Shingles are ``shingle`` consecutive words with A-Z lower-cased; a shorter text is one shingle. Texts without words
    (null, too) are linked with nothing. Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether that is the row's own doc_id). Null doc_ids name a group only if it has no
    other. Other columns of ``docs`` are ignored.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))
    rows = map_texts(hashed, ["doc_id", "content"], partial(_describe, shingle), "n_shingles long, name long, bands array<long>")
    rows = cut_lineage(rows.select("row.*", "n_shingles", "name", "bands"))
    filled = rows.where("n_shingles > 0")
    shown = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content"))
    sets = cut_lineage(filled.groupBy("name").agg(
        F.count("*").alias("size"), F.first("bands").alias("bands"), shown.dropFields("unnamed").alias("shown")))
    roots = connect(_links(docs, sets, shingle, percent)).withColumnRenamed("node", "name")
    sets = sets.select("name", "size", F.col("shown.doc_id").alias("first")).join(roots, "name", "left")
    sets = sets.withColumn("root", F.coalesce("root", "name"))
    least = sets.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("sets"))
    groups = cut_lineage(join_to_groups(sets, least, "root", "sets").select("name", "size", "component_id"))
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    named = join_to_groups(filled.drop("bands"), groups, "name", "size").unionByName(alone, allowMissingColumns=True)
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_texts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``similar_texts`` of the folder's documents, with shingles of two words."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
