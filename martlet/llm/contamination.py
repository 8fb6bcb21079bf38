"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and each window is a set of short shingles. A document can
only hold a window if it holds all its shingles, so it is enough to look for the one that is rarest in the corpus (the
prefix of the set when shingles are ordered by rarity). Where a document has it, its place in the window gives the only
possible position; if the window fits into the document there, its words are compared one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import ALPHANUMERIC, Words, blocks, hash_words, map_texts, sequence_codes, utf8

WINDOW = 10
SHINGLE = 3
#: Benchmark text that one broadcast holds; a larger benchmark is matched in several steps over the same tasks.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22


class Windows(NamedTuple):
    """Distinct windows of a benchmark block."""

    words: list[tuple[bytes, ...]]
    items: list[list[int]]  # indexes into ids
    ids: list[object]
    shingles: dict[int, np.ndarray]  # shingle length: codes, one row per window


def hashed(texts: list[bytes | None]) -> Words:
    """Lower-cased words of letters and digits."""
    return hash_words([t and t.lower() for t in texts], ALPHANUMERIC)


def windows_of(ids: list[object], texts: list[bytes | None], window: int) -> Windows:
    """All windows of the items, equal ones once; an item shorter than a window is one window."""
    words, held, place = hashed(texts), defaultdict(set), {}
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
        item = [words.data[s:e] for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)]
        for k in range(max(1, len(item) - window + 1) if item else 0):
            held[found := tuple(item[k : k + window])].add(i)
            place.setdefault(found, a + k)
    by_length = sorted(held, key=lambda w: (min(len(w), SHINGLE), len(w)))
    all_codes = {size: sequence_codes(words.codes, size) for size in range(1, SHINGLE + 1)}
    shingles: dict[int, list[np.ndarray]] = defaultdict(list)
    for w in by_length:
        size = min(len(w), SHINGLE)
        codes = all_codes[size][place[w] : place[w] + len(w) - size + 1]
        shingles[size].append(codes[np.minimum(np.arange(window), len(codes) - 1)])  # the last one fills the row
    return Windows(by_length, [sorted(held[w]) for w in by_length], ids,
                   {k: np.array(v, np.uint64) for k, v in shingles.items()})


class _Lookup:
    """Finds the places of known shingle codes in documents."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.unique(codes)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.codes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` that hold a known code, and which."""
        at = np.flatnonzero(self.filter[codes >> np.uint64(64 - _FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        exact = self.codes[which] == codes[at]
        return at[exact], which[exact]


def shingle_counts(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, dict[int, int]]:
    """How often each shingle of the benchmark block occurs in all documents, by shingle length."""
    lookups = {size: _Lookup(codes) for size, codes in shingles.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {size: np.zeros(len(x.codes), np.int64) for size, x in lookups.items()}
        for block in blocks(batches, "text"):
            codes = hashed(utf8(block.column("text"))).codes
            for size, lookup in lookups.items():
                sums[size] += np.bincount(lookup.find(sequence_codes(codes, size))[1], minlength=len(lookup.codes))
        for size, n in sums.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), size)), pa.array(lookups[size].codes[some].view(np.int64)),
                 pa.array(n[some])], ["size", "code", "n"])

    found: dict[int, dict[int, int]] = defaultdict(dict)
    counted = docs.select("text").mapInArrow(count, "size long, code long, n long").groupBy("size", "code").agg(F.sum("n"))
    for size, code, n in counted.collect():  # as many rows as the benchmark block has shingles
        found[size][code] = n
    return found


class _Matcher:
    """The windows of a block, indexed by the rarest shingle of each."""

    def __init__(self, windows: Windows, counts: dict[int, dict[int, int]]) -> None:
        self.windows, self.steps, first = windows, [], 0
        for size, codes in windows.shingles.items():
            often = counts.get(size, {})
            n = np.array([[often.get(c, 0) for c in row] for row in codes.view(np.int64).tolist()])
            offset = n.argmin(axis=1)
            rarest = codes[np.arange(len(codes)), offset]
            lookup, by_code = _Lookup(rarest), defaultdict(list)
            for k, c in enumerate(np.searchsorted(lookup.codes, rarest)):
                by_code[int(c)].append((first + k, int(offset[k])))
            self.steps.append((size, lookup, by_code))
            first += len(codes)

    def match(self, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in an occurrence of a window, and the items found in each document."""
        edge, items = np.zeros(len(words.codes) + 1, np.int64), defaultdict(set)
        document = words.documents()
        for size, lookup, by_code in self.steps:
            for at, code in zip(*(x.tolist() for x in lookup.find(sequence_codes(words.codes, size))), strict=True):
                doc = int(document[at])
                for k, offset in by_code[code]:
                    start, wanted = at - offset, self.windows.words[k]
                    end = start + len(wanted)
                    if start < words.bounds[doc] or end > words.bounds[doc + 1]:
                        continue
                    if all(words.data[words.starts[start + i] : words.ends[start + i]] == w
                           for i, w in enumerate(wanted)):
                        edge[start] += 1
                        edge[end] -= 1
                        items[doc].update(self.windows.items[k])
        return np.cumsum(edge[:-1]) > 0, items


def _benchmark_blocks(benchmark: DataFrame, limit: int) -> list[DataFrame]:
    """Blocks of items whose text is about ``limit`` bytes, whatever the benchmark's size."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // limit + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [benchmark.where(part == k) for k in range(parts)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None, window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of documents that lie in a passage of ``window`` words of a benchmark item.

    Words are letters and digits with A-Z lower-cased. An item with fewer words than a window must occur whole; an
    item without words or with a null text is never found. Returns a row per document with the carried columns in the
    struct ``row`` (doc_id by default), ``n_words``, ``n_hit`` (words in benchmark text), ``spans`` (first word and number of
    words of each stretch found) and ``items`` (their item_ids as strings, each once, sorted; a null id is "").
    """
    span = "array<struct<start: long, length: long>>"
    fields = f"n_words long, found {span}, named array<string>"
    frame = docs.select(F.struct(*[docs[c] for c in carry or ["doc_id"]]).alias("row"), docs["text"],
                        F.array().cast(span).alias("spans"), F.array().cast("array<string>").alias("items"))
    parts = _benchmark_blocks(benchmark.select("item_id", "text"), block_bytes)
    for k, part in enumerate(parts):
        rows = part.collect()  # about block_bytes
        windows = windows_of([r.item_id for r in rows], [r.text and r.text.encode() for r in rows], window)
        matcher = docs.sparkSession.sparkContext.broadcast(_Matcher(windows, shingle_counts(docs, windows.shingles)))
        kept = ["row", "spans", "items", *["text"] * (k < len(parts) - 1)]
        frame = map_texts(frame, kept, partial(_find, matcher), fields).select(
            *[f"row.{c}" for c in kept if c not in ("spans", "items")], "n_words",
            F.concat("row.spans", "found").alias("spans"),
            F.array_sort(F.array_union("row.items", "named")).alias("items"))
    words = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return frame.withColumn("n_hit", F.size(F.array_distinct(F.flatten(words))).cast("long"))


def _find(matcher: Broadcast, texts: list[bytes | None]) -> list[pa.Array]:
    words, own = hashed(texts), matcher.value
    hit, items = own.match(words)
    spans, names = [], []
    for doc, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
        edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).tolist() if doc in items else []
        spans.append([{"start": s, "length": e - s} for s, e in zip(edges[::2], edges[1::2], strict=True)])
        names.append(sorted({"" if (i := own.windows.ids[k]) is None else str(i) for k in items.get(doc, ())}))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return [pa.array(np.diff(words.bounds)), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))]


def contamination_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in each of the folder's documents: words, words hit, and the items found as count and digest."""
    found = find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, in the columns they came with."""
    return find_benchmark_text(docs, benchmark, carry=docs.columns).where("n_hit = 0").select("row.*")
