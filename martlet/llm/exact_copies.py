"""Exact deduplication with counting quotient filters.

Every document's text gets a 64-bit fingerprint. Each task gathers its fingerprints in counting quotient filters, one
per range of fingerprints: the leading bits (quotient) give a home slot, the other bits (remainder) are stored in
sorted order with a count. Nothing is lost, so filters of one range merge by merging their sorted remainders. Only
documents whose fingerprint was counted more than once have their bytes compared; all others are unique for certain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.storage import cut_lineage
from martlet.llm.words import utf8

#: Fingerprints that one filter range should hold on average.
RANGE_FINGERPRINTS = 200_000


class QuotientFilter(NamedTuple):
    """A counting quotient filter over ``bits``-wide quotients of 64-bit fingerprints.

    ``occupied`` has a bit for each home slot with remainders, ``run_ends`` a bit for each stored remainder that is
    the last of its home slot; ``remainders`` are sorted within their home slot and ``counts`` belong to them.
    """

    bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """A filter of fingerprints with counts; repeated fingerprints add up."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, counts = fingerprints[order], counts[order]
        first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
        counts = np.add.reduceat(counts, first) if len(first) else counts
        fingerprints = fingerprints[first]
        quotients = (fingerprints >> np.uint64(64 - bits)).astype(np.int64)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)[: len(quotients)]
        return cls(bits, occupied, run_ends, fingerprints << np.uint64(bits), counts)

    def fingerprints(self) -> np.ndarray:
        """The stored fingerprints in ascending order, rebuilt from home slots and remainders."""
        run = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[run].astype(np.uint64)
        return quotients << np.uint64(64 - self.bits) | self.remainders >> np.uint64(self.bits)

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter with the sums of all counts."""
        return cls.build(np.concatenate([f.fingerprints() for f in filters]),
                         np.concatenate([f.counts for f in filters]), max(f.bits for f in filters))

    def to_bytes(self) -> bytes:
        head = np.array([self.bits, len(self.counts)], np.int64)
        return b"".join([head.tobytes(), np.packbits(self.occupied).tobytes(), np.packbits(self.run_ends).tobytes(),
                         self.remainders.tobytes(), self.counts.astype(np.int64).tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, size = (int(x) for x in np.frombuffer(data, np.int64, 2))
        slots = 1 << bits
        ends = 16 + (slots + 7) // 8
        rest = ends + (size + 7) // 8
        return cls(bits, np.unpackbits(np.frombuffer(data, np.uint8, ends - 16, 16), count=slots).astype(bool),
                   np.unpackbits(np.frombuffer(data, np.uint8, rest - ends, ends), count=size).astype(bool),
                   np.frombuffer(data, np.uint64, size, rest), np.frombuffer(data, np.int64, size, rest + 8 * size))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((t or b"").lower()).digest() for t in utf8(batch.column("text"))]
        prints = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints), pa.array([d.hex() for d in digests], pa.string())],
            ["doc_id", "fingerprint", "text_sha256"])


def repeated_fingerprints(digests: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints counted more than once, by filters that are built per task and merged per fingerprint range."""
    ranges = 1 << max(0, ranges - 1).bit_length()
    lead = ranges.bit_length() - 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b.column("fingerprint").to_numpy().view(np.uint64) for b in batches]
        prints = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
        if not len(prints):
            return
        part = prints >> np.uint64(64 - lead) if lead else np.zeros(len(prints), np.uint64)
        held, first = np.unique(part, return_index=True)
        rows = []
        for a, b in zip(first, [*first[1:], len(prints)], strict=True):
            inside = prints[a:b] << np.uint64(lead)  # the range is the row's key: its bits need no storing
            rows.append(QuotientFilter.build(inside, np.ones(b - a, np.int64), int(b - a).bit_length()).to_bytes())
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int64)), pa.array(rows, pa.binary())],
                                         ["range", "filter"])

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge([QuotientFilter.from_bytes(x) for x in table["filter"].to_pylist()])
        prints = merged.fingerprints()[merged.counts > 1] >> np.uint64(lead)
        if lead:
            prints |= np.uint64(key[0].as_py()) << np.uint64(64 - lead)
        return pa.table({"fingerprint": prints.view(np.int64)})

    filters = digests.select("fingerprint").mapInArrow(build, "range long, filter binary")
    return filters.groupBy("range").applyInArrow(merge, "fingerprint long")


def _folded(text: Column) -> Column:
    """The text with A-Z lower-cased; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical but for the case of A-Z; of each group the largest doc_id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text).
    Null texts count as empty. Rows that repeat one doc_id with equal texts are counted in group_size; each of them
    is marked kept if their doc_id is the largest. A null doc_id is smaller than any other.
    """
    docs = docs.select("doc_id", "text")
    digests = cut_lineage(docs.mapInArrow(_digests, "doc_id long, fingerprint long, text_sha256 string"))
    repeated = repeated_fingerprints(digests, digests.count() // RANGE_FINGERPRINTS + 1)

    # Texts travel only to tasks that compare them; the grouping key holds the whole text, so its bytes are compared.
    suspects = digests.join(repeated, "fingerprint").select("doc_id", "fingerprint", "text_sha256")
    groups = (
        docs.join(suspects.distinct(), docs["doc_id"].eqNullSafe(suspects["doc_id"]))
        .select(suspects["doc_id"], "fingerprint", "text_sha256", _folded(docs["text"]).alias("folded"))
        .where(F.sha2("folded", 256) == F.col("text_sha256"))
        .groupBy("text_sha256", "folded")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .drop("folded")
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def exact_copies_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``exact_copies`` of the folder's documents."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, in the columns they came with.

    Rows that repeat both doc_id and text are one document to this function: they stay or go together.
    """
    gone = exact_copies(docs).where("not kept").select(F.col("doc_id").alias("gone_id"), "text_sha256").distinct()
    same_text = F.sha2(_folded(docs["text"]), 256) == gone["text_sha256"]
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & same_text, "left_anti")
