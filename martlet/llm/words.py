"""Vectorised word hashing for tasks that compare word sequences.

Texts are handled as UTF-8 bytes, whole blocks of documents at a time, so the cost is a few numpy passes over the
bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_CHUNK = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_STEP = 0xC2B2AE3D27D4EB4F

#: Bytes of words separated by ASCII white space: ``[^\x20\x09-\x0D]+``.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, *range(9, 14)]] = False

#: Bytes of lower-cased words of letters and digits: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_BYTE_VALUES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES ^= np.random.default_rng(20240502).integers(0, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a block of documents: the joined bytes, each word's span and 64-bit code, and document bounds."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray  # words of document i: bounds[i] .. bounds[i + 1]

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    codes = codes ^ (codes >> np.uint64(32))
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < count:
        _tables["up"] = _powers(_BASE, count)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), count)
    return _tables["up"], _tables["down"]


def _cut(data: np.ndarray, start: int, word_bytes: np.ndarray) -> int:
    """End of a chunk from ``start`` that splits no word."""
    end = start + _CHUNK
    if end >= len(data):
        return len(data)
    gaps = np.flatnonzero(~word_bytes[data[start:end]])
    if len(gaps):
        return start + int(gaps[-1]) + 1
    while end < len(data):  # one word longer than a chunk
        gaps = np.flatnonzero(~word_bytes[data[end : end + _CHUNK]])
        if len(gaps):
            return end + int(gaps[0])
        end += _CHUNK
    return len(data)


def hash_words(texts: list[bytes | None], word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Find and hash the words of several documents; a null text has none. ``word_bytes`` must exclude line feeds."""
    data = b"\n".join(t or b"" for t in texts)
    raw = np.frombuffer(data, np.uint8)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(raw):
        end = _cut(raw, at, word_bytes)
        chunk = raw[at:end]
        up, down = _power_tables(max(_CHUNK, len(chunk)) + 1)
        inside = np.zeros(len(chunk) + 2, bool)
        inside[1:-1] = word_bytes[chunk]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[chunk] * up[: len(chunk)], out=sums[1:])
        parts.append((starts + at, ends + at, (sums[ends] - sums[starts]) * down[starts]))
        at = end
    starts, ends, codes = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, t)
                           for i, t in enumerate((np.int64, np.int64, np.uint64)))
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(data, starts, ends, mix(codes), bounds)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` consecutive words (documents are not told apart)."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out: np.ndarray | None = None
    done, span, block = 0, 1, codes
    while True:
        if length & span:
            part = block[done : done + count]
            out = part.copy() if out is None else out * np.uint64(pow(_STEP, span, 1 << 64)) + part
            done += span
        if done == length:
            return mix(out)
        block = block[:-span] * np.uint64(pow(_STEP, span, 1 << 64)) + block[span:]
        span *= 2


def sliding(values: np.ndarray, length: int, best: np.ufunc) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every run of ``length`` values."""
    span = 1
    while span * 2 <= length:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def map_texts(docs: DataFrame, carry: list[str], compute: Callable[[list[bytes | None]], list[pa.Array]],
              fields: str) -> DataFrame:
    """Run ``compute`` over blocks of whole texts, next to the columns in ``carry``.

    ``compute`` gets the UTF-8 texts of some rows and returns an array for each of ``fields`` ("name type, ..."). The
    carried columns come back inside the struct ``row``, so their names can't clash with the new ones. No shuffle.
    """
    packed = docs.select(F.struct(*[docs[c] for c in carry]).alias("row"), docs["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = compute(utf8(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("row"), *found], ["row", *names])

    new = StructType.fromDDL(fields)
    names = new.names
    return packed.mapInArrow(run, StructType([packed.schema["row"], *new]))
