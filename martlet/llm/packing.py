"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Each task fills sequences online. A level array counts the partly filled sequences at every fill level; the next piece
goes where it leaves the smallest sum of squared counts, which keeps all levels available and so little space unused.
Documents longer than a sequence are cut. When a task's documents end, the pieces of the emptiest open sequences are
cut to fill the others, and what is left over becomes sequences whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tokens import encoder
from martlet.llm.words import blocks, utf8

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
#: Open sequences that a task keeps at most; then they are filled up and closed.
OPEN_SEQUENCES = 4096
_FIELDS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_NAMES = [field.split()[0] for field in _FIELDS.split(", ")]


class Packer:
    """Fills sequences of ``size`` tokens; pieces of closed sequences gather in ``done``."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(size + 1)
        self.counts[size] = -0.5  # a full sequence leaves the level array
        self.levels: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.open = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a whole document."""
        full = len(ids) // self.size * self.size
        for start in range(0, full, self.size):
            self._close([(doc_id, start, ids[start : start + self.size], len(ids))])
        if full < len(ids):
            self._place((doc_id, full, ids[full:], len(ids)))
        if self.open > OPEN_SEQUENCES:
            self.finish()

    def _place(self, piece: tuple) -> None:
        need = len(piece[2])
        # Moving a sequence from level h to h + need changes half the sum of squares by N(h + need) - N(h) + 1.
        change = self.counts[need:] - self.counts[: self.size + 1 - need] + 1
        change[1:][self.counts[1 : self.size + 1 - need] == 0] = np.inf
        change[0] = self.counts[need] + 0.5
        level = len(change) - 1 - int(change[::-1].argmin())
        sequence = self.levels[level].pop() if level else []
        sequence.append(piece)
        if level:
            self.counts[level] -= 1
            self.open -= 1
        if level + need == self.size:
            self._close(sequence)
        else:
            self.levels[level + need].append(sequence)
            self.counts[level + need] += 1
            self.open += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.done.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close all open sequences, the emptiest cut up to fill the others."""
        rest = deque(sequence for level in self.levels for sequence in level)
        self.levels = [[] for _ in range(self.size)]
        self.counts[: self.size], self.open = 0, 0
        spare: list[tuple] = []
        while rest or spare:
            fullest, spare = (rest.pop(), spare) if rest else (spare, [])
            room = self.size - sum(len(p[2]) for p in fullest)
            while room and (spare or rest):
                spare = spare or rest.popleft()
                room -= self._move(spare, fullest, room)
            if not room:
                self._close(fullest)
                continue
            while fullest:  # nothing is left to fill it with
                part: list[tuple] = []
                room = 1 << (sum(len(p[2]) for p in fullest).bit_length() - 1)
                while room:
                    room -= self._move(fullest, part, room)
                self._close(part)

    @staticmethod
    def _move(source: list[tuple], target: list[tuple], room: int) -> int:
        """Move the last piece, or as much of its start as there is room for; the number of tokens moved."""
        doc_id, start, ids, tokens = source.pop()
        if len(ids) > room:
            source.append((doc_id, start + room, ids[room:], tokens))
        target.append((doc_id, start, ids[:room], tokens))
        return len(target[-1][2])

    def take(self) -> pa.RecordBatch:
        """The pieces done since the last call."""
        columns, self.done = list(zip(*self.done, strict=True)) or [()] * 7, []
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _NAMES)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens (a power of two).

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, readable by all executors. Each
    document is its ids and then id 0, so an empty or null text is one token. Returns a row per piece: doc_id, start
    (the document's tokens before it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    in the sequence. Rows are packed one by one, whatever their doc_id. No shuffle: a task packs what it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(tokenizer), Packer(size, TaskContext.get().partitionId() << 36)
        for block in blocks(batches, "text"):
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), own.encode(utf8(block.column("text"))), strict=True):
                packer.add(doc_id, np.append(ids, np.uint32(END_OF_TEXT)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, _FIELDS)


def packing_from_folder(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of the folder's documents goes, with a checksum of its ids instead of the ids.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
