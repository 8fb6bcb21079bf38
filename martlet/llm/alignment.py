"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so a token is known by where it ends. The shorter list of ends is searched for in
the longer one by galloping: steps that double until they pass the value, then a binary search within the last step.
Ends found in both lists cut the tokens into groups that cover the same bytes. The rank of an end in the other list
also gives the range of tokens that overlap one, and so how often any two ids are linked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.storage import new_folder
from martlet.llm.tokens import WordEncoder
from martlet.llm.words import map_texts

#: Links between tokens that are looked up together.
_BLOCK_LINKS = 1 << 22
_SPACE = "▁"


class _Ids(NamedTuple):
    ids: list[int]


class _Pieces:
    """A sentencepiece model that takes the first space of a text as the one it would add."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id(_SPACE)

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[_Ids]:
        found = self.model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [_Ids([self.space] if t == " " else ids if t[:1] == " " else ids[1:]) for t, ids in zip(texts, found, strict=True)]

    def encode(self, text: str, add_special_tokens: bool = False) -> _Ids:
        return self.encode_batch_fast([text])[0]


class _PieceEncoder(WordEncoder):
    """Encodes with a sentencepiece model, word by word: no piece reaches from a word into the space after it."""

    def __init__(self, path: str) -> None:
        self.tokenizer = _Pieces(path)
        model = self.tokenizer.model
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        #: White space that some piece joins with other characters; texts with it are encoded as they are.
        self.joining = [c.encode() for c in "\t\n\v\f\r" if any(c in p and p != c for p in self.pieces)]
        if any(_SPACE in p.lstrip(_SPACE) for p in self.pieces):
            self.joining.append(b" ")
        self._reset()

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        whole = [bool(t) and any(c in t for c in self.joining) for t in texts]
        found = super().encode([None if w else t for t, w in zip(texts, whole, strict=True)])
        return [self._plain(t) if w else ids for t, w, ids in zip(texts, whole, found, strict=True)]

    def token_bytes(self) -> list[bytes]:
        is_byte = self.tokenizer.model.is_byte
        return [bytes([int(p[3:5], 16)]) if is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(self.pieces)]


class _ByteEncoder(WordEncoder):
    """Encodes with a byte-level tokenizer; strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True

    def token_bytes(self) -> list[bytes]:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        values = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        names = (self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size()))
        return [bytes(values.get(c, 63) for c in name or "") for name in names]


class Alignment(NamedTuple):
    """Tokens of several texts, one after another, and how the two sides correspond.

    ``a`` and ``b`` are token ids, ``a_bounds`` and ``b_bounds`` the texts' bounds in them. ``a_cuts`` and ``b_cuts``
    are the last tokens of each group. ``linked_a`` and ``linked_b`` are indices of tokens whose bytes overlap.
    """

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def gallop(values: np.ndarray, among: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Index of the first item of ``among`` that is at least each value, searched upwards from ``near``.

    Both lists ascend, and ``among`` ends with at least the largest value. All values are searched at once.
    """
    low, high = near.copy(), near.copy()
    last, step = len(among) - 1, 1
    open_ = np.flatnonzero(among[high] < values)
    while len(open_):  # double the step until it passes the value
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, last)
        open_ = open_[among[high[open_]] < values[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):  # halve the last step
        middle = (low[open_] + high[open_]) >> 1
        less = among[middle] < values[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low


def ranks(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """``gallop`` where every value starts from where a value up to 32 places before it was found."""
    if len(values) <= 32:
        return gallop(values, among, np.zeros(len(values), np.int64))
    return gallop(values, among, np.repeat(ranks(values[::32], among), 32)[: len(values)])


class Aligner:
    """Aligns a byte-level tokenizer file (A) with a sentencepiece model (B)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.encoders = _ByteEncoder(a_path), _PieceEncoder(b_path)
        self.bytes = [np.array(e.token_bytes(), object) for e in self.encoders]
        self.lengths = [np.fromiter(map(len, t), np.int64, len(t)) for t in self.bytes]
        self.size = max(map(len, self.bytes))
        self.names = np.array([b"%d%c" % (i, c) for c in b",|;" for i in range(self.size)], object)

    def align(self, texts: list[bytes | None]) -> Alignment:
        """Align texts, each with a space before it; one that its tokens don't spell exactly has no tokens."""
        texts = [b" " + t if t else b"" for t in texts]
        a, b = (e.encode(texts) for e in self.encoders)
        spelled = [[b"".join(table[ids]) == t for ids, t in zip(side, texts, strict=True)]
                   for table, side in zip(self.bytes, (a, b), strict=True)]
        right = [x and y for x, y in zip(*spelled, strict=True)]
        sides, bounds = [], []
        for side in (a, b):
            side = [ids if r else ids[:0] for ids, r in zip(side, right, strict=True)]
            sides.append(np.concatenate(side).astype(np.int64) if side else np.zeros(0, np.int64))
            bounds.append(np.concatenate([[0], np.cumsum([len(x) for x in side], dtype=np.int64)]).astype(np.int64))
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, sides, strict=True)]
        short = int(len(ends[0]) > len(ends[1]))
        at = ranks(ends[short], ends[1 - short]) if len(ends[short]) else np.zeros(0, np.int64)
        common = ends[1 - short][at] == ends[short]
        first = np.append(0, (at + common)[:-1])[: len(at)]
        counts = at - first + 1
        links = np.repeat(np.arange(len(at)), counts)
        others = np.arange(len(links)) - np.repeat(np.cumsum(counts) - counts - first, counts)
        cuts = np.flatnonzero(common), at[common]
        pairs = links, others
        return Alignment(*sides, *bounds, cuts[short], cuts[1 - short], pairs[short], pairs[1 - short])

    def spell(self, found: Alignment) -> list[bytes]:
        """Each text's groups in writing: ``1,2|3;4|5,6`` has the ids of A before each bar and those of B after it."""
        out = np.empty(len(found.a) + len(found.b), object)
        for k, (ids, cuts, others) in enumerate(((found.a, found.a_cuts, np.append(0, found.b_cuts + 1)),
                                                 (found.b, found.b_cuts, found.a_cuts + 1))):
            sign = np.zeros(len(ids), np.int64)
            sign[cuts] = k + 1
            group = np.cumsum(sign > 0) - (sign > 0)
            out[np.arange(len(ids)) + others[group]] = self.names[ids + sign * self.size]
        bounds = found.a_bounds + found.b_bounds
        return [b"".join(out[x:y])[:-1] for x, y in zip(bounds, bounds[1:], strict=False)]


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner of two tokenizer files."""
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(values)).cast(pa.list_(pa.int64()))


def _groups(a_path: str, b_path: str, texts: list[bytes | None]) -> list[pa.Array]:
    found = aligner(a_path, b_path).align(texts)
    cuts = [np.searchsorted(found.a_cuts, found.a_bounds)]
    own = np.repeat(np.arange(len(texts)), np.diff(cuts[0]))
    return [_lists(found.a, found.a_bounds), _lists(found.b, found.b_bounds),
            _lists(found.a_cuts + 1 - found.a_bounds[own], cuts[0]), _lists(found.b_cuts + 1 - found.b_bounds[own], cuts[0])]


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The token ids of every document in both tokenizers and where their groups end.

    Returns doc_id, a_ids, b_ids, and a_ends and b_ends: how many ids of each side lie before the end of each group of
    tokens that covers the same bytes. Texts that are null or empty, or that one side can't spell, have empty lists.
    """
    fields = ", ".join(f"{name} array<long>" for name in ("a_ids", "b_ids", "a_ends", "b_ends"))
    return map_texts(docs, ["doc_id"], partial(_groups, a_path, b_path), fields).select("row.doc_id", "a_ids", "b_ids", "a_ends", "b_ends")


class _Summary:
    """Figures of each text's alignment and its linked pairs of ids, in blocks of about as many links."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.paths, self.links = (a_path, b_path), 0

    def __call__(self, texts: list[bytes | None]) -> list[pa.Array]:
        tool = aligner(*self.paths)
        found = tool.align(texts)
        n = len(texts)
        digests = [sha256(t).hexdigest() if t else "" for t in tool.spell(found)]
        texts_of = np.repeat(np.arange(n), np.diff(found.a_bounds))[found.linked_a]
        span = tool.size * tool.size
        pairs, times = np.unique(texts_of * span + found.a[found.linked_a] * tool.size + found.b[found.linked_b], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(n + 1) * span)
        n_links = np.bincount(texts_of, minlength=n)
        block = (TaskContext.get().partitionId() << 32) + (self.links + np.cumsum(n_links) - n_links) // _BLOCK_LINKS
        self.links += int(n_links.sum())
        groups = np.diff(np.searchsorted(found.a_cuts, found.a_bounds))
        packed = [[column[x:y].tobytes() for x, y in zip(bounds, bounds[1:], strict=False)]
                  for column in (pairs % span, times.astype(np.uint32))]
        numbers = np.diff(found.a_bounds), np.diff(found.b_bounds), groups, n_links, block
        return [*[pa.array(x, pa.int64()) for x in numbers], pa.array(digests, pa.string()), *[pa.array(x, pa.binary()) for x in packed]]


def _distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each block hold a pair; a block's rows follow each other."""
    held: dict[int, list[bytes]] = {}

    def counted() -> pa.RecordBatch:
        (block, parts), = held.items()
        pairs, texts = np.unique(np.frombuffer(b"".join(parts), np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(texts)], ["block", "pair", "texts"])

    for batch in batches:
        for block, pairs in zip(batch.column("block").to_pylist(), batch.column("pairs").to_pylist(), strict=True):
            if held and block not in held:
                yield counted()
                held.clear()
            held.setdefault(block, []).append(pairs)
    if held:
        yield counted()


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the counts of each text's pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    known, total, best = (counts[c].to_numpy()[order] for c in ("pair", "total", "best"))
    sums, bests = [], []
    for pairs, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist(), strict=True):
        at, n = np.searchsorted(known, np.frombuffer(pairs, np.int64)), np.frombuffer(times, np.uint32).astype(np.int64)
        sums.append(int((total[at] * n).sum()) if len(n) else 0)
        bests.append(int((best[at] * n).sum()) if len(n) else 0)
    kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(bests, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64())).append_column("groups_sha256", texts["groups_sha256"])


def alignment_figures(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the tokens of two tokenizers correspond in every document, and in the corpus.

    A link is an occurrence of a token of A and one of B whose bytes overlap; the count of two ids is the number of
    documents in which they are linked. Returns a row per input row: doc_id; n_a, n_b, n_groups and n_links, the
    numbers of tokens, groups and links; n_best, the links to the id of B that most documents link with that id of A
    (ties included); count_sum, the counts of all links summed; and groups_sha256, a digest of the groups in writing
    (see ``Aligner.spell``). A text that is null or empty, or that one side can't spell, has zeros and an empty digest.
    """
    spark = docs.sparkSession
    figures = "n_a long, n_b long, n_groups long, n_links long, block long, groups_sha256 string, pairs binary, times binary"
    folder = new_folder(spark, "alignment")
    map_texts(docs, ["doc_id"], _Summary(a_path, b_path), figures).select("row.doc_id", *figures.replace(",", "").split()[::2]).write.parquet(folder)
    texts = spark.read.parquet(folder)
    met = texts.select("block", "pairs").mapInArrow(_distinct_pairs, "block long, pair long, texts long")
    size = max(map(len, aligner(a_path, b_path).bytes))
    totals = met.groupBy("pair").agg(F.sum("texts").alias("total")).withColumn("a", F.expr(f"pair div {size}"))
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    counts = met.join(totals, "pair").select("block", "pair", "total", "best")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_weigh, result)


def alignment_from_folder(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``alignment_figures`` of the folder's documents for ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return alignment_figures(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
