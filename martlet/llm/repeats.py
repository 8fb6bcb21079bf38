"""Removing passages that repeat across a corpus, located by automata of repeated phrases.

A window is a fixed number of consecutive words. A window whose words also start earlier in the corpus is a repeat, and
every word in it goes. Documents are dealt into shards of a few megabytes and go through four steps:

1. Each shard names its seeds: in every window, the short phrase with the smallest hash. Equal windows have equal seeds,
   so a window can only repeat if its seed does. Seeds are counted across shards.
2. For windows whose seed repeats, shards exchange the hashes of whole windows with the first document holding them.
   That confirms which passages recur, and tells each shard those that start earlier in another one.
3. Each shard compiles its recurring passages into an Aho-Corasick automaton over word codes, and
4. streams all its documents through it to locate every occurrence; all but the corpus's first are cut out.

A phrase that many documents share is sent once per shard, not once per document.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import hash_words, sequence_codes, sliding, utf8

WINDOW = 20
_SEED_WORDS = 8
#: Text in a shard of documents, and text whose hashes are compared together.
SHARD_BYTES = 4 << 20
_RANGE_BYTES = 16 << 20
_LAST = np.iinfo(np.int64).max


class Shard(NamedTuple):
    """The documents of a shard in the order of their doc_id, and their windows."""

    table: pa.Table
    texts: list[bytes | None]
    codes: np.ndarray  # of words
    bounds: np.ndarray  # words of document i: bounds[i] .. bounds[i + 1]
    starts: np.ndarray  # first word of every window; windows lie inside one document
    windows: np.ndarray  # their hashes
    seeds: np.ndarray  # the hash of each window's seed
    repeated: np.ndarray  # seeds that start at several places in this shard

    @classmethod
    def read(cls, table: pa.Table, window: int) -> Shard:
        table = table.sort_by("doc_id")  # nulls last
        texts, size = utf8(table["text"].combine_chunks()), min(_SEED_WORDS, window)
        words = hash_words(texts)
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        starts = np.flatnonzero(np.arange(len(ends)) + window <= ends)
        if not len(starts):
            none = np.zeros(0, np.uint64)
            return cls(table, texts, words.codes, words.bounds, starts, none, none, none)
        phrases, per_window = sequence_codes(words.codes, size), window - size + 1
        least = sliding(phrases, per_window, np.minimum)
        # A phrase is a seed if it is the least of some window around it, the greatest of their least phrases.
        around = np.zeros(len(least) + 2 * (per_window - 1), np.uint64)
        around[starts + per_window - 1] = least[starts]
        around = sliding(around, per_window, np.maximum)
        places = phrases[(phrases == around) & (around > 0)]
        distinct, counts = np.unique(places, return_counts=True)
        return cls(table, texts, words.codes, words.bounds, starts, sequence_codes(words.codes, window)[starts],
                   least[starts], distinct[counts > 1])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _hashes(table: pa.Table) -> np.ndarray:
    """All hashes in a table's binary column."""
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)


def _by_range(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts hashes by their range, and where each range starts in it."""
    part = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(ranges + 1))


def _name_seeds(window: int, ranges: int, key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
    """The distinct seeds of a shard, by range."""
    seeds = np.unique(Shard.read(docs, window).seeds)
    order, bounds = _by_range(seeds, ranges)
    held = np.flatnonzero(np.diff(bounds))
    return pa.table({"range": held, "shard": np.full(len(held), key[0].as_py()),
                     "hashes": pa.array([seeds[order[bounds[r] : bounds[r + 1]]].tobytes() for r in held], pa.binary())})


def _repeated_seeds(table: pa.Table) -> pa.Table:
    """For each shard, its seeds that other shards have, too."""
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
    common = distinct[counts > 1]
    return pa.table({"shard": table["shard"],
                     "hashes": pa.array([p[_among(p, common)].tobytes() for p in parts], pa.binary())})


def _name_windows(window: int, ranges: int, key: tuple[pa.Scalar], docs: pa.Table, seeds: pa.Table) -> pa.Table:
    """The distinct windows of a shard whose seeds repeat, with the first document of each, by range."""
    shard = Shard.read(docs, window)
    at = np.flatnonzero(_among(shard.seeds, np.unique(np.concatenate([_hashes(seeds), shard.repeated]))))
    at = at[np.sort(np.unique(shard.windows[at], return_index=True)[1])]
    document = np.searchsorted(shard.bounds, shard.starts[at], "right") - 1
    ids = shard.table["doc_id"].fill_null(_LAST).to_numpy()
    order, bounds = _by_range(shard.windows[at], ranges)
    held = np.flatnonzero(np.diff(bounds))
    hashes, first, runs = [], [], []
    for r in held:
        own = order[bounds[r] : bounds[r + 1]]
        documents, counts = np.unique(document[own], return_counts=True)
        hashes.append(shard.windows[at[own]].tobytes())
        first.append(ids[documents].tobytes())
        runs.append(counts.astype(np.int32).tobytes())
    return pa.table({"range": held, "shard": np.full(len(held), key[0].as_py()), "hashes": pa.array(hashes, pa.binary()),
                     "documents": pa.array(first, pa.binary()), "runs": pa.array(runs, pa.binary())})


def _earlier_windows(table: pa.Table) -> pa.Table:
    """For each shard, its windows that start in an earlier document of another shard."""
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    documents = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32))
                 for d, n in zip(table["documents"].to_pylist(), table["runs"].to_pylist(), strict=True)]
    hashes, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = np.lexsort((np.concatenate(documents), hashes))
    later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    later = later[np.argsort(owner[later], kind="stable")]
    bounds = np.searchsorted(owner[later], np.arange(len(parts) + 1))
    return pa.table({"shard": table["shard"],
                     "hashes": pa.array([hashes[later[a:b]].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
                                        pa.binary())})


class PhraseAutomaton:
    """An Aho-Corasick automaton whose letters are words."""

    def __init__(self, codes: np.ndarray, phrases: np.ndarray, spare: np.ndarray, length: int) -> None:
        """Take phrases of ``length`` words starting at ``phrases``; an occurrence at the phrase's ``spare`` stays."""
        self.vocabulary = np.unique(codes[(phrases[:, None] + np.arange(length)).ravel()])
        self.width = 1 if len(self.vocabulary) < 1_000_000 else 2  # characters for a word
        self.length, self.automaton = length, ahocorasick.Automaton()
        for start, kept in zip(phrases.tolist(), spare.tolist(), strict=True):
            self.automaton.add_word(self.letters(codes[start : start + length]), kept)
        self.automaton.make_automaton()

    def letters(self, codes: np.ndarray) -> str:
        """Words as characters: those of no phrase are all alike."""
        index = np.where(_among(codes, self.vocabulary), np.searchsorted(self.vocabulary, codes) + 1, 0)
        if self.width == 2:
            index = np.stack([index >> 16, index & 0xFFFF], axis=1).ravel()
        index += 0x800 * (index >= 0xD800)  # surrogates are no characters
        return index.astype("<u4").tobytes().decode("utf-32-le")

    def occurrences(self, codes: np.ndarray, first: int) -> list[int]:
        """Where phrases occur in a document, but for the places that stay; ``first`` is the document's first word."""
        found = []
        for end, kept in self.automaton.iter(self.letters(codes)):
            start, odd = divmod(end + 1, self.width)
            start += first - self.length
            if not odd and start != kept:
                found.append(start)
        return found


def _cut_repeats(window: int, docs: pa.Table, earlier: pa.Table) -> pa.Table:
    """Locate the recurring passages of a shard in all its documents and cut out all but the first of each."""
    shard = Shard.read(docs, window)
    edge = np.zeros(len(shard.codes) + 1, np.int64)
    _, first, inverse = np.unique(shard.windows, return_index=True, return_inverse=True)
    first = first[inverse] if len(first) else first
    elsewhere = _among(shard.windows, np.unique(_hashes(earlier)))
    repeats = np.flatnonzero(elsewhere | (first != np.arange(len(first))))
    if len(repeats):
        # Of a stretch of repeats, every ``window``-th and the last one cover all words.
        at = shard.starts[repeats]
        new = np.diff(at, prepend=-2) != 1
        rank = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        chosen = repeats[(rank % window == 0) | np.append(new[1:], True)]
        _, some = np.unique(shard.windows[chosen], return_index=True)
        chosen = chosen[some]
        spare = np.where(elsewhere[chosen], -1, shard.starts[first[chosen]])
        automaton = PhraseAutomaton(shard.codes, shard.starts[chosen], spare, window)
        for a, b in zip(shard.bounds.tolist(), shard.bounds[1:].tolist(), strict=False):
            found = np.array(automaton.occurrences(shard.codes[a:b], a), np.int64)
            np.add.at(edge, found, 1)
            np.add.at(edge, found + window, -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans, kept = [], []
    for text, a, b in zip(shard.texts, shard.bounds.tolist(), shard.bounds[1:].tolist(), strict=False):
        words = (text or b"").split()
        edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
        spans.append([{"start": s, "length": e - s} for s, e in zip(edges[::2], edges[1::2], strict=True)])
        for s, e in zip(edges[-2::-2], edges[::-2], strict=True):
            del words[s:e]
        kept.append(b" ".join(words).decode())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.table({"doc_id": shard.table["doc_id"], "n_words": np.diff(shard.bounds), "spans": pa.array(spans, kind),
                     "kept_text": pa.array(kept, pa.string())})


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts earlier in the corpus.

    Words are what ASCII white space separates. Earlier means a smaller doc_id, or further ahead in the same document;
    null doc_ids come last, and rows that share a doc_id count as one after the other. Windows are judged on the texts
    as they came. Returns a row per input row: doc_id, n_words, spans (first word and number of words of each stretch
    removed) and kept_text, the other words joined by one space. A null text has no words.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, ranges = total // SHARD_BYTES + 1, total // _RANGE_BYTES + 1
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id", "text").groupBy("shard")
    seeds = (
        dealt.applyInArrow(lambda key, own: _name_seeds(window, ranges, key, own),
                           "range long, shard long, hashes binary")
        .groupBy("range").applyInArrow(_repeated_seeds, "shard long, hashes binary").groupBy("shard")
    )
    earlier = (
        dealt.cogroup(seeds).applyInArrow(lambda key, own, found: _name_windows(window, ranges, key, own, found),
                                          "range long, shard long, hashes binary, documents binary, runs binary")
        .groupBy("range").applyInArrow(_earlier_windows, "shard long, hashes binary").groupBy("shard")
    )
    return dealt.cogroup(earlier).applyInArrow(
        lambda own, found: _cut_repeats(window, own, found),
        "doc_id long, n_words long, spans array<struct<start: long, length: long>>, kept_text string")


def repeats_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the folder's documents repeat earlier ones, and a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
