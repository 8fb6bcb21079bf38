"""Token ids of whole texts, encoding each distinct word once while it stays in a small table.

A byte-level tokenizer never joins what lies on two sides of the start of white space after a word, so a text's ids
are those of its words, each taken with the white space before it. Each worker keeps the ids of recent words in a table
of fixed size; only words that are not in it go through the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from martlet.llm.words import Words, hash_words, mix

_SLOTS = 1 << 20
_POOL = 1 << 23
#: White space beyond ASCII, in UTF-8. Texts that hold it are encoded as they are.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class WordEncoder:
    """Encodes texts with one tokenizer file, word by word."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.offsets = np.zeros(_SLOTS, np.int64)
        self.lengths = np.zeros(_SLOTS, np.int64)
        self.pool, self.used = np.zeros(_POOL, np.uint32), 0

    def _store(self, ids: np.ndarray) -> int:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(ids) + _POOL, np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _look_up(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset in the pool and number of ids of each piece; ``keys`` tell pieces apart."""
        if self.used > _POOL // 2:
            self._reset()
        slots = (keys >> np.uint64(44)).astype(np.int64)
        offsets, lengths = self.offsets[slots], self.lengths[slots]
        missed = np.flatnonzero(self.keys[slots] != keys)
        if len(missed):
            new, first, inverse = np.unique(keys[missed], return_index=True, return_inverse=True)
            pieces = [data[a:b].decode() for a, b in zip(starts[missed[first]].tolist(), ends[missed[first]].tolist(), strict=True)]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = self._store(np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())))
            places = begin + np.cumsum(sizes) - sizes
            offsets[missed], lengths[missed] = places[inverse], sizes[inverse]
            slots = (new >> np.uint64(44)).astype(np.int64)
            self.keys[slots], self.offsets[slots], self.lengths[slots] = new, places, sizes
        return offsets, lengths

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text, exactly as the tokenizer gives them without added special tokens."""
        texts = [t or b"" for t in texts]
        words = hash_words(texts)
        first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        document = words.documents()
        starts = np.maximum(np.append(0, words.ends[:-1])[: len(words.ends)], first[document]) if len(document) else words.starts
        keys = mix(words.codes + self._gap_codes(words, starts))
        offsets, lengths = self._look_up(keys, words.data, starts, words.ends)
        total = np.cumsum(lengths)
        flat = self.pool[np.repeat(offsets - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)]
        edges = np.append(0, total)[words.bounds]
        out = []
        for i, text in enumerate(texts):
            a, b = words.bounds[i], words.bounds[i + 1]
            end = first[i] + len(text)
            if _WIDE_SPACE.search(text):
                ids = self._plain(text)
            else:
                ids = flat[edges[i] : edges[i + 1]]
                if rest := words.data[words.ends[b - 1] if b > a else first[i] : end]:
                    ids = np.concatenate([ids, self._plain(rest)])
            out.append(ids)
        return out

    def _plain(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    @staticmethod
    def _gap_codes(words: Words, starts: np.ndarray) -> np.ndarray:
        """A code for the white space before each word."""
        sizes = words.starts - starts
        raw = np.frombuffer(words.data, np.uint8)
        codes = np.where(sizes > 0, raw[starts] if len(raw) else 0, 0).astype(np.uint64) << np.uint64(3)
        for i in np.flatnonzero(sizes > 1).tolist():
            gap = words.data[starts[i] : words.starts[i]]
            codes[i] = int.from_bytes(gap[:7], "little") * 31 + len(gap) if len(gap) < 8 else _long_gap(gap)
        return codes


def _long_gap(gap: bytes) -> int:
    """A code for eight or more white space bytes."""
    from hashlib import blake2b

    return int.from_bytes(blake2b(gap, digest_size=8).digest(), "little")


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
