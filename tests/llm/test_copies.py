"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from martlet.llm.exact_copies import QuotientFilter, exact_copies, without_exact_copies
from martlet.llm.near_copies import bit_planes, near_copies, within, without_near_copies
from martlet.llm.repeats import remove_repeats


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, shared passages, odd white space, nulls and repeated rows."""
    rng = random.Random(7)
    names = "alpha beta gamma delta épsilon zeta eta theta".split()

    def word() -> str:
        return rng.choice(names) + str(rng.randrange(40))

    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randrange(5, 120))) for _ in range(40)]
    texts += [f"{texts[0]} {passage} tail{k}\n{passage}" for k in range(5)]
    texts += [texts[3]] * 6 + [texts[3].upper(), texts[4] + " x", "", "   \n", "one", "one two", passage[:200]]
    texts += [" ".join(["same"] * 50), "w" * 70_000 + " end", " ".join(word() for _ in range(9000))]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, (1000, None), (1001, None), (None, texts[5]), (7, texts[7])]


def sort(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def test_exact_copies_equal_brute_force(documents):
    rows = made_up_texts()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for doc_id, text in rows:
        group = groups[(text or "").encode().lower()]
        keep = max((i for i in group if i is not None), default=None)
        expected.append((doc_id, keep, len(group), doc_id == keep))
    docs = documents(rows)
    got = exact_copies(docs)
    assert sort(got.drop("text_sha256").collect()) == sort(expected)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(1 for r in expected if r[3])


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [rng.integers(0, 1 << 63, 500, dtype=np.uint64) for _ in range(4)]
    parts[1][:100] = parts[0][:100]
    filters = [QuotientFilter.from_bytes(QuotientFilter.build(p, np.ones(len(p), np.int64), b).to_bytes())
               for p, b in zip(parts, (9, 5, 9, 12), strict=True)]
    merged = QuotientFilter.merge(filters)
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == values).all() and (merged.counts == counts).all()


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(documents):
    rows = made_up_texts()
    prints = [simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None)
             for g in group}
    docs = documents(rows)
    expected = [(r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group, strict=True)]
    assert sort(near_copies(docs).collect()) == sort(expected)
    assert without_near_copies(docs).columns == docs.columns


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(1)
    prints = rng.integers(-(2**63), 2**63, 150)
    prints[50:] = prints[0] ^ (1 << rng.integers(0, 63, 100)) ^ (1 << rng.integers(0, 63, 100))
    exact = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= radius
    assert (within(prints, bit_planes(prints), len(prints), radius) == exact).all()


def test_repeats_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr("martlet.llm.repeats.SHARD_BYTES", 20_000)
    monkeypatch.setattr("martlet.llm.repeats._RANGE_BYTES", 40_000)
    rows = sorted(made_up_texts(), key=lambda r: (r[0] is None, r[0] or 0))
    seen, expected = {}, []
    for k, (doc_id, text) in enumerate(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            if seen.setdefault(tuple(words[p : p + 20]), (k, p)) != (k, p):
                gone[p : p + 20] = [True] * 20
        expected.append((doc_id, len(words), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()))
    assert sort(remove_repeats(documents(rows)).drop("spans").collect()) == sort(expected)


def test_empty_tables(documents):
    none = documents(made_up_texts()).limit(0)
    for operator in (exact_copies, near_copies, remove_repeats, without_exact_copies, without_near_copies):
        assert operator(none).count() == 0


def test_near_copies_leave_one_row_of_each_group(documents):
    one, other, third = ("alpha beta gamma delta", "quite another text about rain", "some third thing in the snow")
    rows = [(1, one), (2, one), (2, other), (None, one), (None, third), (None, third), (7, "seven seas"), (7, "seven seas")]
    kept = without_near_copies(documents(rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, one), (2, other), (None, third), (7, "seven seas")], key=repr)
