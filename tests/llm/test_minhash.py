"""Near copies by MinHash against brute force."""

from __future__ import annotations

import random

import pytest

from martlet.llm import minhash
from martlet.llm.minhash import similar_texts
from tests.llm.test_copies import made_up_texts, sort


def edited_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts of different lengths, each with copies in which some words differ."""
    rng = random.Random(11)
    rows = made_up_texts()
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 12, 40, 200]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3000)}"
            rows.append((2000 - 20 * base - edits, " ".join(copy)))
    return rows


def brute_force(rows, shingle, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for k, (doc_id, _) in enumerate(rows):
        least = min((r[0] for r, g in zip(rows, group, strict=True) if g == group[k] and r[0] is not None), default=None)
        out.append((doc_id, len(sets[k]), least, doc_id == least))
    return out


@pytest.mark.parametrize(("shingle", "piece"), [(2, 2048), (2, 7), (5, 2048)])
def test_similar_texts_equal_brute_force(documents, monkeypatch, shingle, piece):
    monkeypatch.setattr(minhash, "_PIECE", piece)
    rows = edited_texts()
    expected = brute_force(rows, shingle, 80)
    assert len({r[2] for r in expected}) < len(rows) - 40
    assert sort(similar_texts(documents(rows), shingle).collect()) == sort(expected)


def test_tables_without_words(documents):
    docs = documents([(3, None), (4, ""), (5, " \n"), (None, None)])
    assert sort(similar_texts(docs).collect()) == sort([(3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (None, 0, None, True)])
    assert similar_texts(docs.limit(0)).count() == 0
