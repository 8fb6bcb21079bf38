"""Token alignment against a plain loop over every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martlet.llm.alignment import alignment_figures, gallop, ranks, token_groups
from tests.llm.test_copies import made_up_texts, sort

ODD = ["", " ", "a", " two  spaces ", "tab\tand\nline\n\n end \n", "carriage\r\nreturn; \r x;\r\n", "<|endoftext|> <s> </s><unk> <0x0A>",
       "wide　space\xa0here", "a real ▁ block", "naïve café ½ ﬁ 漢字 🙂 é", "\x00 nul", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def paths():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(paths, text):
    """Ids and bytes of both sides, from the libraries."""
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    left = a.encode(" " + text, add_special_tokens=False)
    spans, whole = [], (" " + text).encode()
    for k in range(len(left.ids)):
        size = sum(1 for _ in left.tokens[k])  # a byte-level token has one character per byte
        spans.append(whole[sum(map(len, spans)) :][:size])
    assert ByteLevel().decode(left.tokens) == " " + text
    right = b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
    return left.ids, spans, right, pieces


def brute_force(paths, rows):
    found = []
    for doc_id, text in rows:
        a, a_bytes, b, b_bytes = tokens(paths, text) if text else ([], [], [], [])
        if b"".join(b_bytes) != (" " + text if text else "").encode():
            a, b = [], []
        ends = [np.cumsum([len(x) for x in side], dtype=int).tolist() for side in (a_bytes[: len(a)], b_bytes[: len(b)])]
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            one, other = ends[0][i], ends[1][j]
            i, j = i + (one <= other), j + (other <= one)
        groups, done = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            last = [side.index(end) + 1 for side in ends]
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), done, last, strict=True)))
            done = last
        found.append((doc_id, a, b, groups, links))
    counts = Counter(pair for row in found for pair in set(row[4]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [(d, len(a), len(b), len(g), len(k), sum(counts[p] == best[p[0]] for p in k), sum(counts[p] for p in k),
             sha256(";".join(g).encode()).hexdigest() if a else "") for d, a, b, g, k in found]


def test_figures_equal_brute_force(documents, paths, monkeypatch):
    rows = [r for r in made_up_texts() if len(r[1] or "") < 9000] + [(3000 + k, t) for k, t in enumerate(ODD)]
    docs = documents(rows)
    assert sort(alignment_figures(docs, *paths).collect()) == sort(brute_force(paths, rows))
    assert alignment_figures(docs.limit(0), *paths).count() == 0


def test_groups_cover_all_tokens(documents, paths):
    row = token_groups(documents([(1, "unbelievable tokenization"), (2, None)]), *paths).orderBy("doc_id").collect()
    assert row[0].a_ends[-1] == len(row[0].a_ids) and row[0].b_ends[-1] == len(row[0].b_ids)
    assert len(row[0].a_ends) == len(row[0].b_ends) >= 2
    assert row[1][1:] == ([], [], [], [])


def test_galloping_finds_the_first_item_not_below():
    rng = np.random.default_rng(2)
    among = np.unique(rng.integers(0, 5000, 900))
    values = np.unique(rng.integers(0, among[-1], 400))
    exact = np.searchsorted(among, values)
    assert (ranks(values, among) == exact).all()
    assert (gallop(values, among, np.maximum(exact - 5, 0)) == exact).all()
