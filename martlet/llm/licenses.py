"""License notices found by conditional compression and confirmed by their wording.

The text around every word that notices use is cut into blocks. Each block is compressed on its own and again with every
known notice as a zstandard raw dictionary: a notice that stands in the block saves most of the bytes it saves on its
own wording. The notices that save enough are then compared with the block word by word, whatever its line breaks and
comment marks. A passage is taken for a notice if the words that tell licenses apart (names, versions, clauses) are the
same and most of the others are there; what stands before or after it doesn't matter. Where several notices are
confirmed for one passage, the one that saves most on the passage wins.

Limits: text more than 1000 bytes away from such a word isn't searched, nor are notices found that are stretched over
more than 2048 characters. SPDX tags name their license themselves, so they are read, not ranked.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import map_texts

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction')
_MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
               "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. ")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by ")
_BSD_NAMES = ["Neither the name of nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission.",
              "The name of the author may not be used to endorse or promote products derived from this software "
              "without specific prior written permission."]

#: Common wordings of license notices, and the sentences that tell full license texts, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."],
    "MIT": ["Released under the MIT License.", "The MIT License", _MIT,
            f"{_MIT}{_MIT_RIGHTS}, subject to the following conditions"],
    "MIT-0": [f'{_MIT}{_MIT_RIGHTS}. The software is provided "as is", without warranty of any kind'],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     f'{_BSD}This software is provided by "as is" and any express or implied warranties'],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", *[_BSD + names for names in _BSD_NAMES]],
    "BSD-4-Clause": ["Licensed under the BSD 4-Clause License.", _BSD + _BSD_ADVERTISING],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0.", "CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
for _short, _name, _versions in [("GPL", "General", ["2.0", "3.0"]), ("LGPL", "Lesser General", ["2.1", "3.0"]),
                                 ("AGPL", "Affero General", ["3.0"])]:
    for _version in _versions:
        _number = _version.removesuffix(".0")
        _gnu = f"GNU {_name} Public License"
        _published = f"under the terms of the {_gnu} as published by the Free Software Foundation"
        _only = [f"This work is licensed under the {_gnu}, version {_number}.", f"{_gnu} version {_number}",
                 f"Licensed under the {_short} version {_number}.", f"{_published}, version {_number} of the License",
                 f"{_published}, either version {_number} of the License",
                 f"under the terms of version {_number} of the {_gnu} as published by the Free Software Foundation"]
        NOTICES[f"{_short}-{_version}"] = _only
        NOTICES[f"{_short}-{_version}-or-later"] = [
            n.rstrip(".") + later for n in _only[:5]
            for later in (" or later", " or any later version", ", or (at your option) any later version")]
for _short, _name in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                      ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    for _version in ["2.0", "2.5", "3.0", "4.0"]:
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under the Creative Commons Attribution{_name} {_version} International License."]

#: Words that every notice has at least one of; texts without any are no candidates.
_CUE = re.compile(rb"licen[sc]|hereby\W+granted|permission\W+is|permission\W+to\W+use|redistributions?\W|"
                  rb"public\W+domain|cc0|cc[ -]by|all\W+rights\W+reserved", re.IGNORECASE)
#: Bytes before and after a cue that are searched.
_REACH = 1000
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_TAG_NAME = r"[a-z0-9][\w.+-]*"
_TAG = re.compile(rf"spdx-license-identifier:[ \t]*\(*({_TAG_NAME}(?:[ \t)]+(?:and|or|with)[ \t(]+{_TAG_NAME})*)", re.I)
#: What turns a notice that follows on the same line into its opposite.
_DENIED = re.compile(r"\b(?:not|never|no longer|\w+n['’]t)[^\w.,;:!?]+(?:\w+[ \t]+){0,4}$")
#: Names of copyright holders inside a notice, which known notices leave out.
_HOLDERS = re.compile(r"neither\W+the\W+names?\W+of\W+(.{1,200}?)\W+nor\b|"
                      r"software\W+is\W+provided\W+by\W+(.{1,200}?)\W+as\W+is\b", re.IGNORECASE | re.DOTALL)
#: Words that a notice may lack, add or change and still mean the same license.
_FILLERS = frozenset(
    "a all an and any are as at available be by can code content copy distributed document either file for form free in "
    "international is it its licence licensed license may of on or page program project provided published released "
    "shared software source terms text that the these this to under unported use used version with work you your v".split())
#: Least share of a notice's words that must be there, and most words between two telling ones besides its own.
_SHARE, _SLACK = 0.7, 10
#: Characters from one block to the next; a block is twice as long, so that a notice lies whole in one of them.
_STEP = 2048
#: Least share of the bytes a notice saves on its own wording that it must save on a block, less some bytes. Notices put
#: into blocks of other text saved 0.2 and more. Among other notices, whose words repeat, short ones cost up to 7 bytes.
_SAVES, _SPARED = 0.1, 12
#: The same settings for every notice, whatever its length, so that sizes can be compared.
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=14, hash_log=12, chain_log=12, search_log=4, min_match=4, target_length=32,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)


class Template(NamedTuple):
    """A known notice: its words, the places of the telling ones among them, a compressor that knows it, and the bytes
    that this saves on the notice itself."""

    license: str
    words: list[str]
    places: list[int]
    compressor: zstandard.ZstdCompressor
    saves: int

    @property
    def numbered(self) -> bool:
        return any(self.words[k][0].isdigit() for k in self.places)


class Notice(NamedTuple):
    """A notice in a text: its span, the share of compressed bytes saved, words added to and missing from it."""

    license: str
    start: int
    end: int
    saved: float
    added: list[str]
    missing: list[str]


def _word(found: str) -> str:
    """Version 2.0 is version 2, and GPLv2 is GPL 2."""
    if found[0].isdigit():
        return found.removesuffix(".0")
    return found.removesuffix("v") if found.endswith("gplv") else found


def _words(text: str) -> list[str]:
    return [_word(w) for w in _WORD.findall(text.lower())]


def _knowing(notice: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=_SETTINGS)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=_SETTINGS)


@lru_cache(maxsize=1)
def _templates() -> tuple[dict[tuple[str, bool], list[Template]], frozenset[str]]:
    """Known notices by first telling word and whether they hold numbers, and all telling words."""
    by_first, telling = defaultdict(list), set()
    for license_id, notices in NOTICES.items():
        for notice in notices:
            words = _words(notice)
            places = [k for k, w in enumerate(words) if w not in _FILLERS]
            knowing = _knowing(notice)
            template = Template(license_id, words, places, knowing, _saved(notice.lower(), knowing)[0])
            by_first[words[places[0]], template.numbered].append(template)
            telling.update(words[k] for k in places)
    return dict(by_first), frozenset(telling)


@lru_cache(maxsize=1)
def _knowing_nothing() -> zstandard.ZstdCompressor:
    return _knowing("\0" * 64)


def _folded(passage: str) -> bytes:
    """A passage without line breaks and comment marks."""
    return " ".join(re.sub(r"[^\w.,:;()\"'/-]+", " ", passage).split()).encode()


def _saved(passage: str, compressor: zstandard.ZstdCompressor) -> tuple[int, float]:
    """Bytes that a known notice saves when the passage is compressed, and their share."""
    folded = _folded(passage)
    alone = len(_knowing_nothing().compress(folded))
    less = alone - len(compressor.compress(folded))
    return less, round(less / alone, 4)


def _tagged(text: str) -> list[Notice]:
    """Licenses named by SPDX tags, each part of an expression on its own."""
    out = []
    for tag in _TAG.finditer(text):
        for name in re.split(r"[ \t)]+(?:and|or)[ \t(]+", tag[1], flags=re.I):
            name = re.sub(r"[ \t]+with[ \t]+", " WITH ", name.rstrip("."), flags=re.I)
            name = re.sub(r"-only\b", "", re.sub(r"(GPL-[\d.]+)\+", r"\1-or-later", name))
            saved = _saved(tag[0].lower(), _knowing(f"SPDX-License-Identifier: {name}"))[1]
            out.append(Notice(name, *tag.span(), saved, [], []))
    return out


def _ranked(block: str) -> dict[tuple[str, bool], list[Template]]:
    """The known notices that save enough when the block is compressed, best first, by first telling word."""
    folded = _folded(block.lower())
    alone = len(_knowing_nothing().compress(folded))
    saved = [(alone - len(t.compressor.compress(folded)), t) for ts in _templates()[0].values() for t in ts]
    winners = defaultdict(list)
    for _, t in sorted(((less, t) for less, t in saved if less >= _SAVES * t.saves - _SPARED), key=lambda s: -s[0]):
        winners[t.words[t.places[0]], t.numbered].append(t)
    return winners


def _confirmed(text: str, found: list[tuple[str, int, int]],
               winners: dict[tuple[str, bool], list[Template]]) -> list[Notice]:
    """Where the words of a block (with their spans in ``text``) are those of a known notice, best savings first."""
    telling = _templates()[1]
    words = [w for w, _, _ in found]
    fitting: list[tuple[int, int, Notice]] = []
    for numbered in (False, True):
        at = [k for k, w in enumerate(words) if w in telling and (numbered or not w[0].isdigit())]
        for i, first in enumerate(at):
            for template in winners.get((words[first], numbered), ()):
                places = at[i : i + len(template.places)]
                if [words[k] for k in places] != [template.words[k] for k in template.places]:
                    continue
                if any(b - a > d - c + _SLACK for a, b, c, d in
                       zip(places, places[1:], template.places, template.places[1:], strict=False)):
                    continue
                low = max(first - template.places[0], at[i - 1] + 1 if i else 0)
                high = places[-1] + len(template.words) - template.places[-1]
                if i + len(places) < len(at):
                    high = min(high, at[i + len(places)])
                if fit := _align(text, found, template, low, min(high, len(words))):
                    fitting.append(fit)
    return [notice for _, _, notice in sorted(fitting, key=lambda f: (-f[0], f[1]))]


def find_notices(text: str) -> list[Notice]:
    """The license notices in a text, in text order."""
    out = _tagged(text)
    holders = [h.span(h.lastindex) for h in _HOLDERS.finditer(text)]
    plain = "".join(text[a:b] + " " * (d - b) for (a, b), d in zip(
        zip([0, *(h[1] for h in holders)], [*(h[0] for h in holders), len(text)], strict=True),
        [*(h[1] for h in holders), len(text)], strict=True))
    found = [(_word(w[0].lower()), *w.span()) for w in _WORD.finditer(plain)]
    starts = [start for _, start, _ in found]
    for at in range(0, max(1, len(text) - _STEP), _STEP):
        last = at + 2 * _STEP >= len(text)
        block = found[bisect_left(starts, at) : bisect_left(starts, at + 2 * _STEP)]
        near = [o for o in out if o.end > at]
        for notice in _confirmed(text, block, _ranked(plain[at : at + 2 * _STEP])):
            if (last or notice.start < at + _STEP) and all(notice.end <= o.start or notice.start >= o.end for o in near):
                near.append(notice)
                out.append(notice)
    return sorted(out, key=lambda n: n.start)


def identify_notice(text: bytes) -> tuple[str, float, tuple[str, ...], tuple[str, ...]] | None:
    """The first license of a text: identifier, share of bytes saved, words added and missing; None if it has none."""
    for n in find_notices(text.decode(errors="ignore")):
        return n.license, n.saved, tuple(n.added), tuple(n.missing)
    return None


def _align(text: str, found: list[tuple[str, int, int]], template: Template, low: int,
           high: int) -> tuple[int, int, Notice] | None:
    """The notice among the words from ``low`` to ``high``, after the bytes it saves and its start; None without one."""
    words = [w for w, _, _ in found[low:high]]
    same = [m for m in SequenceMatcher(None, template.words, words, autojunk=False).get_matching_blocks() if m.size]
    if sum(m.size for m in same) < _SHARE * len(template.words):
        return None
    low, high = low + same[0].b, low + same[-1].b + same[-1].size
    words = [w for w, _, _ in found[low:high]]
    start, end = found[low][1], found[high - 1][2]
    if _DENIED.search(text[max(0, start - 60) : start].lower()):
        return None
    added, missing = [], []
    for kind, a, b, c, d in SequenceMatcher(None, template.words, words, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += template.words[a:b]
            added += words[c:d]
    less, share = _saved(text[start:end].lower(), template.compressor)
    return (less, start, Notice(template.license, start, end, share, added, missing)) if less > 0 else None


def _passages(text: bytes) -> tuple[int, list[tuple[int, int]]]:
    """The number of lines that hold a cue, and the spans around cues; spans that touch are one."""
    lines, end, spans = 0, -1, []
    for cue in _CUE.finditer(text):
        if cue.start() > end:
            lines += 1
            end = text.find(b"\n", cue.start())
            end = len(text) if end < 0 else end
        low, high = max(0, cue.start() - _REACH), min(len(text), cue.end() + _REACH)
        if spans and low <= spans[-1][1]:
            spans[-1] = spans[-1][0], high
        else:
            spans.append((low, high))
    return lines, spans


def _scan(texts: list[bytes | None]) -> list[pa.Array]:
    kind = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int64()), ("saved", pa.float64()),
                               ("added", pa.list_(pa.string())), ("missing", pa.list_(pa.string()))]))
    rows, candidates = [], []
    for text in texts:
        count, spans = _passages(text or b"")
        found, line, before = [], 0, 0
        for low, high in spans:
            line += text.count(b"\n", before, low)
            before = low
            passage = text[low:high].decode(errors="ignore")
            found += [{"license": n.license, "line": line + passage.count("\n", 0, n.start), "saved": n.saved,
                       "added": n.added, "missing": n.missing} for n in find_notices(passage)]
        rows.append(found)
        candidates.append(count)
    return [pa.array(candidates, pa.int64()), pa.array(rows, kind)]


def find_licenses(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Find license notices in whole texts.

    Returns a row per document: the carried columns in the struct ``row`` (doc_id by default), ``candidates`` (lines
    with a word that notices use) and ``notices``, in text order: license, line (from 0) it starts on, saved (share of
    the compressed size that the known notice saves), and the words added to and missing from it. Null texts have none.
    """
    fields = ("candidates long, notices array<struct<license: string, line: long, saved: double, "
              "added: array<string>, missing: array<string>>>")
    return map_texts(docs, carry or ["doc_id"], _scan, fields)


def licenses_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses stated in each of the folder's documents, each once and sorted, and the notices found."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("row.doc_id", "candidates", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
