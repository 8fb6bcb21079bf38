"""Language identification in two steps: the language family, then the language within it.

Texts are vectors of hashed letter trigrams. A linear support vector machine for each pair of families votes on the
family; one for each pair of languages of that family, trained on these two alone, then votes on the language, so that
close relatives are told apart by what differs between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import map_texts

#: Most documents of each language that training reads; they are chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 1000
UNKNOWN = "und"
_BUCKETS = 1 << 12
_STEPS, _DECAY = 200, 1e-4
_PARTS = 1_000_000
_SPREAD = 2654435761

#: Languages by family, as ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "semitic": "ar he am mt",
    "indo-aryan": "hi bn ur pa gu mr ne",
}

_LETTER = regex.compile(r"\p{L}")
#: Texts whose vectors are held in memory at once.
_ROWS = 512
#: Lower-cased letters keep their byte, everything else is a gap.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def family(language: str) -> str:
    """The family of a language code."""
    return next((name for name, codes in FAMILIES.items() if language.lower() in codes.split()), language)


def trigrams(texts: list[bytes | None]) -> np.ndarray:
    """A unit vector of trigram counts for each text, damped by the square root; zero for a text without letters."""
    data = _LETTERS[np.frombuffer(b"".join(b"\n" + (t or b"").lower() + b"\n\n" for t in texts), np.uint8)]
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(_SPREAD) >> np.uint32(20)
    sizes = np.array([len(t or b"") + 3 for t in texts])
    index = np.repeat(np.arange(len(texts)) * _BUCKETS, sizes)[: len(grams)] + grams
    counts = np.bincount(index, minlength=len(texts) * _BUCKETS).reshape(-1, _BUCKETS)
    counts[:, (0x202020 * _SPREAD & 0xFFFFFFFF) >> 20] = 0  # three gaps
    vectors = np.sqrt(counts, dtype=np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Machine(NamedTuple):
    """A linear support vector machine: positive for ``first``, negative for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def fit_machine(first: str, second: str, vectors: np.ndarray, is_first: np.ndarray) -> Machine:
    """Minimise the squared hinge loss, both sides weighing the same."""
    side = np.where(is_first, 1.0, -1.0).astype(np.float32)
    share = np.where(is_first, 0.5 / max(1, is_first.sum()), 0.5 / max(1, (~is_first).sum())).astype(np.float32)
    weights, bias, speed, push = np.zeros(vectors.shape[1], np.float32), 0.0, 0.0, 0.0
    for _ in range(_STEPS):
        slack = np.maximum(0, 1 - side * (vectors @ weights + bias)) * side * share
        speed = 0.9 * speed + (vectors.T @ slack - _DECAY * weights)
        push = 0.9 * push + float(slack.sum())
        weights, bias = weights + 0.5 * speed, bias + 0.5 * push
    return Machine(first, second, weights, bias)


class Model(NamedTuple):
    """Machines between families and, by family, between its languages."""

    families: list[str]
    between: list[Machine]
    languages: dict[str, list[str]]
    within: dict[str, list[Machine]]

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each vector and how sure it is, from 0 to 1."""
        chosen, sure = _vote(self.families, self.between, vectors)
        out, scores = np.full(len(vectors), UNKNOWN, object), sure.copy()
        for name, languages in self.languages.items():
            rows = np.flatnonzero(chosen == name)
            out[rows], within = _vote(languages, self.within[name], vectors[rows])
            scores[rows] *= within
        return out.tolist(), scores


def _vote(names: list[str], machines: list[Machine], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name with most votes, ties going to the larger margins, and its chance in its closest contest."""
    if not names:
        return np.full(len(vectors), UNKNOWN, object), np.zeros(len(vectors))
    votes, weakest = np.zeros((len(vectors), len(names))), np.ones((len(vectors), len(names)))
    for m in machines:
        chance = 1 / (1 + np.exp(-4.0 * np.clip(vectors @ m.weights + m.bias, -7, 7)))
        for name, value in ((m.first, chance), (m.second, 1 - chance)):
            k = names.index(name)
            votes[:, k] += (value > 0.5) + 1e-3 * value
            weakest[:, k] = np.minimum(weakest[:, k], value)
    best = votes.argmax(axis=1) if len(vectors) else np.zeros(0, int)
    return np.array(names, object)[best], weakest[np.arange(len(vectors)), best]


def fit(vectors: np.ndarray, languages: np.ndarray) -> Model:
    """Train all machines."""
    kin = np.array([family(x) for x in languages], object)
    families = sorted(set(kin))

    def contests(names: list[str], labels: np.ndarray) -> list[Machine]:
        return [fit_machine(a, b, vectors[rows := (labels == a) | (labels == b)], labels[rows] == a)
                for a, b in combinations(names, 2)]

    members = {f: sorted(set(languages[kin == f])) for f in families}
    return Model(families, contests(families, kin), members, {f: contests(m, languages) for f, m in members.items()})


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from about ``most`` documents of each non-null ``lang``, fewer where a language has fewer.

    Rows without doc_id or without a letter in the text are left out. Every language in the table is learnt.
    """
    known = docs.where("doc_id is not null and lang is not null").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().collect()  # a row per language
    rows = []
    if counts:
        share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], int(_PARTS * most / r["count"]) + 1)])
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < share[F.col("lang")])
        rows = map_texts(chosen, ["lang"], _describe, "vector binary").where("vector is not null").collect()
    rows.sort(key=lambda r: (r.row.lang, r.vector))  # whatever order the tasks end in, the model is the same
    vectors = np.frombuffer(b"".join(r.vector for r in rows), np.float16).reshape(-1, _BUCKETS)
    return fit(vectors.astype(np.float32), np.array([r.row.lang for r in rows], object))


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and _LETTER.search(text.decode()) is not None


def _describe(texts: list[bytes | None]) -> list[pa.Array]:
    vectors = (v.astype(np.float16).tobytes() for part in _parts(texts) for v in trigrams(part))
    return [pa.array([v if _has_letter(t) else None for t, v in zip(texts, vectors, strict=True)], pa.binary())]


def _parts(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    return (texts[k : k + _ROWS] for k in range(0, len(texts), _ROWS))


def identify_language(docs: DataFrame, model: Model, carry: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns a row per document: the carried columns in the struct ``row`` (doc_id by default), ``lang_pred`` and
    ``score`` (0 to 1). A null text and one without any letter are "und" with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 16 KB for each pair of related languages

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        names, scores = (np.concatenate(x) for x in zip(*[shared.value.predict(trigrams(part)) for part in _parts(texts)], strict=True))
        known = [_has_letter(t) for t in texts]
        return [pa.array([n if k else UNKNOWN for n, k in zip(names, known, strict=True)], pa.string()),
                pa.array(np.where(known, scores, 0.0))]

    return map_texts(docs, carry or ["doc_id"], compute, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learnt from: one in four, by a checksum of its doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's documents, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(docs["doc_id"])))
    return identify_language(docs, model).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"),
                                                 "lang_pred", "score")
