"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic. Every sentence gets a probability from
the words in it, and a document is toxic if at least one sentence is: the sentences' probabilities are combined by
noisy-or, 1 - (1 - p0)(1 - p1)(1 - p2)... . Sentences without telling words have probability 0, so that a long text is
no likelier toxic than a short one; p0, the same for every document, stands for what the words don't tell. Training
fits the word weights to the documents' labels through this combination, so the model learns which sentences are to
blame and can point at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import ALPHANUMERIC, Words, blocks, hash_words, map_texts, mix, utf8

#: Most labelled documents that training reads; they are chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.7
_STEM_BYTES = 6
#: Standard deviations by which a feature must be commoner in toxic documents than chance would have it.
_SURPRISE = 4.0
_STEPS, _DECAY = 300, 0.05
_SENTENCE_ENDS = np.zeros(256, bool)
_SENTENCE_ENDS[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """Sentences of a block of documents: features of every word, words and bytes by sentence, sentences by document."""

    words: Words
    features: np.ndarray  # one row for whole words, one for their first bytes (stems)
    first: np.ndarray  # the first word of each sentence, and the number of words
    bounds: np.ndarray


def sentences(texts: list[bytes | None]) -> Sentences:
    """Cut texts into sentences, which end at . ! ? or a line feed after a word."""
    words = hash_words([t and t.lower() for t in texts], ALPHANUMERIC)
    count = len(words.codes)
    raw = np.frombuffer(words.data + b"\n" * _STEM_BYTES, np.uint8)
    ends = _SENTENCE_ENDS[raw[words.ends]]
    ends |= _SENTENCE_ENDS[raw[words.ends + 1]] & (np.append(words.starts[1:], len(raw))[:count] > words.ends + 1)
    opens = np.append(True, ends[:-1])[:count]
    opens[words.bounds[:-1][words.bounds[:-1] < count]] = True
    stems = np.full(count, _STEM_BYTES, np.uint64)
    for k in range(_STEM_BYTES):
        at = words.starts + k
        stems = stems << np.uint64(8) | np.where(at < words.ends, raw[at], 0).astype(np.uint64)
    first = np.flatnonzero(opens)
    return Sentences(words, np.stack([words.codes, mix(stems)]), np.append(first, count), np.searchsorted(first, words.bounds))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _evidence(total: np.ndarray, bias: float) -> np.ndarray:
    """-log(1 - p) of sentences by the total weight of their words: 0 without any weight."""
    return np.logaddexp(0, bias + np.clip(total, 0, 60)) - np.logaddexp(0, bias)


def _find(chosen: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The index in ``chosen`` (sorted) of each feature, -1 for those that aren't in it."""
    at = np.searchsorted(chosen, features)
    return np.where(np.append(chosen, np.uint64(0))[at] == features, at, -1) if len(chosen) else np.full(at.shape, -1)


class Model(NamedTuple):
    """Telling features (sorted), their weights, how much weight makes a sentence toxic (negated), and the score of a
    clean document."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float
    document: float

    def score(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the sentences and of the documents."""
        weights = np.append(self.weights, 0)[_find(self.chosen, found.features)].sum(axis=0)
        telling = np.flatnonzero(weights)  # sums over these alone are exact 0 elsewhere
        sentence = np.searchsorted(found.first, telling, "right") - 1
        evidence = _evidence(np.bincount(sentence, weights[telling], minlength=len(found.first) - 1), self.bias)
        by_document = _sums(evidence, found.bounds) + np.logaddexp(0, self.document) * (np.diff(found.bounds) > 0)
        return -np.expm1(-evidence), -np.expm1(-by_document)


def choose_features(texts: DataFrame) -> np.ndarray:
    """Features that are commoner in toxic documents than chance would have it (``texts``: toxic, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            toxic = block.column("toxic").to_numpy() == 1
            found = sentences(utf8(block.column("text")))
            features, place = np.unique(found.features, return_inverse=True)
            documents = np.broadcast_to(found.words.documents(), found.features.shape)
            document, place = np.divmod(np.unique(documents * max(1, len(features)) + place.reshape(documents.shape)),
                                        max(1, len(features)))
            held = [np.bincount(place[toxic[document] == label], minlength=len(features)) for label in (False, True)]
            yield pa.RecordBatch.from_arrays(  # the row without a feature counts all documents
                [pa.array([None, *features.view(np.int64).tolist()], pa.int64()),
                 pa.array(np.append((~toxic).sum(), held[0])), pa.array(np.append(toxic.sum(), held[1]))],
                ["feature", "other", "toxic"])

    counts = (texts.select("toxic", "text").mapInArrow(count, "feature long, other long, toxic long")
              .groupBy("feature").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    rows = counts.where("toxic >= 3 or feature is null").toArrow()
    every = rows["feature"].is_null().to_numpy()
    feature = rows["feature"].fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
    other, toxic = (rows[c].to_numpy() for c in ("other", "toxic"))
    rate = toxic[every].sum() / max(1, (toxic + other)[every].sum())
    total = toxic + other
    surprise = (toxic - rate * total) / np.sqrt(np.maximum(rate * (1 - rate) * total, 1e-9))
    return np.sort(feature[(surprise > _SURPRISE) & ~every])


def fit(chosen: np.ndarray, counts: np.ndarray, places: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fit the noisy-or of sentence scores to document labels.

    ``counts`` has each document's number of sentences; ``places`` where it has ``chosen`` features: a row of
    sentence numbers and one of indexes into ``chosen``.
    """
    if not toxic.any() or toxic.all():
        return Model(chosen[:0], np.zeros(0), -6.0, 20.0 if toxic.any() else -20.0)
    owner = np.repeat(np.arange(len(toxic)), [p.shape[1] for p in places])
    sentence, column = np.concatenate(places, axis=1)
    active, row = np.unique((np.cumsum(counts) - counts)[owner] + sentence, return_inverse=True)
    owner = np.searchsorted(np.cumsum(counts), active, "right")
    point = np.append(np.zeros(len(chosen)), [-6.0, -6.0])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, _STEPS + 1):
        weights, bias, document = point[:-2], point[-2], point[-1]
        total = np.bincount(row, weights[column], minlength=len(active))
        none_toxic = np.bincount(owner, _evidence(total, bias), minlength=len(toxic))
        none_toxic += np.logaddexp(0, document) * (counts > 0)
        pull = np.where(toxic == 1, -1 / np.maximum(np.expm1(np.minimum(none_toxic, 500)), 1e-6), 1.0)
        by_sentence = np.where(total >= 0, pull[owner], 0.0)
        slope = 1 / (1 + np.exp(-bias - np.clip(total, 0, 60)))
        gradient = np.concatenate([
            np.bincount(column, (by_sentence * slope)[row], minlength=len(weights)) + _DECAY * weights,
            [(by_sentence * (slope - 1 / (1 + np.exp(-bias)))).sum(), pull[counts > 0].sum() / (1 + np.exp(-document))]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point = point - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(chosen, point[:-2], float(point[-2]), float(point[-1]))


def _find_places(chosen: np.ndarray, texts: list[bytes | None]) -> list[pa.Array]:
    found = sentences(texts)
    index = _find(chosen, found.features.T)
    sentence = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    word, kind = np.nonzero(index >= 0)
    edges, places = np.searchsorted(word, found.words.bounds), []
    for a, b, first in zip(edges, edges[1:], found.bounds, strict=False):
        places.append(np.stack([sentence[word[a:b]] - first, index[word[a:b], kind[a:b]]])
                      .astype(np.int32).tobytes())
    return [pa.array(np.diff(found.bounds)), pa.array(places, pa.binary())]


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from at most ``most`` labelled documents (``labels``: doc_id, toxic); rows with a null are left out.

    Only the number of sentences and the places of telling words reach the driver, not the texts.
    """
    sample = (labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("long").alias("toxic"))
              .dropna().orderBy(F.xxhash64("label_id"), "label_id", "toxic").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
    chosen = choose_features(texts)
    rows = map_texts(texts, ["toxic"], partial(_find_places, chosen), "sentences long, places binary").collect()
    rows.sort(key=lambda r: (r.sentences, r.row.toxic, r.places))  # the same model whatever order the tasks end in
    return fit(chosen, np.array([r.sentences for r in rows], np.int64),
               [np.frombuffer(r.places, np.int32).reshape(2, -1) for r in rows], np.array([r.row.toxic for r in rows]))


def score_toxicity(docs: DataFrame, model: Model, carry: list[str] | None = None) -> DataFrame:
    """Score whole texts and point at the sentences to blame.

    Returns a row per document: the carried columns in the struct ``row`` (doc_id by default), ``score`` (0 to 1; 0
    for texts without words) and ``sentences``, those likelier toxic than not, with their scores, in text order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # telling words of a bounded sample

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        found = sentences(texts)
        by_sentence, by_document = shared.value.score(found)
        blamed: list[list[dict]] = [[] for _ in texts]
        for k in np.flatnonzero(by_sentence > 0.5).tolist():
            start, end = found.words.starts[found.first[k]], found.words.ends[found.first[k + 1] - 1]
            doc = int(np.searchsorted(found.bounds, k, "right")) - 1
            blamed[doc].append({"text": found.words.data[start:end].decode(), "score": float(by_sentence[k])})
        kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
        return [pa.array(by_document), pa.array(blamed, kind)]

    fields = "score double, sentences array<struct<text: string, score: double>>"
    return map_texts(docs, carry or ["doc_id"], compute, fields)


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learnt from: one in three, by a checksum of its doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the folder's documents, learnt from those that aren't held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(labels["doc_id"])))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, in the columns they came with."""
    model = train(docs, labels.where(~held_out(labels["doc_id"])))
    return score_toxicity(docs, model, carry=docs.columns).where(F.col("score") < THRESHOLD).select("row.*")
