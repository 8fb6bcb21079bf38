"""Token counts with a store of counts by content.

Every text gets a digest of its content; the store holds a count for each digest and tokenizer version. Only contents
that the store lacks are encoded, each once however many documents share it, and their counts are added to the store.
"""

from __future__ import annotations

import hashlib
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.storage import cut_lineage, new_folder
from martlet.llm.tokens import encoder
from martlet.llm.words import map_texts

TOKEN_LIMIT = 2048
_STORED = "content binary, n_tokens long"


def _drops_white_space(path: str) -> bool:
    """Whether the amount and kind of ASCII white space between words never changes the ids."""
    if not path.endswith(".json"):
        return False
    encode = encoder(path).tokenizer.encode
    return encode(" a\t\n b1 \r").ids == encode("a b1").ids


def _digest(text: bytes | None, collapse: bool) -> bytes:
    """Digest of the content as far as the tokenizer tells it apart."""
    text = text or b""
    return hashlib.sha256(b" ".join(text.split()) if collapse else text).digest()


def _describe(collapse: bool, texts: list[bytes | None]) -> list[pa.Array]:
    return [pa.array([_digest(t, collapse) for t in texts], pa.binary()),
            pa.array([len(t or b"") for t in texts], pa.int64())]


def _count(path: str, collapse: bool, texts: list[bytes | None]) -> list[pa.Array]:
    if path.endswith(".model"):
        counts = _sentence_pieces(path, texts)
    else:
        counts = [len(ids) for ids in encoder(path).encode(texts)]
    return [pa.array([_digest(t, collapse) for t in texts], pa.binary()), pa.array(np.array(counts, np.int64))]


_processors: dict[str, object] = {}


def _sentence_pieces(path: str, texts: list[bytes | None]) -> list[int]:
    from sentencepiece import SentencePieceProcessor

    if path not in _processors:
        _processors[path] = SentencePieceProcessor(model_file=path)
    return [len(x) for x in _processors[path].encode([(t or b"").decode() for t in texts], num_threads=1)]


def _stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """All stored counts, each content once; none where nothing was stored yet."""
    try:
        stored = spark.read.schema(_STORED).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def texts_of(hashed: DataFrame, missing: DataFrame) -> DataFrame:
    """One text for each distinct content in ``missing``, found by the doc_id and hash of a row that has it.

    Rows that share a doc_id, or have none, are told apart by the hash, so no text is fetched for another's content.
    """
    wanted = missing.groupBy(F.col("content").alias("missing")).agg(F.min(F.struct("doc_id", "raw")).alias("one"))
    found = hashed["doc_id"].eqNullSafe(F.col("one.doc_id")) & (hashed["raw"] == F.col("one.raw"))
    return hashed.join(wanted, found).select("text", "missing")


def count_tokens(docs: DataFrame, tokenizer: str, store: str) -> DataFrame:
    """The number of tokens of every whole text, without begin, end or added special tokens; a null text has none.

    ``tokenizer`` is the path of a byte-level or word-level BPE file of the ``tokenizers`` library (.json) or of a
    ``sentencepiece`` model (.model). ``store`` is a shared folder of counts that grows with every call; appending to
    it is atomic, and contents stored twice by calls at the same time do no harm. Returns a row per input row: doc_id,
    n_bytes (UTF-8), n_tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        store = f"{store.rstrip('/')}/tokenizer-{hashlib.file_digest(file, 'sha256').hexdigest()}"
    collapse = _drops_white_space(tokenizer)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("raw"))
    described = map_texts(hashed, ["doc_id", "raw"], partial(_describe, collapse), "content binary, n_bytes long")
    described = cut_lineage(described.select("row.doc_id", "row.raw", "content", "n_bytes"))

    missing = described.join(_stored_counts(spark, store), "content", "left_anti")
    counted = map_texts(texts_of(hashed, missing), ["missing"], partial(_count, tokenizer, collapse), _STORED)
    # Should two texts share both doc_id and hash, only the one with the content looked for counts.
    counted.where("content = row.missing").select("content", "n_tokens").write.mode("append").parquet(store)
    return described.join(_stored_counts(spark, store), "content").select("doc_id", "n_bytes", "n_tokens")


def token_counts_from_folder(spark: SparkSession, folder: str, tokenizers: str | None = None,
                             store: str | None = None) -> DataFrame:
    """Bytes and tokens of the folder's documents, and whether they exceed the limit.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR); without a ``store`` the counts go to a
    new folder in the shared folder.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path,
                          store or new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
