"""Language identification that lets a document hold several languages.

Per language, counts of letter n-grams are learned from labelled documents. A document's n-grams are taken as drawn from
a mixture of languages; expectation-maximisation finds the shares. Languages are then added one by one, best first, as long as the
likelihood gains more than a penalty per language. The largest share is the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.shingles import text_pieces
from wardflow.llm.tables import read

BUCKET_BITS = 16
STEPS = 15
PENALTY = 0.5
NO_LANGUAGE = "und"
PREDICTIONS = "doc_id bigint, lang_pred string, score double, languages array<string>, shares array<double>"
_BYTES = np.arange(256, dtype=np.int64)
_LETTERS = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), _BYTES, 32)).astype(np.uint32)


class Model(NamedTuple):
    """Languages and the probability of every n-gram bucket in each."""

    languages: list[str]
    likelihood: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of four bytes that hold a letter, with the text of each; everything but letters counts as a blank."""
    codes = _LETTERS[data]
    n = max(0, len(codes) - 3)
    packed = codes[:n] | codes[1 : n + 1] << np.uint32(8) | codes[2 : n + 2] << np.uint32(16) | codes[3 : n + 3] << np.uint32(24)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    use = (owner[:n] == owner[3 : n + 3]) & (packed != 0x20202020) if n else np.zeros(0, bool)
    return (packed[use] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), owner[:n][use]


def learn(labelled: DataFrame) -> Model:
    """Count n-grams per language over all labelled documents. The model has 2^BUCKET_BITS numbers per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            codes = names.indices.to_numpy()
            for first, last, data, offsets in text_pieces(batch["text"]):
                buckets, owner = grams(data, offsets)
                of = codes[first:last][owner]
                for code in np.unique(of):
                    own = totals.setdefault(names.dictionary[int(code)].as_py(), np.zeros(1 << BUCKET_BITS, np.int64))
                    own += np.bincount(buckets[of == code], minlength=len(own))
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])], names=["lang", "bucket", "n"])

    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = usable.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    return Model(languages, (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True))


def _shares(like: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """The mixture's shares and log likelihood; `like` has a row per language and a column per distinct n-gram, `n` its counts."""
    shares = np.full(len(like), 1 / len(like))
    for _ in range(STEPS if len(like) > 1 else 0):
        joint = like * shares[:, None]
        shares = (joint / joint.sum(axis=0)) @ n / n.sum()
    return shares, float(np.log(shares @ like) @ n)


def infer(model: Model, buckets: np.ndarray) -> tuple[list[str], list[float]]:
    """The languages of one text with their shares, largest first."""
    found, n = np.unique(buckets, return_counts=True)
    like = model.likelihood[:, found]
    order = np.argsort(-_shares(like, n)[0], kind="stable")
    chosen, (shares, best) = order[:1], _shares(like[order[:1]], n)
    for k in range(2, len(order) + 1):
        more, likelihood = _shares(like[order[:k]], n)
        if likelihood - best <= PENALTY * np.log(n.sum() + 1) + 2:
            break
        chosen, shares, best = order[:k], more, likelihood
    rank = np.argsort(-shares, kind="stable")
    return [model.languages[i] for i in chosen[rank]], [float(x) for x in shares[rank]]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: lang_pred and its share as score, then all its languages with their shares.

    Texts that are null or have no letter are NO_LANGUAGE with score 0, as is everything if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch["text"]):
                buckets, owner = grams(data, offsets)
                ends = np.searchsorted(owner, np.arange(last - first + 1))
                usable = batch["lettered"].slice(first, last - first).to_pylist()
                rows = [infer(shared.value, buckets[a:b] if b > a else np.zeros(1, np.int64)) if ok and shared.value.languages else ([], []) for a, b, ok in zip(ends, ends[1:], usable)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array([r[0][0] if r[0] else NO_LANGUAGE for r in rows], pa.string()),
                                                  pa.array([min(1.0, r[1][0]) if r[1] else 0.0 for r in rows]), pa.array([r[0] for r in rows], pa.list_(pa.string())),
                                                  pa.array([r[1] for r in rows], pa.list_(pa.float64()))], names=["doc_id", "lang_pred", "score", "languages", "shares"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("bigint"), "text", lettered).mapInArrow(predict, PREDICTIONS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four fifths of the documents, chosen by a hash of doc_id, and identify the language of all."""
    docs = read(spark, folder, "documents")
    fold = lambda doc_id: F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5
    found = identify(docs, learn(docs.where(fold(F.col("doc_id")) != 0)))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score", "languages", "shares")
