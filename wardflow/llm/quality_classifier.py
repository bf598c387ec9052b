"""A quality classifier by co-training on two views of a document.

One logistic model sees the text's content, another the page's metadata: source, language, length and layout. Both start from labelled
documents. In each round every model labels the unlabelled documents it is surest of, and the other model learns from them. Both are then
calibrated on labelled documents that neither has seen, and their mean log-odds score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.shingles import text_pieces
from wardflow.llm.tables import read, written

CONTENT_BITS = 8
HASHED_METADATA = 32
LABELLED_SAMPLE = 20_000
ROUNDS = 3
PSEUDO_LABELS = 1_000
VIEWS = "doc_id bigint, content binary, metadata binary"
_BYTES = np.arange(256)
# Bytes by kind: line feeds, blanks, capitals, digits, other ASCII signs.
_KINDS = [_BYTES == 10, _BYTES == 32, (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])]


class Logistic(NamedTuple):
    """Weights, the last one the constant, and the calibration of the log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.shift


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, balanced: bool = True) -> Logistic:
    """Penalised logistic regression by Newton steps; if balanced, both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y) if balanced else np.ones(len(y))
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (y - p)) - ridge @ weights
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curve, slope)
    return Logistic(weights)


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, two vectors of half-precision numbers."""
    for batch in batches:
        hashed = [batch[c].to_numpy() for c in ("source_slot", "lang_slot")]
        for first, last, data, offsets in text_pieces(batch["text"]):
            size, n = np.diff(offsets), last - first
            owner = np.repeat(np.arange(n), size)
            codes = data.astype(np.uint32)
            grams = max(0, len(codes) - 2)
            bucket = ((codes[:grams] | codes[1 : grams + 1] << np.uint32(8) | codes[2 : grams + 2] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CONTENT_BITS)
            whole = owner[:grams] == owner[2 : grams + 2]
            content = np.sqrt(np.bincount((owner[:grams][whole] << CONTENT_BITS) + bucket[whole], minlength=n << CONTENT_BITS).reshape(n, -1))
            content /= np.maximum(np.sqrt((content**2).sum(axis=1, keepdims=True)), 1)
            shares = [np.bincount(owner[kind[data]], minlength=n) / np.maximum(size, 1) for kind in _KINDS]
            slots = np.zeros((n, HASHED_METADATA))
            for slot in hashed:
                slots[np.arange(n), slot[first:last]] = 1
            metadata = np.hstack([slots, np.sqrt(np.array(shares)).T * 4, np.log1p(size)[:, None] / 8])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n), *(pa.array([row.tobytes() for row in v.astype("<f2")], pa.binary()) for v in (content, metadata))], names=["doc_id", "content", "metadata"])


def page_views(docs: DataFrame) -> DataFrame:
    """Both views of every whole document; nulls count as an empty text, source or language."""
    slot = lambda c, salt: F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit("")), F.lit(salt)), F.lit(HASHED_METADATA)).cast("int")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", slot("source", 1).alias("source_slot"), slot("lang", 2).alias("lang_slot")).mapInArrow(_views, VIEWS)


def _matrix(values) -> np.ndarray:
    return np.array([np.frombuffer(v, "<f2") for v in values], np.float64)


def _scored(views: DataFrame, content: Logistic, metadata: Logistic) -> DataFrame:
    """Add both models' log-odds to the views."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [m.odds(_matrix(batch[c].to_pylist())) if len(batch) else np.zeros(0) for c, m in (("content", content), ("metadata", metadata))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, odds)], names=[*batch.schema.names, "content_odds", "metadata_odds"])

    return views.mapInArrow(score, VIEWS + ", content_odds double, metadata_odds double")


def co_train(views: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sample: int = LABELLED_SAMPLE, pseudo: int = PSEUDO_LABELS) -> tuple[Logistic, Logistic] | None:
    """The calibrated content and metadata models; None unless both classes have at least four labelled documents.

    At most about `sample` labelled documents are used, the least by a hash of doc_id. In each round, out of all unlabelled documents, each model hands the other its `pseudo` surest of either class.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # only ids are moved between tasks; the views of the few that are wanted are looked up
    wanted = views.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = views.join(F.broadcast(wanted), "doc_id").toPandas().sort_values("doc_id")
    y = rows["quality"].to_numpy(np.float64)
    if min((y == 1).sum(), (y == 0).sum()) < 4:
        return None
    seen = {c: _matrix(rows[c]) for c in ("content", "metadata")}
    check = np.zeros(len(y), bool)
    for label in (0, 1):
        check[np.flatnonzero(y == label)[::4]] = True
    taught = {c: (x[~check], y[~check]) for c, x in seen.items()}
    models = {c: fit(*xy) for c, xy in taught.items()}
    lessons = [("content", "metadata", 1.0), ("content", "metadata", 0.0), ("metadata", "content", 1.0), ("metadata", "content", 0.0)]
    asked = F.array(*[F.struct(F.lit(k).alias("lesson"), (F.col(f"{teacher}_odds") * (1 if label else -1)).alias("sure")) for k, (teacher, _, label) in enumerate(lessons)])
    surest = Window.partitionBy("lesson").orderBy(F.desc("sure"), "doc_id")
    handed = known.select("doc_id")
    for _ in range(rounds):
        # one pass finds what either model hands the other; documents handed over aren't asked about again
        sure = _scored(views, models["content"], models["metadata"]).select("doc_id", F.inline(asked)).where("sure > 2").join(handed, "doc_id", "left_anti")
        chosen = written(sure.withColumn("rank", F.row_number().over(surest)).where(F.col("rank") <= pseudo).select("doc_id", "lesson"), "pseudo-labels")
        found = views.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["lesson", "doc_id"])
        for k, (_, learner, label) in enumerate(lessons):
            if len(own := found[found["lesson"] == k]):
                x, of = taught[learner]
                taught[learner] = np.vstack([x, _matrix(own[learner])]), np.append(of, np.full(len(own), label))
        models = {c: fit(*xy) for c, xy in taught.items()}
        handed = handed.unionByName(chosen.select("doc_id"))
    calibrated = []
    for c, model in models.items():
        plain = fit(model.odds(seen[c][check])[:, None], y[check], penalty=0.01, balanced=False)
        calibrated.append(model._replace(slope=float(plain.weights[0]), shift=float(plain.weights[1])))
    return calibrated[0], calibrated[1]


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), both views' own scores, and kept (score of at least one half).

    Without enough labels all scores are one half.
    """
    views = written(page_views(docs), "quality-views")
    models = co_train(views, labels)
    if models is None:
        return views.select("doc_id", *[F.lit(0.5).alias(c) for c in ("score", "content_score", "metadata_score")], F.lit(True).alias("kept"))
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    both = (F.col("content_odds") + F.col("metadata_odds")) / 2
    return _scored(views, *models).select("doc_id", chance(both).alias("score"), chance(F.col("content_odds")).alias("content_score"), chance(F.col("metadata_odds")).alias("metadata_score"), (both >= 0).alias("kept"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents and score all."""
    return classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
