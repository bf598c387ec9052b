"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Both searches, for positives and for negatives, are threshold joins over an inverted index of vector components. The index of a block
of rows leaves out each row's last components as long as the norms of what is left out can't reach the threshold alone. Partial scores
over the index plus the remaining norms bound the true score; only pairs that can still reach the threshold are scored in full. Thresholds
start high and fall for the anchors whose windows aren't filled yet. Components are whole numbers, so scores are exact and equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these hundredths of the positive's.
LOWEST, HIGHEST = 50, 95
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
INDEX_STEP = 8
PAIRS_AT_ONCE = 1 << 16
# How far the threshold has fallen from a window's top to its bottom in each round.
ROUNDS = (0.25, 0.5, 1.0)
FOUND = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


def usable_rows(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the vector in whole numbers (floor of `scale` times each component), as doubles.

    Leaves out rows without vec_id, label or vector, and those with a null or non-finite component. Of rows with equal vec_id the least counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors one below the other; short ones are filled with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _norms_from(x: np.ndarray) -> np.ndarray:
    """Each row's norm from every component on; one more column than components."""
    squares = np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(x), 1))]))


def threshold_scores(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The inner products of anchors and rows that reach the anchor's threshold; minus infinity for all other pairs."""
    width = rows.shape[1]
    of_rows, of_anchors = _norms_from(rows), _norms_from(anchors)
    steps = np.minimum(np.arange(0, width + INDEX_STEP, INDEX_STEP), width)
    # the fewest components to index: what follows can't reach any threshold
    covered = of_rows[:, steps] * of_anchors[:, 0].max(initial=0) < least.min(initial=0)
    indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), len(steps) - 1)
    order = np.argsort(-indexed, kind="stable")
    rows, indexed = rows[order], indexed[order]
    scores = np.zeros((len(anchors), len(rows)))
    for step, (a, b) in enumerate(zip(steps[:-1], steps[1:], strict=True)):
        listed = np.searchsorted(-indexed, -step, "left")
        scores[:, :listed] += anchors[:, a:b] @ rows[:listed, a:b].T
    ends = steps[indexed]
    rest = of_rows[order, ends] * of_anchors[:, ends]
    scores[scores + rest < least[:, None] - 0.5] = -np.inf
    open_anchors, open_rows = np.nonzero((scores > -np.inf) & (ends < width))
    for at in range(0, len(open_rows), PAIRS_AT_ONCE):
        i, j = open_anchors[at : at + PAIRS_AT_ONCE], open_rows[at : at + PAIRS_AT_ONCE]
        scores[i, j] += np.einsum("pd,pd->p", anchors[i], np.where(np.arange(width) >= ends[j][:, None], rows[j], 0))
    scores[scores < least[:, None]] = -np.inf
    out = np.empty_like(scores)
    out[:, order] = scores
    return out


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, the best rows of each window."""
    for batch in batches:
        for at in range(len(batch)):
            block, queries = batch["rows"][at].values, batch["anchors"][at].values
            ids, labels, vectors = block.flatten()
            anchor_ids, anchor_labels, anchor_vectors, windows = queries.flatten()
            width = max(1, *(int(v.value_lengths().to_numpy().max(initial=0)) for v in (vectors, anchor_vectors)))
            ids, labels = ids.to_numpy(), labels.to_numpy()
            names, lows, highs, wanted, same = (x.to_numpy(zero_copy_only=False) for x in windows.flatten().flatten())
            first = np.concatenate([[0], np.cumsum(windows.value_lengths().to_numpy())])
            scores = threshold_scores(_matrix(anchor_vectors, width), _matrix(vectors, width), np.minimum.reduceat(lows, first[:-1]))
            found: list[tuple] = []
            for k, (anchor, label) in enumerate(zip(anchor_ids.to_pylist(), anchor_labels.to_pylist(), strict=True)):
                own = np.flatnonzero(scores[k] > -np.inf)
                own = own[np.lexsort((ids[own], -scores[k, own]))]
                score, alike, other = scores[k, own], labels[own] == label, ids[own] != anchor
                for w in range(first[k], first[k + 1]):
                    hits = np.flatnonzero((score >= lows[w]) & (score <= highs[w]) & (alike == same[w]) & other)[: wanted[w]]
                    found += [(anchor, names[w], ids[own[h]], int(score[h])) for h in hits]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["anchor_id", "window", "vec_id", "score"])


def _blocks(rows: DataFrame, key: str, size: int, columns: list[str], name: str) -> DataFrame:
    """Rows in arrays of about `size`, written to files of a few blocks each."""
    n = max(1, ceil(rows.count() / size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n))).repartition(n, "block")
    return written(dealt.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias(name)).select(name), f"{name}-blocks")


def pair_blocks(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of rows beside every block of anchors.

    Tasks read both from their files. Packed vectors look like a small table, which Spark would otherwise gather on the driver and broadcast.
    """
    return blocks.hint("shuffle_replicate_nl").crossJoin(queries).select("rows", "anchors")


def fill_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """The best rows of each window: anchor_id, window, vec_id, score and rank (from 1; higher scores first, then smaller vec_id).

    `windows` has anchor_id, label and vector of the anchor, window (a number), low and high (scores), wanted (how many rows) and
    same (whether rows of the anchor's label are wanted, or others). A window gets fewer rows only if no more lie in it.
    """
    blocks = _blocks(rows, "vec_id", BLOCK_ROWS, ["vec_id", "label", "vector"], "rows")
    left, results = written(windows, "windows"), []
    for fallen in ROUNDS:
        least = left.withColumn("least", F.ceil(F.col("high") - fallen * (F.col("high") - F.col("low"))).cast("double"))
        anchors = least.groupBy("anchor_id").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.collect_list(F.struct("window", "least", "high", "wanted", "same")).alias("windows"))
        queries = _blocks(anchors, "anchor_id", BLOCK_ANCHORS, ["anchor_id", "label", "vector", "windows"], "anchors")
        best = pair_blocks(blocks, queries).mapInArrow(_best, FOUND)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")))
        found = written(ranked.join(left.select("anchor_id", "window", "wanted"), ["anchor_id", "window"]).where("rank <= wanted"), "windows-found")
        full = found.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.max("wanted").alias("wanted")).where("n >= wanted") if fallen < 1 else left
        results.append(found.join(full.select("anchor_id", "window"), ["anchor_id", "window"], "left_semi").drop("wanted"))
        left = written(left.join(full.select("anchor_id", "window"), ["anchor_id", "window"], "left_anti"), "windows")
        if left.isEmpty():
            break
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in the score window.

    `rows` comes from usable_rows. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Ties go to the smaller vec_id.
    An anchor without other rows of its label, or a positive without rows in its window, gives no rows.
    """
    norm = F.ceil(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))) + 1
    rows = written(rows, "vectors")
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    longest = rows.agg(F.max(norm).alias("longest"))
    bound = norm * F.col("longest")
    wanted = anchors.join(F.broadcast(longest)).select("anchor_id", "label", "vector", F.lit(0).cast("bigint").alias("window"), (-bound).alias("low"), bound.alias("high"), F.lit(positives).alias("wanted"), F.lit(True).alias("same"))
    pairs = written(fill_windows(rows, wanted).select("anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.col("positive_score") * LOWEST / 100), F.floor(F.col("positive_score") * HIGHEST / 100)
    near = anchors.hint("merge").join(pairs, "anchor_id").select("anchor_id", "label", "vector", "window", low.cast("double").alias("low"), high.cast("double").alias("high"), F.lit(negatives).alias("wanted"), F.lit(False).alias("same"))
    found = fill_windows(rows, near.where("low <= high")).join(pairs, ["anchor_id", "window"])
    return found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
