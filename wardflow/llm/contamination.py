"""Benchmark decontamination: test items found inside longer documents.

An item counts as contained if at least MIN_CONTAINMENT of its word shingles occur in the document. The items
are partitioned by size: one with n shingles is searched by its (n - needed + 1) least shingle hashes, its
bottom MinHash sketch. A document that holds the needed share must hold one of those, however long it is, so the
search misses nothing; each hit is then checked against all shingles of the item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import shingles
from wardflow.llm.tables import read

MIN_CONTAINMENT = 0.8
SLICE_CHARS = 16_000_000
MATCHES = "doc_id bigint, item_id bigint, containment double"
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _shingles(texts: pa.Array) -> Iterator[tuple[int, shingles.Words]]:
    """First row and shingles of each run of texts; case, punctuation and white space don't count."""
    for first, _, data, offsets in shingles.text_pieces(texts):
        yield first, shingles.shingle(shingles.hash_words(_LOWER[data], offsets, _BETWEEN_WORDS))


class ItemIndex(NamedTuple):
    """Test items by number: ids, distinct shingles with offsets, and the sorted sketch hashes with the item of each."""

    item_ids: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    sketch: np.ndarray
    owners: np.ndarray
    seen: np.ndarray


def index_items(item_ids: list[int], texts: list[str], min_containment: float = MIN_CONTAINMENT) -> ItemIndex:
    """Items under five words have no shingle and never match."""
    sets = []
    for _, runs in _shingles(pa.array(texts, pa.large_string())):
        own = shingles.distinct(runs)
        sets += np.split(own.hashes, own.offsets[1:-1])
    sketches = [s[: len(s) - math.ceil(min_containment * len(s)) + 1] if len(s) else s for s in sets]
    empty = np.zeros(0, np.uint64)
    sketch, owners = np.concatenate([empty, *sketches]), np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    order = np.argsort(sketch, kind="stable")
    bits = max(16, 4 + len(sketch).bit_length())
    seen = np.zeros(1 << bits, bool)
    seen[sketch & np.uint64(len(seen) - 1)] = True
    return ItemIndex(np.array(item_ids, np.int64), np.concatenate([empty, *sets]), np.cumsum([0, *map(len, sets)]), sketch[order], owners[order], seen)


def search(index: ItemIndex, texts: pa.Array, min_containment: float = MIN_CONTAINMENT) -> Iterator[tuple[int, int, float]]:
    """Row, item id and containment of every item that a text contains."""
    for first, runs in _shingles(texts):
        near = np.flatnonzero(index.seen[runs.hashes & np.uint64(len(index.seen) - 1)])
        low, high = (np.searchsorted(index.sketch, runs.hashes[near], side) for side in ("left", "right"))
        rows = np.searchsorted(runs.offsets, near, "right") - 1
        found = {(row, item) for row, a, b in zip(rows, low, high, strict=True) for item in index.owners[a:b]}
        held, of = None, -1
        for row, item in sorted(found):
            if row != of:
                held, of = np.unique(runs.hashes[runs.offsets[row] : runs.offsets[row + 1]]), row
            own = index.hashes[index.offsets[item] : index.offsets[item + 1]]
            if (share := np.isin(own, held, assume_unique=True).sum() / len(own)) >= min_containment:
                yield first + int(row), int(index.item_ids[item]), float(share)


def item_slices(items: DataFrame, slice_chars: int = SLICE_CHARS) -> Iterator[ItemIndex]:
    """Indexes over the items, each of about slice_chars of text, so that one fits any task's memory."""
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    n = max(1, math.ceil((usable.agg(F.sum(F.length("text"))).first()[0] or 0) / slice_chars))
    for k in range(n):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()
        yield index_items([r[0] for r in rows], [r[1] for r in rows])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document and test item that it contains, with the contained share of the item's shingles.

    Null texts contain nothing. Repeated documents or items give a row each.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for index in item_slices(items):
        shared = spark.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(search(shared.value, batch["text"]))
                rows, item_ids, shares = ([hit[k] for hit in hits] for k in range(3))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(item_ids, pa.int64()), pa.array(shares, pa.float64())],
                                                 names=["doc_id", "item_id", "containment"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(match, MATCHES))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no test item."""
    at = docs.columns.index("text")
    for index in item_slices(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in search(shared.value, batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
