"""Aligns the tokens of two tokenizers, so that what one model says about its tokens can be carried over to the other's.

Where tokens of both end at the same byte, a text falls into groups: the fewest tokens of either side that cover the same bytes. The two tokens
that end a group are linked. How often each pair of ids is linked in the whole corpus tells which ids stand for each other.

Pairs are counted outside memory. Each block of documents spills its pair records into compressed runs, sorted with the second side first and
dealt out by it. A heap merges the runs of one part: equal pairs meet and are counted, and once all pairs of an id have passed, its highest
count is known. The counts stream back to the blocks they came from, where each document adds up its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import chain, compress, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read, written
from wardflow.llm.units import ByteLevelEncoder, units

BLOCK_BYTES = 2 << 20
KNOWN_ALIGNED = 100_000
# Documents for each part that pairs are dealt to, and the bounds of the number of parts.
PART_DOCUMENTS, PARTS = 2_000, (16, 8_192)
RUNS = "array<struct<part: int, pairs: binary, counts: binary>>"
# A row for each document, and one for each block of them, which has its links and runs.
BLOCKS = f"block bigint, at int, doc_id bigint, n_a bigint, n_b bigint, groups string, n_links array<bigint>, links binary, runs {RUNS}"
COUNTED = "block bigint, part int, counts array<bigint>, best array<boolean>"
SUMS = "block bigint, at int, n_links bigint, n_best bigint, count_sum bigint"


def _byte_level_sizes(tokenizer) -> np.ndarray:
    """Bytes of each id; a byte-level entry spells every byte as one character."""
    sizes = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)
    return sizes


def _piece_bytes(pieces) -> list[bytes]:
    """Bytes of each piece: U+2581 is a blank, <0xHH> one byte."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


class UnitAligner:
    """Aligns each distinct unit of text once. Both tokenizers cut before the blank that starts a unit, so a text's groups are those of its units."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer, self.pieces = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=piece_model)
        tokenizer.encode_special_tokens = True
        self.encode, self.a_sizes, self.b_bytes = ByteLevelEncoder(tokenizer), _byte_level_sizes(tokenizer), _piece_bytes(self.pieces)
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # each id's text when more of its side follow and when it is the last of its side in a group
        self.names = [f"{i}{end}" for ids, ends in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;")) for end in ends for i in range(ids)]
        self.name_sizes = np.array(list(map(len, self.names)))
        # per unit: its groups, the linked pairs, and how many tokens it has (the first side's in the upper half); None if its bytes aren't kept
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def learn(self, new: list[str]) -> None:
        """Align units that aren't known yet."""
        b_side = self.pieces.encode([u[1:] for u in new], num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b_side))) != "".join(new).encode():
            kept = [b"".join(map(self.b_bytes.__getitem__, ids)) == u.encode() for u, ids in zip(new, b_side, strict=True)]
            self.known.update((u, None) for u, ok in zip(new, kept, strict=True) if not ok)
            new, b_side = list(compress(new, kept)), list(compress(b_side, kept))
            if not new:
                return
        sides = self.encode(new), b_side
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in sides)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(new)) for side in sides)
        ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        shared = np.intersect1d(*ends, assume_unique=True)
        of_a, of_b = (np.searchsorted(shared, e) for e in ends)
        last_a, last_b = shared[of_a] == ends[0], shared[of_b] == ends[1]
        pairs = (b[last_b] << 32 | a[last_a]).astype("<i8").tobytes()
        # the tokens of both sides by group, the first side's before the second's
        n = len(self.a_sizes)
        codes = np.concatenate([a + n * last_a, 2 * n + b + len(self.b_sizes) * last_b])[np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")]
        text = "".join(map(self.names.__getitem__, codes.tolist()))
        cuts = np.cumsum(self.name_sizes[codes])[np.cumsum(n_a + n_b) - 1].tolist()
        link_cuts = (8 * (of_a[np.cumsum(n_a) - 1] + 1)).tolist()
        self.known.update((unit, (text[i:j], pairs[k:m], size)) for unit, i, j, k, m, size in zip(new, [0, *cuts[:-1]], cuts, [0, *link_cuts[:-1]], link_cuts, (n_a << 32 | n_b).tolist(), strict=True))

    def __call__(self, texts: list[str | None]) -> list[tuple[str, bytes, int]]:
        """Each text's groups, linked pairs and numbers of tokens; nothing for an empty text or one whose bytes a tokenizer changes."""
        if len(self.known) > KNOWN_ALIGNED:
            self.known.clear()
        own = [units(" " + text) if text else [] for text in texts]
        if new := list(set(chain.from_iterable(own)).difference(self.known)):
            self.learn(new)
        return [self._joined(list(map(self.known.__getitem__, of_text))) for of_text in own]

    @staticmethod
    def _joined(parts: list[tuple[str, bytes, int] | None]) -> tuple[str, bytes, int]:
        if not parts or None in parts:
            return "", b"", 0
        groups, links, sizes = zip(*parts, strict=True)
        return "".join(groups)[:-1], b"".join(links), sum(sizes)


@lru_cache(maxsize=1)
def unit_aligner(byte_level: bytes, piece_model: bytes) -> UnitAligner:
    """The aligner of this Python process, shared by the tasks it runs one after another."""
    return UnitAligner(byte_level, piece_model)


_COLUMNS = ["block", "at", "doc_id", "n_a", "n_b", "groups", "n_links", "links", "runs"]
_NUMBERS = pa.list_(pa.int64())
_RUNS = pa.list_(pa.struct([("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]))


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8")


def _block(number: int, doc_ids: list[int | None], aligned: list[tuple[str, bytes, int]], parts: int) -> Iterator[pa.RecordBatch]:
    """A block's documents, then its pair records, sorted and dealt out to the parts. `links` points each link to its record."""
    groups, links, sizes = zip(*aligned, strict=True)
    pairs, record, counts = np.unique(np.frombuffer(b"".join(links), "<i8"), return_inverse=True, return_counts=True)
    part = (pairs >> 32) % parts
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    runs = [{"part": p, "pairs": _packed(pairs[order[a:b]]), "counts": _packed(counts[order[a:b]])} for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    n = len(doc_ids)
    empty = lambda k: [pa.nulls(k, t) for t in (_NUMBERS, pa.binary(), _RUNS)]
    documents = [pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array([s >> 32 for s in sizes], pa.int64()),
                 pa.array([s & 0xFFFFFFFF for s in sizes], pa.int64()), pa.array(groups, pa.string()), *empty(n)]
    yield pa.RecordBatch.from_arrays(documents, names=_COLUMNS)
    packed = zstandard.compress(place[record].astype("<i4").tobytes())
    whole = [pa.array([number], pa.int64()), *(pa.nulls(1, c.type) for c in documents[1:6]), pa.array([[len(x) // 8 for x in links]], _NUMBERS), pa.array([packed], pa.binary()), pa.array([runs], _RUNS)]
    yield pa.RecordBatch.from_arrays(whole, names=_COLUMNS)


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Count the pairs of all runs of one part, and mark those that are counted highest for their second id."""
    pairs, counts = ([_unpacked(x.as_py()) for x in runs[c]] for c in ("pairs", "counts"))
    totals, best = [np.zeros(len(x), np.int64) for x in pairs], [np.zeros(len(x), bool) for x in pairs]
    records = merge(*(zip(own.tolist(), repeat(run), range(len(own)), n.tolist()) for run, (own, n) in enumerate(zip(pairs, counts, strict=True))))
    for _, of_id in groupby(records, lambda record: record[0] >> 32):
        highest, holders = 0, []
        for _, equal in groupby(of_id, itemgetter(0)):
            met = list(equal)
            total = sum(record[3] for record in met)
            for _, run, at, _ in met:
                totals[run][at] = total
            if total >= highest:
                holders = met if total > highest else holders + met
                highest = total
        for _, run, at, _ in holders:
            best[run][at] = True
    return pa.table({"block": runs["block"], "part": runs["part"], "counts": pa.array(totals, pa.list_(pa.int64())), "best": pa.array(best, pa.list_(pa.bool_()))})


def _add_up(blocks: pa.Table, counted: pa.Table) -> pa.Table:
    """The sums over each document's links, for one block."""
    counted = counted.sort_by("part")
    n_links = blocks["n_links"][0].values
    ends = np.cumsum(n_links.to_numpy())
    record = np.frombuffer(zstandard.decompress(blocks["links"][0].as_py()), "<i4")
    sums = []
    for column in ("best", "counts"):
        values = np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy(zero_copy_only=False) for x in counted[column])]).astype(np.int64)
        sums.append(np.diff(np.concatenate([[0], np.cumsum(values[record])])[ends], prepend=0))
    n = len(n_links)
    return pa.table({"block": pa.array([blocks["block"][0].as_py()] * n, pa.int64()), "at": pa.array(range(n), pa.int32()), "n_links": n_links, "n_best": sums[0], "count_sum": sums[1]})


def align_tokens(docs: DataFrame, byte_level_path: str, piece_model_path: str) -> tuple[DataFrame, DataFrame]:
    """Each document's alignment, and what the whole corpus says about its links. Rows of both belong together by `block` and `at`.

    The first has doc_id, n_a and n_b (tokens on each side) and `groups`, which writes the alignment as `a1,a2|b1;a3|b2,b3`: the first tokenizer's ids of a group,
    then the second's. The second has n_links (as many as groups), n_best (links whose pair is the most counted of its second id, ties included) and count_sum (of its links' counts).
    The first tokenizer is byte-level BPE and reads the text behind a blank; the second is a sentencepiece model, which puts that blank itself. Strings of special tokens count as plain text.
    Null and empty texts, and texts whose bytes a tokenizer doesn't keep, have no tokens: all numbers are 0 and `groups` is empty. Repeated rows count each time.
    """
    models = []
    for path in (byte_level_path, piece_model_path):
        with open(path, "rb") as f:
            models.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(models))
    parts = min(max(docs.count() // PART_DOCUMENTS, PARTS[0]), PARTS[1])

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = unit_aligner(*shared.value), TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        texts: list[str | None] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_BYTES:
                    yield from _block(number, doc_ids, align(texts), parts)
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield from _block(number, doc_ids, align(texts), parts)

    rows = written(docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(spill, BLOCKS), "aligned-blocks", compression="zstd")
    blocks = rows.where("at IS NULL")
    runs = blocks.select("block", F.explode("runs").alias("run")).select("block", "run.*")
    counted = runs.groupBy("part").applyInArrow(_merge_runs, COUNTED)
    sums = blocks.select("block", "n_links", "links").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_add_up, SUMS)
    return rows.where("at IS NOT NULL").select("block", "at", "doc_id", "n_a", "n_b", "groups"), sums


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the sentencepiece tokens of the whole corpus; groups_sha256 is the digest of a document's alignment, empty without tokens.

    The tokenizers are the 50k byte-level BPE and the 32k piece model in the folder that TOKENIZER_DIR names.
    """
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned, links = align_tokens(read(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digests = aligned.select("block", "at", "doc_id", "n_a", "n_b", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return digests.join(links.withColumn("n_groups", F.col("n_links")), ["block", "at"]).drop("block", "at")
