"""Token ids of a corpus as packed binary records, in ascending doc_id order.

A record holds the ids of consecutive whole documents, packed by simple8b, with the documents' ids and
lengths beside them. Records are rows of a Parquet table, so any store that Spark writes to can hold them and a
lost task only repeats its own file. `part` and `record` give their order.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import simple8b
from wardflow.llm.tables import read
from wardflow.llm.units import ByteLevelEncoder
from wardflow.session import scratch_path

END_ID = 0
RECORD_IDS = 1 << 18
CACHED_PIECES = 2_000_000
RECORDS = "part int, record int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, words binary, block_starts binary"
DOCUMENTS = "part int, record int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"
# White space with one leading blank left to the next word, as byte-level BPE cuts texts before it merges.
_SPACE = r"\t-\r \x85\xa0  -     　"
_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece between blanks only once.

    No merge crosses a piece, so the ids equal those of the whole text. Texts that hold a special token's string go through the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = ByteLevelEncoder(tokenizer)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.encode(texts)]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                yield np.frombuffer(self._encode([text])[0], "<u4")
                continue
            pieces = _PIECES.findall(text)
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            if new := list(set(pieces).difference(self.known)):
                self.known.update(zip(new, self._encode(new), strict=True))
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python process, so that the tasks it runs one after another share the known pieces."""
    return PieceEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode every document's whole text, end it with END_ID, and write the packed ids in doc_id order.

    A null text is only its end id. Null doc_ids come first; rows with equal doc_id are ordered by text and all kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, record = piece_encoder(shared.value), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        size = 0

        def packed() -> pa.RecordBatch:
            words, starts = simple8b.encode(np.concatenate(held))
            row = {"part": part, "record": record, "doc_ids": doc_ids, "lengths": [len(x) for x in held], "n_ids": size,
                   "words": words.astype("<u8").tobytes(), "block_starts": starts.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("record", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("n_ids", pa.int64()), ("words", pa.binary()), ("block_starts", pa.binary())])
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(x.as_py() for x in batch["text"]), strict=True):
                held.append(np.append(ids, np.uint32(END_ID)))
                doc_ids.append(doc_id)
                size += len(ids) + 1
                if size >= RECORD_IDS:
                    yield packed()
                    held, doc_ids, size, record = [], [], 0, record + 1
        if held:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, RECORDS).write.parquet(path)


def record_ids(words: bytes, block_starts: bytes, n_ids: int) -> np.ndarray:
    """The ids of one record."""
    return simple8b.decode(np.frombuffer(words, "<u8"), np.frombuffer(block_starts, "<u4").astype(np.int64), n_ids)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode all records; per document: doc_id, start (ids before it in the whole output), n_tokens, and the CRC-32 of its ids as little-endian 32-bit integers."""
    records = spark.read.schema(RECORDS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = record_ids(row["words"], row["block_starts"], row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * n, pa.int32()), pa.array([row["record"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                                                  pa.array(begins, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                                                 names=["part", "record", "doc_id", "before", "n_tokens", "ids_crc32"])

    # one row per task's file, then the records within it
    parts = records.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.select("part", "record", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("in_part")).join(parts, "part")
    return records.mapInArrow(unpack, DOCUMENTS).join(starts, ["part", "record"]).select(
        "doc_id", (F.col("part_start") + F.col("in_part") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's JSON text; by default the 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token files into a fresh shared folder and return what they hold per document."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_text(tokenizer_path))
    return read_token_index(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole corpus into token files and read them back."""
    return encode_documents(read(spark, folder, "documents"))
