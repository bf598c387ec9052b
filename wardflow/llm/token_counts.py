"""Token counts of documents, kept in a cache by content digest.

The digest of a text's content and that of the tokenizer name one stored count. Only distinct contents without a stored count are
encoded, and their counts are appended, so a corpus that changes a little costs a little, and copies of a text cost nothing.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wardflow.llm.tables import read, written
from wardflow.llm.units import KNOWN_UNITS, units
from wardflow.session import scratch_path
from wardflow.sources.tables import read_or_empty, write_table

TOKEN_LIMIT = 2048
CACHE = StructType([StructField("digest", BinaryType()), StructField("n_tokens", LongType()), StructField("tokenizer", StringType())])


class TokenCounter:
    """Counts tokens, each distinct unit once. `model` holds a tokenizer file: JSON for tokenizers, anything else for sentencepiece.

    Fits tokenizers that join no characters across a blank, as BPE over words or bytes and piece models do.
    """

    def __init__(self, model: bytes):
        self.known: dict[str, int] = {}
        self.adds_blank = model[:1] != b"{"
        if self.adds_blank:
            from sentencepiece import SentencePieceProcessor

            self.encode = SentencePieceProcessor(model_proto=model).encode
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def __call__(self, text: str) -> int:
        own = units(text)
        if self.adds_blank:
            # sentencepiece puts a blank before each text, which all units but the first have already
            own[1:] = [unit[1:] for unit in own[1:]]
        if len(self.known) > KNOWN_UNITS:
            self.known.clear()
        if new := list(set(own).difference(self.known)):
            self.known.update(zip(new, map(len, self.encode(new)), strict=True))
        return sum(map(self.known.__getitem__, own))


@lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    """The counter of this Python process, so that the tasks it runs one after another share the known units."""
    return TokenCounter(model)


def drops_white_space(model: bytes) -> bool:
    """Whether the tokenizer takes every run of white space for one blank."""
    normalizer = json.loads(model)["normalizer"] or {} if model[:1] == b"{" else {}
    return any(step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " " for step in normalizer.get("normalizers", [normalizer]))


def content_of(text: Column, model: bytes) -> Column:
    """The text as far as it matters to the tokenizer; null is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ") if drops_white_space(model) else text


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than `limit`).

    `cache` is a folder that runs share; the first one makes it. A null text counts as empty: no bytes and no tokens. Repeated rows
    give repeated results, rows without doc_id take part, and an empty table gives an empty result. Begin, end and other special tokens are not added.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            counts = [count(x.as_py()) for x in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    def stored() -> DataFrame:
        """Runs that met the same content at the same time have stored its count twice."""
        known = read_or_empty(spark, cache, CACHE, infer=False).where(F.col("tokenizer") == version)
        return known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    content = content_of(docs["text"], model)
    texts = docs.select(docs["doc_id"], content.alias("content"), F.unhex(F.sha2(content, 256)).alias("digest"), F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("bigint").alias("n_bytes"))
    documents = written(texts.drop("content"), "token-digests")
    # One document stands for each content that has no count yet, so texts are only moved once and copies of one don't meet in a task.
    misses = written(documents.groupBy("digest").agg(F.min("doc_id").alias("of")).join(stored(), "digest", "left_anti").withColumnRenamed("digest", "missing"), "token-misses")
    new = texts.join(misses, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("of")), "left_semi").select("digest", "content").mapInArrow(encode, "digest binary, n_tokens bigint")
    # a repeated row stands for its content twice
    write_table(new.dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version)), cache, mode="append", partition_by=["tokenizer"])
    return documents.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of the whole corpus with the lower-case word tokenizer in the folder that TOKENIZER_DIR names, from an empty cache."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), scratch_path(spark, "token-counts"))
