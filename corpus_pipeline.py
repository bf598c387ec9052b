"""The corpus pipeline: from raw documents to packed token ids.

Each stage takes the session, the documents its predecessor kept and the folder of the other tables, and returns documents again; the last one
returns where each document's ids lie in the token files. Every result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.contamination import drop_contaminated
from wardflow.llm.mixing import repeat_documents
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.quality_rules import keep_good_documents
from wardflow.llm.tables import read, written
from wardflow.llm.token_files import encode_documents


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return repeat_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids and list what the files hold."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
