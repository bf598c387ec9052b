"""The event topic: a Kafka subscription, or records already landed as a table.

Landed records carry the Kafka source's columns (key, value, topic,
partition, offset, timestamp, timestampType), so the same code reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import TOPIC_RECORD

# Options the bronze stream subscribes with; security options are passed in.
DEFAULT_KAFKA_OPTIONS = {
    "subscribe": "adt.events.v1",
    "startingOffsets": "latest",
    "failOnDataLoss": "false",
}


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the topic as a stream, tolerating lost offsets."""
    opts = dict(DEFAULT_KAFKA_OPTIONS)
    opts.update(options)
    return spark.readStream.format("kafka").options(**opts).load()


def read_landed_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of topic records landed as a table."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD.fields])


def stream_landed_records(spark: SparkSession, directory: str, fmt: str = "parquet",
                          name_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records read as a stream of new files in a folder, oldest first.

    ``name_glob`` limits the stream to matching names in the folder, e.g. a
    single landed table among others, stored as one file or as a folder of them.
    """
    r = spark.readStream.schema(TOPIC_RECORD).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The braces make even a plain name a pattern: only those may lead to a single file.
    return r.load(f"{directory.rstrip('/')}/{{{name_glob}}}" if name_glob else directory)
