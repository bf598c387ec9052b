"""Silver from the landed bronze table: each run cleans only what landed since the run before.

Bronze keeps each record's text with its topic position. A stream over its files remembers in
its checkpoint what was cleaned; a key that is already in silver isn't written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from wardflow.functions.cleaning import decode_payload
from wardflow.plans.silver import EVENT_KEY, POSITION, clean_landed
from wardflow.schemas import SILVER, TOPIC_RECORD
from wardflow.sources.tables import read_or_empty, write_table
from wardflow.streaming.bronze import checkpoint_for

LANDED = StructType([f for f in TOPIC_RECORD.fields if f.name in POSITION]).add("raw_json", "string")
SILVER_BATCHES = StructType([*SILVER.fields]).add("batch_id", LongType())


def land_records(records: DataFrame, bronze: str) -> None:
    """Append topic records to the bronze table."""
    write_table(decode_payload(records).select(*LANDED.fieldNames()), bronze, mode="append")


def clean_new_landings(spark: SparkSession, bronze: str, silver: str, clock: dt.datetime) -> None:
    """Add to silver the events that landed since the last run on the same tables. Records must land in topic order."""

    def add(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_empty(batch.sparkSession, silver, SILVER_BATCHES, infer=False)
        # A repeated batch replaces its own rows.
        known = stored.where(stored["batch_id"] != batch_id)
        events = clean_landed(batch, clock)
        same = [events[c].eqNullSafe(known[c]) for c in EVENT_KEY]
        new = events.join(known, same, "left_anti").selectExpr("*", f"{batch_id}L AS batch_id")
        write_table(new, silver, partition_by=["batch_id"])

    landed = spark.readStream.schema(LANDED).parquet(bronze)
    (landed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_for(silver))
     .trigger(availableNow=True).start().awaitTermination())
