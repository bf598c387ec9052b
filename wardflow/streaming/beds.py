"""Per-bed stay state kept in a stream.

Each micro-batch of silver rows is applied to the state that the one before it left: the stays still open, and the events newer than the
watermark (the latest event time so far minus the delay), which wait because earlier ones may still come. Events that the watermark has
passed are applied in order by the same fold as in batch, a whole partition of beds at a time, so the work grows with the events and not
with a call for every bed.

The tables of a micro-batch are named by its id. One that runs again after a stop starts from the same state and replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.plans.capacity import INITIAL, bed_events, folded_stays, initial_occupants
from wardflow.sources.tables import partition_values, write_table

DELAY = dt.timedelta(minutes=10)
EVENT_SCHEMA = "bed_id string, kind int, activity_time timestamp, patient_id string"
STAY_SCHEMA = "bed_id string, patient_id string, admission_time timestamp, discharge_time timestamp"
# The state before the first micro-batch, whose id is 0.
SEED = -1


def _stays(root: str, batch_id: int) -> str:
    return f"{root}/stays/batch={batch_id}"


def _waiting(root: str, batch_id: int) -> str:
    return f"{root}/waiting/batch={batch_id}"


def _state(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """What a micro-batch left: each occupied bed's stay as its initial event, and the events that wait."""
    still_open = spark.read.schema(STAY_SCHEMA).parquet(_stays(root, batch_id)).where("discharge_time IS NULL")
    occupants = still_open.select("bed_id", F.lit(INITIAL).alias("kind"), F.col("admission_time").alias("activity_time"), "patient_id")
    return occupants, spark.read.schema(EVENT_SCHEMA).parquet(_waiting(root, batch_id))


def _watermark(events: DataFrame) -> int | None:
    """Latest event time minus the delay, in microseconds; None without events."""
    latest = events.agg(F.max(F.unix_micros("activity_time"))).first()[0]
    return None if latest is None else latest - DELAY // dt.timedelta(microseconds=1)


def write_initial_occupants(bed_state: DataFrame, root: str) -> None:
    """Start from the beds' occupants before the first event."""
    seed = initial_occupants(bed_state)
    write_table(seed.select("bed_id", "patient_id", F.col("activity_time").alias("admission_time"), F.lit(None).cast("timestamp").alias("discharge_time")), _stays(root, SEED))
    write_table(bed_state.sparkSession.createDataFrame([], EVENT_SCHEMA), _waiting(root, SEED))


def apply_micro_batch(silver_rows: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch of silver rows to the state."""
    occupants, waiting = _state(silver_rows.sparkSession, root, batch_id - 1)
    time, events = F.unix_micros("activity_time"), bed_events(silver_rows)
    # The latest event always waits, so the waiting events tell the watermark. What comes behind it can't be applied in order any more.
    passed = _watermark(waiting)
    events = waiting.unionByName(events if passed is None else events.where(time > passed))
    watermark = _watermark(events)
    ready = F.lit(False) if watermark is None else time <= watermark
    write_table(folded_stays(occupants.unionByName(events.where(ready))).drop("initial"), _stays(root, batch_id))
    write_table(events.where(~ready), _waiting(root, batch_id))


def start_stays_stream(silver_stream: DataFrame, root: str) -> StreamingQuery:
    """Keep the stays under ``root`` up to date with a stream of silver rows, until its input is drained."""
    return (silver_stream.writeStream.foreachBatch(lambda rows, batch_id: apply_micro_batch(rows, batch_id, root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_stays(spark: SparkSession, root: str) -> DataFrame:
    """All stays as if the input ended here: the closed ones, and what the waiting events make of the open ones. The state stays as it is."""
    occupants, waiting = _state(spark, root, max(map(int, partition_values(spark, f"{root}/waiting", "batch"))))
    closed = spark.read.schema(f"{STAY_SCHEMA}, batch int").parquet(f"{root}/stays").where("discharge_time IS NOT NULL").drop("batch")
    return closed.unionByName(folded_stays(occupants.unionByName(waiting)).drop("initial"))
