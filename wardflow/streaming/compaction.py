"""The silver table by event date: the many small files that a stream appends, merged into few.

A compaction writes the rows of new micro-batches, together with the stored rows of the same dates, into fresh folders. One file appended to a
log then makes those folders the table's content and marks the micro-batches as contained. Nothing is changed in place, so the stream goes on
appending, and a reader sees each row once: it reads the folders that the log names and the micro-batches that the log doesn't.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import SILVER, SILVER_LOG
from wardflow.sources.tables import empty_frame, partition_values, read_or_empty

FILE_BYTES = 128 << 20
NO_DATE = "none"


def event_date() -> Column:
    return F.coalesce(F.to_date("activity_time").cast("string"), F.lit(NO_DATE))


class SilverLayout:
    """Where the rows of the silver table at `silver` are at one moment: a folder for each compacted date, and one for each micro-batch since."""

    def __init__(self, spark: SparkSession, silver: str):
        self.spark, self.by_date = spark, f"{silver}_by_date"
        entries = sorted(read_or_empty(spark, f"{self.by_date}/_log", SILVER_LOG, infer=False).collect(), key=lambda e: e.seq)
        self.seq = entries[-1].seq if entries else 0
        self.dates = {e.event_date: f"{self.by_date}/{e.folder}" for e in entries if e.event_date}
        contained = {e.batch_id for e in entries if e.batch_id}
        # listed after the log is read: a micro-batch that is compacted meanwhile is still there
        self.batches = {value: f"{silver}/{name}" for value, name in partition_values(spark, silver, "batch_id").items() if value not in contained}

    def read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(SILVER).parquet(*folders) if folders else empty_frame(self.spark, SILVER)

    def rows(self, since: dt.date | None = None) -> DataFrame:
        """The whole table, or at least its rows from a date on: files of earlier dates aren't opened."""
        dates = [folder for date, folder in self.dates.items() if since is None or date >= since.isoformat()]
        return self.read([*dates, *self.batches.values()])

    def files(self) -> DataFrame:
        """Rows and files per event date."""
        stored = self.rows()
        path = F.col("_metadata.file_path") if self.dates or self.batches else F.lit(None).cast("string")
        return stored.groupBy(event_date().alias("event_date")).agg(F.count("*").alias("rows"), F.count_distinct(path).alias("files"))


def _slices(rows: DataFrame, file_bytes: int) -> dict[str, int]:
    """Dates with rows, each with the number of files they need. A control list, bounded by the dates."""
    in_file = rows.groupBy("_metadata.file_path", "_metadata.file_size", event_date().alias("event_date")).count()
    files = in_file.groupBy("file_path", "file_size").agg(F.sum("count").alias("rows"), F.collect_list(F.struct("event_date", "count")).alias("dates"))
    share = files.select("file_size", "rows", F.explode("dates").alias("d")).groupBy("d.event_date").agg(F.sum(F.col("file_size") * F.col("d.count") / F.col("rows")).alias("bytes"))
    return {r.event_date: max(1, int(r.bytes // file_bytes)) for r in share.collect()}


def compact(spark: SparkSession, silver: str, file_bytes: int = FILE_BYTES) -> SilverLayout:
    """Merge the micro-batches written since the last compaction into one file per event date, or several for a date far above `file_bytes`.

    Dates without new rows keep their files, and without new micro-batches nothing is written. Replaced folders stay for readers that began
    with them. Returns the layout afterwards.
    """
    before = SilverLayout(spark, silver)
    if not before.batches:
        return before
    new = before.read([*before.batches.values()])
    dates = [r[0] for r in new.select(event_date()).distinct().collect()]
    rows = before.read([*(before.dates[d] for d in dates if d in before.dates), *before.batches.values()])
    split = {date: n for date, n in _slices(rows, file_bytes).items() if n > 1}
    parts = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in split.items() for x in pair]), F.col("event_date")), F.lit(1)) if split else F.lit(1)
    run = f"run={before.seq + 1}-{uuid.uuid4().hex[:8]}"
    (rows.withColumn("event_date", event_date()).withColumn("slice", F.pmod(F.xxhash64(*SILVER.names), parts))
     .repartition("event_date", "slice").drop("slice").write.partitionBy("event_date").parquet(f"{before.by_date}/{run}"))
    written = partition_values(spark, f"{before.by_date}/{run}", "event_date") if dates else {}
    entries = [(before.seq + 1, date, None, f"{run}/{name}") for date, name in written.items()] + [(before.seq + 1, None, batch, None) for batch in before.batches]
    spark.createDataFrame(entries, SILVER_LOG).coalesce(1).write.mode("append").parquet(f"{before.by_date}/_log")
    return SilverLayout(spark, silver)
