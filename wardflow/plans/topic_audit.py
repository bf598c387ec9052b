"""Which offsets of the topic never arrived.

Ingestion goes on when the topic has dropped records, so only the gaps in each partition's offsets tell of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are first looked at in stretches of this length, so that a large topic partition is spread over many tasks.
STRETCH = 1 << 16


def _runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join rows that follow each other without a gap; each row covers first_offset to last_offset."""
    order = Window.partitionBy(*within).orderBy("first_offset")
    breaks = F.coalesce(F.lag("last_offset").over(order) + 1 != F.col("first_offset"), F.lit(True))
    numbered = rows.withColumn("breaks", breaks.cast("long")).withColumn("run", F.sum("breaks").over(order))
    return numbered.groupBy(*within, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
        F.min_by("start_time", "first_offset").alias("start_time"), F.max_by("end_time", "last_offset").alias("end_time")).drop("run")


def topic_loss_report(records: DataFrame) -> DataFrame:
    """Per topic partition, the longest runs of offsets that are all present or all lost, from its first to its last offset.

    ``records`` counts repeats. A lost run has the times of the records around it. A partition without losses has one row.
    """
    at = F.col("offset")
    offsets = records.where("partition IS NOT NULL AND offset IS NOT NULL").groupBy("partition", "offset").agg(F.count("*").alias("records"), F.min("timestamp").alias("start_time"))
    rows = offsets.select("partition", F.floor(at / STRETCH).alias("stretch"), at.alias("first_offset"), at.alias("last_offset"), "records", "start_time", F.col("start_time").alias("end_time"))
    present = _runs(_runs(rows, ["partition", "stretch"]).drop("stretch"), ["partition"])
    following = Window.partitionBy("partition").orderBy("first_offset")
    pairs = present.select("*", F.lead("first_offset").over(following).alias("next_offset"), F.lead("start_time").over(following).alias("next_time"))
    own = F.struct("first_offset", "last_offset", F.lit(False).alias("lost"), "records", "start_time", "end_time")
    gap = F.struct((F.col("last_offset") + 1).alias("first_offset"), (F.col("next_offset") - 1).alias("last_offset"), F.lit(True).alias("lost"), F.lit(0).cast("bigint").alias("records"),
                   F.col("end_time").alias("start_time"), F.col("next_time").alias("end_time"))
    return pairs.select("partition", F.explode(F.when(F.col("next_offset").isNull(), F.array(own)).otherwise(F.array(own, gap))).alias("r")).select("partition", "r.*")
