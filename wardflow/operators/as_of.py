"""As-of lookup: for each row, the latest entry of the same key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, time: str, entries: DataFrame, entry_time: str, key: str, take: str, out: str) -> DataFrame:
    """Add ``out``: ``take`` of the latest entry whose time isn't after the row's; null if there is none.

    Rows and entries of a key are merged in time order instead of being paired, so the work grows with their number.
    Entries must differ in time within a key. Rows with a null key or time get null.
    """
    marks = entries.select(F.col(key).alias("_key"), F.col(entry_time).alias("_time"), F.lit(0).alias("_kind"), F.struct(take).alias("_entry"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.lit(None).cast(marks.schema["_entry"].dataType).alias("_entry"), F.struct(*rows.columns).alias("_row"))
    before = Window.partitionBy("_key").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.where("_key IS NOT NULL AND _time IS NOT NULL").unionByName(asked).withColumn("_found", F.last("_entry", ignorenulls=True).over(before))
    return found.where("_kind = 1").select("_row.*", F.when(F.col("_key").isNotNull(), F.col(f"_found.{take}")).alias(out))
