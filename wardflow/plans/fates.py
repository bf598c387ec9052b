"""What became of every topic record on its way through cleaning and a gold run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.select import first_by
from wardflow.plans import gold
from wardflow.plans.silver import EVENT_KEY, POSITION, as_clock, parsed_records


def record_fates(records: DataFrame, clock: Column | dt.datetime | str, mark_micros: int, open_sessions: DataFrame, bed_state: DataFrame) -> DataFrame:
    """One row per record position: copies (its rows), patient_id as parsed, and the first fate that applies.

    unusable: no JSON event. repeat: silver keeps an earlier record of the same event. before_mark: the gold run had that time behind it. admitted and
    rejected: admissions. closed_stay and orphan: discharges that ended a stay or none. other: any other event.
    """
    parsed = parsed_records(records, as_clock(clock))
    copies = parsed.groupBy("partition", "offset").agg(F.count("*").alias("copies"))
    once = first_by(parsed, ["partition", "offset"], [F.col("timestamp")]).join(copies, ["partition", "offset"])
    # Unusable records all share one empty event key; they are set apart before records of a key meet.
    usable, place = once.where("patient_id IS NOT NULL"), F.struct(*POSITION)
    ranked = usable.withColumn("kept", place == F.min(place).over(Window.partitionBy(*EVENT_KEY)))
    batch = gold.read_increment(ranked.where("kept"), mark_micros)
    judged = gold.judge_admissions(gold.admissions(batch), open_sessions, bed_state)
    ends = gold.match_discharges(batch, gold.open_sessions_insert(open_sessions, gold.valid_admissions(judged)))
    outcomes = judged.select("patient_id", "bed_id", F.lit(gold.ADMISSION).alias("activity_type"), F.col("admission_time").alias("activity_time"), F.when(F.col("reason").isNull(), "admitted").otherwise("rejected").alias("outcome")).unionByName(
        ends.select("patient_id", "bed_id", F.lit(gold.DISCHARGE).alias("activity_type"), F.col("discharge_time").alias("activity_time"), F.lit("closed_stay").alias("outcome")).distinct())
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in EVENT_KEY]
    met = ranked.alias("r").join(outcomes.alias("o"), same, "left").select("r.*", "o.outcome")
    fate = (F.when(~F.col("kept"), "repeat").when(F.col("activity_time") <= F.timestamp_micros(F.lit(mark_micros)), "before_mark")
            .when(F.col("outcome").isNotNull(), F.col("outcome")).when(F.col("activity_type") == gold.DISCHARGE, "orphan").otherwise("other"))
    columns = ["partition", "offset", "copies", "patient_id", "fate"]
    return met.withColumn("fate", fate).select(*columns).unionByName(once.where("patient_id IS NULL").withColumn("fate", F.lit("unusable")).select(*columns))
