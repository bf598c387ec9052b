"""Stays judged by patient and bed together, event by event, whatever batches the events came in.

Whether an admission counts depends on all earlier ones of its patient and of its bed, and so on through other patients and beds. But when a
stay would end doesn't depend on any other. So every admission is a span of time that holds its patient and its bed, and spans are settled in
rounds: one is rejected if an accepted one before it still holds its patient or bed, and accepted if no undecided one does either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.plans.capacity import ADMISSION_KIND, DISCHARGE_KIND, INITIAL, bed_events
from wardflow.session import checkpoint_root

NEVER = 1 << 62


def possible_stays(silver: DataFrame, open_sessions: DataFrame) -> DataFrame:
    """Every initial stay and every admission, with the first discharge of its patient from its bed that could end it.

    At equal times discharges come before admissions, and initial stays before both.
    """
    initial = open_sessions.select("bed_id", F.lit(INITIAL).alias("kind"), F.col("admission_time").alias("activity_time"), "patient_id")
    events = initial.unionByName(bed_events(silver)).withColumn("at", F.unix_micros("activity_time"))
    later = Window.partitionBy("patient_id", "bed_id").orderBy("at", "kind").rowsBetween(1, Window.unboundedFollowing)
    left = F.first(F.when(F.col("kind") == DISCHARGE_KIND, F.col("at")), ignorenulls=True).over(later)
    return events.withColumn("until", F.coalesce(left, F.lit(NEVER))).where(F.col("kind") != DISCHARGE_KIND).drop("activity_time")


def stays_by_patient_and_bed(silver: DataFrame, open_sessions: DataFrame) -> DataFrame:
    """One row per stay, initial ones included: patient_id, bed_id, admission_time, discharge_time (null while open).

    An admission opens a stay if neither its patient nor its bed has an open one at that moment. Each round looks at a patient's and at a bed's spans in
    order, never at pairs of them. Spans whose patient and bed have nothing undecided left are set aside, so later rounds are small.
    """
    checkpoint_root(silver.sparkSession)
    accepted = F.when(F.col("kind") == INITIAL, F.lit(True))
    spans = possible_stays(silver, open_sessions).withColumn("accepted", accepted).checkpoint()
    settled = []
    while True:
        undecided, columns = F.col("accepted").isNull(), spans.columns
        for key in ("patient_id", "bed_id"):
            before = Window.partitionBy(key).orderBy((F.col("kind") == ADMISSION_KIND), "at", "patient_id", "bed_id").rowsBetween(Window.unboundedPreceding, -1)
            for state, of in (("held", F.col("accepted")), ("doubtful", undecided)):
                spans = spans.withColumn(f"{state}_{key}", F.coalesce(F.max(F.when(of, F.col("until"))).over(before) > F.col("at"), F.lit(False)))
            spans = spans.withColumn(f"busy_{key}", F.max(undecided).over(Window.partitionBy(key)))
        either = lambda state: F.col(f"{state}_patient_id") | F.col(f"{state}_bed_id")
        verdict = F.when(~undecided, F.col("accepted")).when(either("held"), F.lit(False)).when(~either("doubtful"), F.lit(True))
        judged = spans.withColumn("verdict", verdict).where("verdict IS NULL OR verdict").withColumn("done", ~either("busy")).checkpoint()
        settled.append(judged.where("done"))
        spans = judged.where("NOT done").withColumn("accepted", F.col("verdict")).select(*columns)
        if spans.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).select("patient_id", "bed_id", F.timestamp_micros("at").alias("admission_time"),
                                                         F.timestamp_micros(F.when(F.col("until") < NEVER, F.col("until"))).alias("discharge_time"))
