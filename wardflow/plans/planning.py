"""Bed planning: daily peaks of beds in use, and discharges expected soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.plans.capacity import bed_inventory

WARD = ["hospital_id", "department"]
HORIZON_HOURS = 24


def bed_use_spans(fact: DataFrame) -> DataFrame:
    """Per bed, the separate spans it was in use: bed_id, start, end (null while still in use).

    Overlapping stays in one bed are one span; a stay that ends when it starts, or before, is none.
    """
    start, end = F.col("admission_time"), F.col("discharge_time")
    stays = fact.where(F.col("bed_id").isNotNull() & (end.isNull() | (end > start))).select("bed_id", start.alias("start"), end.alias("end"))
    earlier = Window.partitionBy("bed_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # An open stay holds the bed from then on.
    held = F.max(F.struct(F.col("end").isNull().alias("open"), "end")).over(earlier)
    starts_new = held.isNull() | (~held["open"] & (held["end"] < F.col("start")))
    marked = stays.withColumn("_new", starts_new.cast("int"))
    spans = marked.withColumn("_span", F.sum("_new").over(Window.partitionBy("bed_id").orderBy("start")))
    last = F.max(F.struct(F.col("end").isNull().alias("open"), "end"))["end"]
    return spans.groupBy("bed_id", "_span").agg(F.min("start").alias("start"), last.alias("end")).drop("_span")


def peak_bed_load(fact: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each day's largest number of beds in use at one instant, per hospital and department, and when it was first reached.

    Days run from the first admission to the last admission or discharge of all facts. Changes are first summed per
    day, so that a day starts from its opening level and only its own changes are put in order.
    """
    beds = bed_inventory(capacity).select("bed_id", *WARD).distinct()
    wards = beds.groupBy(*WARD).agg(F.count("*").alias("capacity"))
    spans = bed_use_spans(fact).join(beds, "bed_id")
    moves = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = spans.select(*WARD, moves.alias("m")).select(*WARD, "m.at", "m.change").where("at IS NOT NULL")

    first = fact.agg(F.to_date(F.min("admission_time"))).scalar()
    last = fact.agg(F.to_date(F.greatest(F.max("admission_time"), F.max("discharge_time")))).scalar()
    midnights = wards.select(*WARD, F.explode(F.sequence(first, last).cast("array<timestamp>")).alias("at"), F.lit(0).alias("change"))
    moments = (changes.unionByName(midnights).groupBy(*WARD, "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))

    by_day = Window.partitionBy(*WARD).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moments.groupBy(*WARD, "day").agg(F.sum("change").alias("net"))
               .select(*WARD, "day", F.coalesce(F.sum("net").over(by_day), F.lit(0)).alias("opening")))
    within = Window.partitionBy(*WARD, "day").orderBy("at")
    levels = moments.select(*WARD, "day", "at", F.sum("change").over(within).alias("risen")).groupBy(*WARD, "day").agg(
        F.max(F.struct("risen", (-F.unix_micros("at")).alias("before"))).alias("top"))
    peak = F.col("opening") + F.col("top.risen")
    return levels.join(opening, [*WARD, "day"]).join(wards, WARD).select(
        *WARD, "day", "capacity", peak.alias("peak_beds"), F.timestamp_micros(-F.col("top.before")).alias("peak_time"),
        (F.lit(100.0) * peak / F.col("capacity")).alias("peak_percent"))


def expected_discharges(fact: DataFrame, dim_department: DataFrame, now: Column, horizon: int = HORIZON_HOURS) -> DataFrame:
    """How many open stays will probably end within `horizon` hours, per hospital and department.

    The risk that a stay of t whole hours ends in that hour comes from all stays of the department's name in any
    hospital: those that ended after t hours, out of all that lasted t hours or more. An open stay's chance
    combines the risks of the hours ahead of it.
    """
    departments = dim_department.select(F.col("surrogate_key").alias("department_sk"), *WARD).distinct()
    is_open = F.col("is_currently_admitted")
    age = (F.unix_seconds(now) - F.unix_seconds("admission_time")) / 3600
    hours = F.floor(F.when(is_open, age).otherwise(F.col("length_of_stay_hours"))).cast("bigint")
    stays = (fact.join(departments, "department_sk").select(*WARD, hours.alias("hours"), is_open.cast("int").alias("open"))
             .where("hours IS NOT NULL").groupBy(*WARD, "hours").agg(F.sum("open").alias("open"), F.count("*").alias("stays")))

    name = Window.partitionBy("department").orderBy("hours")
    by_hour = stays.groupBy("department", "hours").agg(F.sum("open").alias("open"), F.sum("stays").alias("stays"))
    lasted = F.sum("stays").over(name.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    risks = by_hour.select("department", "hours", ((F.col("stays") - F.col("open")) / lasted).alias("risk"))
    staying = F.coalesce(F.product(1 - F.col("risk")).over(name.rangeBetween(1, horizon)), F.lit(1.0))
    chances = risks.select(F.col("department").alias("_name"), F.col("hours").alias("_hours"), (1 - staying).alias("chance"))
    return (stays.where("open > 0").join(chances, F.col("department").eqNullSafe(F.col("_name")) & (F.col("hours") == F.col("_hours")))
            .groupBy(*WARD).agg(F.sum("open").alias("open_stays"), F.sum(F.col("open") * F.col("chance")).alias("expected_discharges")))
