"""Invariant checks over the star and state tables, and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import fact_key


def _check(df: DataFrame, name: str, item: Column) -> DataFrame:
    return df.select(F.lit(name).alias("check"), item.cast("string").alias("item"))


def star_consistency_check(dim_patient: DataFrame, fact: DataFrame, open_sessions: DataFrame,
                           bed_state: DataFrame) -> DataFrame:
    """One row per (check, item) violating an invariant; nothing is changed."""
    versions = dim_patient.dropDuplicates(["surrogate_key"])
    multiple_current = (versions.filter(F.col("is_current")).groupBy("patient_id")
                        .agg(F.count_distinct("surrogate_key").alias("n"))
                        .filter(F.col("n") > 1))
    # Versions sorted by start; a version overlaps an earlier one when it is
    # non-empty and starts before the latest end seen so far (null = open).
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    end = F.coalesce(F.col("effective_to"), far)
    w = (Window.partitionBy("patient_id").orderBy("effective_from", "surrogate_key")
         .rowsBetween(Window.unboundedPreceding, -1))
    overlapping = (versions.withColumn("_prev_end", F.max(end).over(w))
                   .filter((end > F.col("effective_from")) & (F.col("effective_from") < F.col("_prev_end")))
                   .select("patient_id").distinct())
    open_facts = fact.filter(F.col("is_currently_admitted")).select("fact_key").distinct()
    session_keys = open_sessions.select(fact_key().alias("fact_key")).distinct()
    open_without_session = open_facts.join(session_keys, "fact_key", "left_anti")
    session_without_fact = session_keys.join(open_facts, "fact_key", "left_anti")
    negative = fact.filter(F.col("length_of_stay_hours") < 0).select("fact_key").distinct()
    double_booked = bed_state.groupBy("bed_id").count().filter(F.col("count") > 1)
    parts = [
        _check(multiple_current, "multiple_current", F.col("patient_id")),
        _check(overlapping, "overlapping_versions", F.col("patient_id")),
        _check(open_without_session, "open_fact_without_session", F.col("fact_key")),
        _check(session_without_fact, "session_without_open_fact", F.col("fact_key")),
        _check(negative, "negative_stay", F.col("fact_key")),
        _check(double_booked, "bed_double_booked", F.col("bed_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def patient_versions_as_of(dim_patient: DataFrame, at: Column) -> DataFrame:
    """Each patient's version valid at ``at``; the later start wins if several."""
    valid = dim_patient.filter((F.col("effective_from") <= at)
                               & (F.col("effective_to").isNull() | (at < F.col("effective_to"))))
    picked = F.max_by(F.struct("gender", "age", "surrogate_key"),
                      F.struct("effective_from", "surrogate_key")).alias("_v")
    return (valid.groupBy("patient_id").agg(picked)
            .select("patient_id", "_v.gender", "_v.age", "_v.surrogate_key"))
