"""Gold layer: patient and department dimensions, stay state and the fact table.

Each step is a pure function of the tables as they were before the run and
of the batch, so one run can be computed in full, staged, and published.
The order of the steps is part of the semantics: admissions are judged
against the state before the batch, and discharges see this batch's
accepted admissions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import department_key, fact_key
from wardflow.operators.merge import delete_matched, insert_missing, update_matched, upsert
from wardflow.operators.scd2 import current_rows, scd2_merge
from wardflow.operators.select import latest_per_key
from wardflow.schemas import CONTROL

# Name of this job's row in the control table.
PIPELINE = "patient_flow_gold"
# Mark used when the control table or the job's row is missing.
FLOOR_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
# Tie-break columns, ascending with nulls first, after the latest event time.
ATTRIBUTE_TIES = ["gender", "age", "department", "hospital_id", "bed_id", "activity_type"]
ADMISSION = "Admission"
DISCHARGE = "Discharge"


def ts_literal(value: dt.datetime | Column) -> Column:
    """A timestamp literal from an aware datetime (naive means UTC)."""
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- high-water mark

def high_water_micros(control: DataFrame, name: str = PIPELINE) -> int:
    """The stored mark of ``name`` as epoch microseconds, or the floor mark."""
    row = (control.filter(F.col("pipeline_name") == F.lit(name))
           .agg(F.max(F.unix_micros("last_processed_ts")).alias("m")).first())
    if row is None or row["m"] is None:
        return int(FLOOR_MARK.timestamp()) * 1_000_000
    return int(row["m"])


def read_increment(silver: DataFrame, mark_micros: int) -> DataFrame:
    """Silver rows strictly after the mark with a patient; the mark is a literal
    so the filter reaches the scan."""
    return silver.filter((F.col("activity_time") > F.timestamp_micros(F.lit(mark_micros)))
                         & F.col("patient_id").isNotNull())


def advance_high_water(control: DataFrame, batch: DataFrame, name: str = PIPELINE) -> DataFrame:
    """Replace the job's row by the batch's latest event time; other rows stay.

    With an empty batch the table is unchanged.
    """
    new = (batch.agg(F.max("activity_time").alias("last_processed_ts"))
           .filter(F.col("last_processed_ts").isNotNull())
           .select(F.lit(name).alias("pipeline_name"), "last_processed_ts"))
    others = control.join(new.select("pipeline_name"),
                          control["pipeline_name"] == new["pipeline_name"], "left_anti")
    return others.unionByName(new.select(*CONTROL.fieldNames()))


# ---------------------------------------------------------------- dimensions

def patient_attributes(batch: DataFrame) -> DataFrame:
    """One row per batch patient: its latest event (ties to the smallest values)."""
    cols = ["patient_id", "activity_time"] + ATTRIBUTE_TIES
    return latest_per_key(batch.select(*cols), ["patient_id"], "activity_time", ATTRIBUTE_TIES)


def merge_patients(dim_patient: DataFrame, latest: DataFrame, now: Column) -> DataFrame:
    """Type-2 versions of the gender and age in the patients' latest rows, stamped with ``now``."""
    attrs = latest.select("patient_id", "gender", "age")
    return scd2_merge(dim_patient, attrs, "patient_id", ["gender", "age"], now)


def insert_departments(dim_department: DataFrame, batch: DataFrame) -> DataFrame:
    """Add unseen (department, hospital) pairs, compared null-safely, with hashed keys."""
    pairs = (batch.select("department", "hospital_id").distinct()
             .withColumn("surrogate_key", department_key()))
    return insert_missing(dim_department, pairs, ["department", "hospital_id"],
                          null_safe=["department", "hospital_id"])


# ---------------------------------------------------------------- admissions

def admissions(batch: DataFrame) -> DataFrame:
    """Distinct (patient, bed, time) of rows typed exactly 'Admission'."""
    return (batch.filter(F.col("activity_type") == F.lit(ADMISSION))
            .select("patient_id", "bed_id", F.col("activity_time").alias("admission_time"))
            .distinct())


def judge_admissions(adm: DataFrame, open_sessions: DataFrame, bed_state: DataFrame) -> DataFrame:
    """Admissions with a reason: null when valid, else patient_open, bed_occupied or both.

    Both conditions use the state before the batch; a null bed never matches.
    """
    open_p = open_sessions.select("patient_id").distinct().withColumn("_p", F.lit(True))
    busy_b = (bed_state.select("bed_id").filter(F.col("bed_id").isNotNull()).distinct()
              .withColumn("_b", F.lit(True)))
    j = adm.join(open_p, "patient_id", "left").join(busy_b, "bed_id", "left")
    p, b = F.col("_p").isNotNull(), F.col("_b").isNotNull()
    reason = (F.when(p & b, F.lit("both")).when(p, F.lit("patient_open"))
              .when(b, F.lit("bed_occupied")))
    return j.select("patient_id", "bed_id", "admission_time", reason.alias("reason"))


def valid_admissions(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).select("patient_id", "bed_id", "admission_time")


def rejected_admissions(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull())


def new_stays(valid: DataFrame) -> DataFrame:
    """One stay per (patient, admission time): the lowest bed wins."""
    return (valid.groupBy("patient_id", "admission_time").agg(F.min("bed_id").alias("bed_id"))
            .select("patient_id", "bed_id", "admission_time"))


def open_sessions_insert(open_sessions: DataFrame, valid: DataFrame) -> DataFrame:
    """Add valid admissions whose (patient, admission time) is not recorded yet."""
    return insert_missing(open_sessions, new_stays(valid), ["patient_id", "admission_time"])


def occupy_beds(bed_state: DataFrame, valid: DataFrame) -> DataFrame:
    """Add occupations whose (bed, since) is not recorded; smallest patient wins a tie."""
    new = (valid.groupBy("bed_id", "admission_time").agg(F.min("patient_id").alias("patient_id"))
           .select("bed_id", "patient_id", F.col("admission_time").alias("occupied_since")))
    return insert_missing(bed_state, new, ["bed_id", "occupied_since"], null_safe=["bed_id"])


# ---------------------------------------------------------------- location

def upsert_location(location: DataFrame, latest: DataFrame) -> DataFrame:
    """Patients take the location of their latest batch row, with no recency check."""
    return upsert(location, latest, ["patient_id"])


def upsert_location_newer(location: DataFrame, latest: DataFrame) -> DataFrame:
    """As upsert_location, but a stored row with a later time is kept; on equal times the batch row wins.

    Used when batches can overlap in event time (stream-driven runs).
    """
    stored = location.withColumn("_stored", F.lit(1))
    both = stored.unionByName(latest.select(*location.columns).withColumn("_stored", F.lit(0)))
    return latest_per_key(both, ["patient_id"], "activity_time", ["_stored", "department", "hospital_id"]).drop("_stored")


# ---------------------------------------------------------------- discharges

def discharges(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("activity_type") == F.lit(DISCHARGE))
            .select("patient_id", "bed_id", F.col("activity_time").alias("discharge_time")))


def match_discharges(batch: DataFrame, open_sessions: DataFrame) -> DataFrame:
    """Open stays with a discharge of the same patient and bed at or after admission;
    each stay takes its earliest such discharge.

    Stays and discharges of a (patient, bed) are looked at in one time order, never paired."""
    stays = open_sessions.select("patient_id", "bed_id", F.col("admission_time").alias("at"), F.lit(0).alias("kind"))
    ends = discharges(batch).select("patient_id", "bed_id", F.col("discharge_time").alias("at"), F.lit(1).alias("kind"))
    later = Window.partitionBy("patient_id", "bed_id").orderBy("at", "kind").rowsBetween(1, Window.unboundedFollowing)
    first_end = F.first(F.when(F.col("kind") == 1, F.col("at")), ignorenulls=True).over(later)
    both = stays.unionByName(ends).where("patient_id IS NOT NULL AND bed_id IS NOT NULL AND at IS NOT NULL")
    return (both.withColumn("discharge_time", first_end).where("kind = 0 AND discharge_time IS NOT NULL")
            .select("patient_id", "bed_id", F.col("at").alias("admission_time"), "discharge_time").distinct())


def orphan_discharges(batch: DataFrame, open_sessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Discharges that are not the chosen match of any stay, with the first reason that applies."""
    d = discharges(batch).distinct()
    chosen = matches.select("patient_id", "bed_id", "discharge_time")
    orphans = d.join(chosen, ["patient_id", "bed_id", "discharge_time"], "left_anti")
    has_open = open_sessions.select("patient_id").distinct().withColumn("_open", F.lit(True))
    in_bed = (open_sessions.filter(F.col("bed_id").isNotNull())
              .groupBy("patient_id", "bed_id").agg(F.min("admission_time").alias("_first_adm")))
    j = orphans.join(has_open, "patient_id", "left").join(in_bed, ["patient_id", "bed_id"], "left")
    reason = (F.when(F.col("_open").isNull(), F.lit("no_open_stay"))
              .when(F.col("_first_adm").isNull(), F.lit("wrong_bed"))
              .when(F.col("_first_adm") > F.col("discharge_time"), F.lit("before_admission"))
              .otherwise(F.lit("repeat")))
    return j.select("patient_id", "bed_id", "discharge_time", reason.alias("reason"))


def close_sessions(open_sessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove closed stays from the open-stay state."""
    return delete_matched(open_sessions, matches, ["patient_id", "bed_id", "admission_time"])


def release_beds(bed_state: DataFrame, matches: DataFrame) -> DataFrame:
    """Free every occupation of the closed stays' (bed, patient)."""
    return delete_matched(bed_state, matches, ["bed_id", "patient_id"])


# ---------------------------------------------------------------- facts

def current_patient_keys(dim_patient: DataFrame) -> DataFrame:
    """patient_id -> surrogate key of its current version (latest if several)."""
    return (current_rows(dim_patient).groupBy("patient_id")
            .agg(F.max(F.struct("effective_from", "surrogate_key"))["surrogate_key"]
                 .alias("patient_sk")))


def department_keys(dim_department: DataFrame) -> DataFrame:
    return (dim_department.groupBy("department", "hospital_id")
            .agg(F.min("surrogate_key").alias("department_sk")))


def new_fact_rows(valid: DataFrame, dim_patient: DataFrame, dim_department: DataFrame,
                  location: DataFrame, now: Column) -> DataFrame:
    """Open facts for accepted stays, linked to the current patient version and the
    department of the patient's latest location (null when missing)."""
    stays = new_stays(valid).withColumn("fact_key", fact_key())
    loc = location.select("patient_id", "department", "hospital_id")
    dk = department_keys(dim_department)
    j = (stays.join(current_patient_keys(dim_patient), "patient_id", "left")
         .join(loc, "patient_id", "left").alias("s"))
    j = j.join(dk.alias("k"), F.col("s.department").eqNullSafe(F.col("k.department"))
               & F.col("s.hospital_id").eqNullSafe(F.col("k.hospital_id")), "left")
    return j.select(
        F.col("fact_key"), F.col("patient_sk"), F.col("department_sk"),
        F.col("admission_time"),
        F.lit(None).cast("timestamp").alias("discharge_time"),
        F.to_date("admission_time").alias("admission_date"),
        F.lit(None).cast("double").alias("length_of_stay_hours"),
        F.lit(True).alias("is_currently_admitted"),
        F.col("s.bed_id").alias("bed_id"),
        now.alias("event_ingestion_time"))


def insert_facts(fact: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Target facts plus new rows whose key is not there yet."""
    return insert_missing(fact, new_rows, ["fact_key"])


def closed_stays(matches: DataFrame) -> DataFrame:
    """fact_key -> discharge time of each matched stay."""
    return (matches.select(fact_key().alias("fact_key"), "discharge_time")
            .groupBy("fact_key").agg(F.min("discharge_time").alias("discharge_time")))


def _closing(end: Column, now: Column) -> dict[str, Column]:
    """The columns of a fact whose stay ended at ``end``."""
    return {
        "discharge_time": end,
        "length_of_stay_hours": (F.unix_seconds(end) - F.unix_seconds(F.col("admission_time"))) / F.lit(3600.0),
        "is_currently_admitted": F.lit(False),
        "event_ingestion_time": now,
    }


def close_facts(fact: DataFrame, matches: DataFrame, now: Column) -> DataFrame:
    """Set discharge time, length of stay, closed status and ingestion time."""
    return update_matched(fact, closed_stays(matches), ["fact_key"], _closing(F.col("_u_discharge_time"), now))


def merge_facts(fact: DataFrame, new_rows: DataFrame, matches: DataFrame, now: Column, shares: int = 1) -> DataFrame:
    """insert_facts and close_facts in one shuffle, which also brings the facts of an admission day together.

    A key stands for one admission time, so all its rows are of one day. ``shares`` cuts each day into so many parts, for days too large
    for one task.
    """
    ends = matches.select(fact_key().alias("fact_key"), "admission_time", F.col("discharge_time").alias("_end"), F.lit(2).alias("_kind"))
    rows = (fact.withColumn("_kind", F.lit(0)).unionByName(new_rows.withColumn("_kind", F.lit(1))).unionByName(ends, allowMissingColumns=True)
            .withColumn("_share", F.hash(F.to_date("admission_time"), F.pmod(F.xxhash64("fact_key"), F.lit(shares)))).repartition("_share"))
    key, kind = Window.partitionBy("_share", "fact_key"), F.col("_kind")
    merged = rows.withColumns({"_end": F.min("_end").over(key), "_first": F.min("_kind").over(key)}).where((kind == 0) | (kind == 1) & (F.col("_first") == 1))
    closed = _closing(F.col("_end"), now)
    return merged.select(*[F.when(F.col("_end").isNotNull(), closed[c]).otherwise(F.col(c)).alias(c) if c in closed else F.col(c) for c in fact.columns])


def touched_dates(valid: DataFrame, matches: DataFrame) -> DataFrame:
    """Admission dates holding an inserted or updated fact."""
    return (valid.select(F.to_date("admission_time").alias("admission_date"))
            .unionByName(matches.select(F.to_date("admission_time").alias("admission_date")))
            .distinct())
