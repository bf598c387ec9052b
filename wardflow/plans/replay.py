"""Replay and test-input builders: events back to JSON messages, and six
kinds of feed faults injected into clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.sequence import number_rows, previous_matching

# JSON time format of replayed messages: six fraction digits and an offset.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
EVENT_FIELDS = ["patient_id", "gender", "age", "department", "hospital_id", "bed_id",
                "activity_type", "activity_time"]

# Fault plan: one row in FAULT_CYCLE carries fault m for m < FAULT_KINDS,
# and every DUPLICATE_EVERY-th row is emitted twice.
FAULT_CYCLE = 120
FAULT_KINDS = 6
DUPLICATE_EVERY = 97
MAX_SHIFT_HOURS = 72
BAD_AGES = (-5, 150)
BAD_GENDERS = ["M", "F", "Unknown"]
ORPHAN_PREFIX = "X"


def encode_events(events: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per event, times with microseconds and offset."""
    payload = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]),
                        {"timestampFormat": MESSAGE_TIME_FORMAT})
    return events.select(F.encode(payload, "UTF-8").alias("value"))


def inject_faults(events: DataFrame, id_col: str = "id") -> DataFrame:
    """Corrupt rows by ``m = id mod 120``: 0 donor's patient, 1 donor's bed,
    2 orphan discharge, 3 time shifted 1-72 h, 4 bad age, 5 bad gender;
    rows with ``id mod 97 = 0`` appear twice.  The donor is the previous row
    by id with the same hospital and activity type that carries no fault."""
    i = F.col(id_col)
    m = i % F.lit(FAULT_CYCLE)
    r = F.floor(i / F.lit(FAULT_CYCLE))
    df = previous_matching(events, ["hospital_id", "activity_type"], id_col,
                           eligible=m >= F.lit(FAULT_KINDS),
                           value=F.struct(F.col("patient_id").alias("p"), F.col("bed_id").alias("b")),
                           out="_donor")
    has_donor = F.col("_donor").isNotNull()
    out = df.select(
        i.alias("id"),
        F.when(m == 0, F.when(has_donor, F.col("_donor.p")).otherwise(F.col("patient_id")))
        .when(m == 2, F.concat(F.lit(ORPHAN_PREFIX), i.cast("string")))
        .otherwise(F.col("patient_id")).alias("patient_id"),
        F.when(m == 5, F.element_at(F.array(*[F.lit(g) for g in BAD_GENDERS]),
                                    (r % F.lit(len(BAD_GENDERS)) + 1).cast("int")))
        .otherwise(F.col("gender")).alias("gender"),
        F.when(m == 4, F.when(r % 2 == 0, F.lit(BAD_AGES[0])).otherwise(F.lit(BAD_AGES[1])))
        .otherwise(F.col("age")).cast("int").alias("age"),
        "department", "hospital_id",
        F.when(m == 1, F.when(has_donor, F.col("_donor.b")).otherwise(F.col("bed_id")))
        .otherwise(F.col("bed_id")).alias("bed_id"),
        F.when(m == 2, F.lit("Discharge")).otherwise(F.col("activity_type")).alias("activity_type"),
        F.when(m == 3, F.timestamp_add("HOUR", (r % F.lit(MAX_SHIFT_HOURS) + 1).cast("int"),
                                       F.col("activity_time")))
        .otherwise(F.col("activity_time")).alias("activity_time"))
    copies = F.when(i % F.lit(DUPLICATE_EVERY) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return out.withColumn("_copy", F.explode(copies)).drop("_copy")


def clean_events_numbered(silver: DataFrame) -> DataFrame:
    """Silver rows with no quality flag, numbered by (time, patient, bed, type)."""
    clean = silver.filter((F.col("unknown_gender") == F.lit(False)) & (F.col("invalid_age") == F.lit(False)))
    clean = clean.select(*EVENT_FIELDS)
    return number_rows(clean, [F.col("activity_time"), F.col("patient_id"), F.col("bed_id"),
                               F.col("activity_type")])
