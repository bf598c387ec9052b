"""Declared schemas of every table; nothing is inferred."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# A record of the event topic, as delivered by a Kafka source.
TOPIC_RECORD = _s(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                  ("partition", IntegerType()), ("offset", LongType()),
                  ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# The JSON payload of one event.  Unknown fields are ignored.
EVENT_JSON = _s(("patient_id", StringType()), ("gender", StringType()), ("age", IntegerType()),
                ("department", StringType()), ("hospital_id", IntegerType()),
                ("bed_id", StringType()), ("activity_type", StringType()),
                ("activity_time", StringType()))

BRONZE = _s(("raw_json", StringType()))

SILVER = _s(("patient_id", StringType()), ("gender", StringType()), ("age", IntegerType()),
            ("department", StringType()), ("hospital_id", IntegerType()),
            ("bed_id", StringType()), ("activity_type", StringType()),
            ("activity_time", TimestampType()), ("unknown_gender", BooleanType()),
            ("invalid_age", BooleanType()))

DIM_PATIENT = _s(("patient_id", StringType()), ("gender", StringType()), ("age", IntegerType()),
                 ("effective_from", TimestampType()), ("effective_to", TimestampType()),
                 ("is_current", BooleanType()), ("_hash", StringType()),
                 ("surrogate_key", StringType()))

DIM_DEPARTMENT = _s(("surrogate_key", StringType()), ("department", StringType()),
                    ("hospital_id", IntegerType()))

FACT = _s(("fact_key", StringType()), ("patient_sk", StringType()),
          ("department_sk", StringType()), ("admission_time", TimestampType()),
          ("discharge_time", TimestampType()), ("admission_date", DateType()),
          ("length_of_stay_hours", DoubleType()), ("is_currently_admitted", BooleanType()),
          ("bed_id", StringType()), ("event_ingestion_time", TimestampType()))

OPEN_SESSIONS = _s(("patient_id", StringType()), ("bed_id", StringType()),
                   ("admission_time", TimestampType()))

BED_STATE = _s(("bed_id", StringType()), ("patient_id", StringType()),
               ("occupied_since", TimestampType()))

LOCATION = _s(("patient_id", StringType()), ("department", StringType()),
              ("hospital_id", IntegerType()), ("activity_time", TimestampType()))

CONTROL = _s(("pipeline_name", StringType()), ("last_processed_ts", TimestampType()))

# Which folder holds each part of a gold table, from which run on.
GOLD_LOG = _s(("seq", IntegerType()), ("run_id", StringType()), ("buckets", IntegerType()),
              ("table_name", StringType()), ("part", StringType()), ("folder", StringType()))

# What a gold run changed.
GOLD_CHANGES = _s(("table_name", StringType()), ("row_key", StringType()), ("change", StringType()),
                  ("new_values", StringType()))

# Which folder holds the silver rows of each compacted date, and which micro-batches those contain.
SILVER_LOG = _s(("seq", IntegerType()), ("event_date", StringType()), ("batch_id", StringType()),
                ("folder", StringType()))

# KPIs before they are merged over admission dates, and the gold run up to which they are refreshed.
KPI_PARTIALS = _s(("admission_date", DateType()), ("has_patient", BooleanType()), ("gender", StringType()),
                  ("has_department", BooleanType()), ("department", StringType()), ("stays", LongType()),
                  ("open", LongType()), ("in_bed", LongType()), ("closed", LongType()), ("hours", DoubleType()),
                  ("long_stays", LongType()), ("beds", BinaryType()), ("long_patients", BinaryType()))
KPI_REFRESHED = _s(("seq", IntegerType()))

WARD_CAPACITY = _s(("ward_id", LongType()), ("hospital_id", IntegerType()),
                   ("department", StringType()), ("ward_name", StringType()),
                   ("first_bed", IntegerType()), ("beds", IntegerType()),
                   ("opened_on", DateType()))

# Gold table names and their schemas, as the gold job stores them.
GOLD_TABLES = {
    "dim_patient": DIM_PATIENT,
    "dim_department": DIM_DEPARTMENT,
    "fact_patient_flow": FACT,
    "open_sessions": OPEN_SESSIONS,
    "bed_state": BED_STATE,
    "patient_department_state": LOCATION,
    "control": CONTROL,
}

# Seed tables a deployment starts from, keyed by the gold table they fill.
SEED_TABLES = {
    "dim_patient": "seed_dim_patient",
    "dim_department": "seed_dim_department",
    "fact_patient_flow": "seed_fact_patient_flow",
    "open_sessions": "seed_open_sessions",
    "bed_state": "seed_bed_state",
    "patient_department_state": "seed_patient_location",
    "control": "seed_control",
}
