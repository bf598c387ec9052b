"""Bronze landing and silver cleaning as DataFrame transforms.

The silver chain parses the payload once, repairs the event time against a
clock, keeps one row per event key and flags, never drops, bad values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from wardflow.functions import cleaning
from wardflow.operators.select import first_by
from wardflow.schemas import EVENT_JSON, SILVER

# Columns that identify one event for deduplication.
EVENT_KEY = ["patient_id", "bed_id", "activity_type", "activity_time"]
# Order of topic records; the earliest record of a duplicate group survives.
RECORD_ORDER = ["timestamp", "partition", "offset"]
# Source position kept next to parsed fields until deduplication.
POSITION = ["timestamp", "partition", "offset"]


def as_clock(clock: Column | dt.datetime | str) -> Column:
    if isinstance(clock, Column):
        return clock
    if isinstance(clock, str):
        return F.to_timestamp(F.lit(clock))
    return F.lit(clock).cast("timestamp")


def bronze_rows(records: DataFrame) -> DataFrame:
    """Raw JSON text of each topic record; all other columns dropped."""
    return cleaning.decode_payload(records).select("raw_json")


def parsed_records(records: DataFrame, clock: Column, extra: list[str] | None = None) -> DataFrame:
    """Decode, parse and repair the time of each record, keeping its position."""
    return parsed_payloads(cleaning.decode_payload(records), clock, extra)


def parsed_payloads(landed: DataFrame, clock: Column, extra: list[str] | None = None) -> DataFrame:
    """As parsed_records, for records whose payload is already the text raw_json."""
    df = cleaning.parse_events(landed, keep=POSITION + (extra or []))
    df = cleaning.parse_event_time(df)
    return cleaning.clamp_event_time(df, clock)


def dedup_earliest(df: DataFrame) -> DataFrame:
    """One row per event key, nulls equal: the earliest topic record, without its position."""
    return first_by(df, EVENT_KEY, [F.col(c) for c in RECORD_ORDER], drop=POSITION)


def normalize_and_flag(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalise gender, add both flags, and conform to the silver schema,
    followed by any ``keep`` columns."""
    df = cleaning.normalize_gender(df)
    df = cleaning.flag_unknown_gender(df)
    df = cleaning.flag_invalid_age(df)
    return cleaning.conform_schema(df, SILVER, keep=keep)


def clean_records(records: DataFrame, clock: Column | dt.datetime | str) -> DataFrame:
    """Topic records -> silver rows for one batch with the given cleaning clock."""
    return clean_landed(cleaning.decode_payload(records), clock)


def clean_landed(landed: DataFrame, clock: Column | dt.datetime | str) -> DataFrame:
    """As clean_records, for records whose payload is already the text raw_json."""
    return normalize_and_flag(dedup_earliest(parsed_payloads(landed, as_clock(clock))))


PATIENT_FIELD = StructType([StructField("patient_id", VariantType())])


def unparseable_records(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object with a string patient_id."""
    df = cleaning.decode_payload(records)
    parsed = df.withColumn("_p", cleaning.json_object(F.col("raw_json"), PATIENT_FIELD))
    pid = cleaning.typed_field("_p.patient_id", StringType())
    return parsed.filter(pid.isNull()).select("partition", "offset", "timestamp", "raw_json")


def quality_flag_summary(silver: DataFrame, clock: Column | dt.datetime | str) -> DataFrame:
    """Silver rows and quality flags per hospital (null is its own group)."""
    c = as_clock(clock)
    return silver.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("unknown_gender"), 1)).alias("unknown_gender_rows"),
        F.count(F.when(F.col("invalid_age"), 1)).alias("invalid_age_rows"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("missing_age_rows"),
        F.count(F.when(F.col("activity_time") == c, 1)).alias("clamped_time_rows"))


# Start of a VARIANT's type name for each JSON type; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Which top-level fields the payloads hold, with which JSON types, in how many records and from when to when.

    Payloads that are not one JSON object are left out. `expected` marks the fields that cleaning reads, with the type it reads.
    """
    fields = cleaning.json_object(F.col("raw_json"), MapType(StringType(), VariantType()))
    kind = lambda value: F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    named = F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("field"), F.regexp_extract(kind(e["value"]), "^[A-Z]+", 0).alias("kind")))
    found = cleaning.decode_payload(records).select("timestamp", F.explode(F.array_distinct(named)).alias("f"))
    json_type = F.coalesce(*[F.when(F.col("f.kind") == k, F.lit(v)) for k, v in JSON_TYPES.items()], F.lit("number"))
    read = [F.struct(F.lit(f.name), F.lit("string" if isinstance(f.dataType, StringType) else "number")) for f in EVENT_JSON.fields]
    seen = found.select(F.col("f.field").alias("field"), json_type.alias("json_type"), "timestamp").groupBy("field", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return seen.withColumn("expected", F.struct("field", "json_type").isin(read))
