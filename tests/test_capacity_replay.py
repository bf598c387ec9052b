"""Per-bed stays against a brute-force fold, the JSON round trip of replayed
messages, and exactly-once bronze landing across a restart."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.support import data_root
from wardflow import jobs
from wardflow.plans import capacity, replay, silver
from wardflow.schemas import BED_STATE, TOPIC_RECORD


def fold(events, initial):
    """Plain-Python fold of each bed's events, as the stays rule states it."""
    stays = []
    beds = {}
    for bed, kind, t, p in events:
        beds.setdefault(bed, []).append((t, 0 if kind == "Discharge" else 1, p))
    for bed in set(beds) | set(initial):
        occupant = None
        if bed in initial:
            since, p = initial[bed]
            occupant = [bed, p, since, None]
            stays.append(occupant)
        for t, k, p in sorted(beds.get(bed, [])):
            if k == 1 and occupant is None:
                occupant = [bed, p, t, None]
                stays.append(occupant)
            elif k == 0 and occupant is not None and occupant[1] == p:
                occupant[3] = t
                occupant = None
    return Counter(tuple(s) for s in stays)


def test_stays_match_brute_force(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sv = jobs.silver_frame(spark, folder)
    bed_state = jobs.load(spark, folder, "seed_bed_state", BED_STATE)
    got = Counter(tuple(r) for r in capacity.stays_in_event_order(sv, bed_state).collect())
    events = [tuple(r) for r in sv.filter(F.col("patient_id").isNotNull() & F.col("bed_id").isNotNull()
                                          & F.col("activity_type").isin("Admission", "Discharge"))
              .select("bed_id", "activity_type", "activity_time", "patient_id").collect()]
    initial = {}
    for r in sorted(bed_state.collect(), key=lambda r: (r.occupied_since, r.patient_id)):
        initial.setdefault(r.bed_id, (r.occupied_since, r.patient_id))
    assert got == fold(events, initial)


def test_encoded_messages_parse_back(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sv = jobs.silver_frame(spark, folder)
    msgs = replay.encode_events(sv)
    records = msgs.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                          F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"),
                          F.lit(dt.datetime(2030, 1, 1)).cast("timestamp").alias("timestamp"),
                          F.lit(0).alias("timestampType"))
    back = silver.clean_records(records, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, sv.collect()))
    sample = msgs.filter(F.col("value").cast("string").contains('"patient_id"')).first()
    assert b"+00:00" in sample.value and b"." in sample.value


def test_bronze_takes_a_topic_stored_as_one_file_or_as_a_folder(spark, workdir):
    at = dt.datetime(2025, 3, 1)
    # made-up payloads
    topic = spark.createDataFrame([(None, f'{{"n": {i}}}'.encode(), "t", 0, i, at, 0) for i in range(9)], TOPIC_RECORD)
    topic.repartition(3).write.parquet(f"{workdir}/folder/adt_messages.parquet")
    spark.range(3).write.parquet(f"{workdir}/folder/other.parquet")
    os.mkdir(f"{workdir}/file")
    topic.toPandas().to_parquet(f"{workdir}/file/adt_messages.parquet", coerce_timestamps="us")
    for stored in ("folder", "file"):
        landed = jobs.bronze_ingest(spark, f"{workdir}/{stored}")
        assert sorted(r.raw_json for r in landed.collect()) == [f'{{"n": {i}}}' for i in range(9)], stored
