"""Cleaning rules on small hand-made topic records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wardflow.plans import silver
from wardflow.schemas import TOPIC_RECORD

CLOCK = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def records(spark, payloads):
    """Topic records with made-up payloads, one per second."""
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, bytes) else (p if isinstance(p, str) else json.dumps(p)).encode()
        rows.append((None, value, "t", 0, i, dt.datetime(2024, 1, 30, 0, 0, i), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def event(**kw):
    base = {"patient_id": "p", "gender": "Male", "age": 40, "department": "ICU", "hospital_id": 1,
            "bed_id": "H01-ICU-B001", "activity_type": "Admission",
            "activity_time": "2024-01-01T10:00:00.000000+00:00"}
    base.update(kw)
    return base


def clean(spark, payloads):
    return silver.clean_records(records(spark, payloads), CLOCK).orderBy("patient_id").collect()


def test_only_one_whole_object_is_an_event(spark):
    good = json.dumps(event(patient_id="a"))
    # made-up broken payloads: trailing text, two objects, single quotes, no object
    bad = [good + " x", good + good, good + ", " + good, good.replace('"', "'"), "[" + good + "]", "7", "",
           good + "] x", good + "][" + good, good + '] trailing "', good + ',{"_end_of_text":"0"}', good + ',{"_end_of_text":"0"}] ']
    rows = records(spark, [good, *bad])
    assert [r.patient_id for r in clean(spark, [good, *bad])] == [None, "a"]
    assert silver.unparseable_records(rows).count() == len(bad)


def test_incomplete_times_become_the_clock(spark):
    rows = clean(spark, [event(patient_id=k, activity_time=v) for k, v in {"a": "10:30", "b": "2024", "c": "2024-01-02"}.items()])
    assert {r.activity_time.replace(tzinfo=dt.timezone.utc) for r in rows} == {CLOCK}


def test_gender_spellings(spark):
    cases = {"a": "m", "b": "MALE", "c": "f", "d": "Female", "e": None, "f": "", "g": "x", "h": " M"}
    rows = clean(spark, [event(patient_id=k, gender=v) for k, v in cases.items()])
    got = {r.patient_id: (r.gender, r.unknown_gender) for r in rows}
    assert got == {"a": ("Male", False), "b": ("Male", False), "c": ("Female", False),
                   "d": ("Female", False), "e": ("Unknown", True), "f": ("Unknown", True),
                   "g": ("Unknown", True), "h": ("Unknown", True)}


def test_age_flags(spark):
    ages = {"a": -5, "b": 0, "c": 111, "d": 150, "e": 1, "f": 110}
    rows = clean(spark, [event(patient_id=k, age=v) for k, v in ages.items()]
                 + [event(patient_id="g", age="7"), {k: v for k, v in event(patient_id="h").items() if k != "age"}])
    got = {r.patient_id: (r.age, r.invalid_age) for r in rows}
    assert got == {"a": (-5, True), "b": (0, True), "c": (111, True), "d": (150, True),
                   "e": (1, False), "f": (110, False), "g": (None, None), "h": (None, None)}


def test_times_are_repaired(spark):
    rows = clean(spark, [
        event(patient_id="a", activity_time="2024-01-01T10:00:00.120000+02:00"),
        event(patient_id="b", activity_time=None),
        event(patient_id="c", activity_time="junk"),
        event(patient_id="d", activity_time="2024-03-01T00:00:00+00:00"),
    ])
    got = {r.patient_id: r.activity_time for r in rows}
    assert got["a"] == dt.datetime(2024, 1, 1, 8, 0, 0, 120000)
    assert got["b"] == got["c"] == got["d"] == CLOCK.replace(tzinfo=None)


def test_malformed_payload_gives_one_null_row(spark):
    # Made-up broken payloads: truncated JSON and bytes that are not UTF-8.
    rows = clean(spark, ["{oops", b"\xff\xfe{"])
    assert len(rows) == 1
    r = rows[0]
    assert r.patient_id is None and r.gender == "Unknown" and r.activity_time == CLOCK.replace(tzinfo=None)


def test_extra_field_ignored_and_duplicates_collapse(spark):
    e = event(note="made-up free text")
    rows = clean(spark, [e, event(), event()])
    assert len(rows) == 1


def test_earliest_record_survives(spark):
    df = records(spark, [event(age=30), event(age=31)])
    out = silver.clean_records(df, CLOCK).collect()
    assert [r.age for r in out] == [30]


def test_unparseable_records_keep_position(spark):
    df = records(spark, [event(), "{oops", b"\xff", json.dumps({"patient_id": None}), "[1]"])
    got = silver.unparseable_records(df).orderBy("offset").collect()
    assert [r.offset for r in got] == [1, 2, 3, 4]
    assert got[1].raw_json == "�"


def test_streaming_frame_is_accepted(spark, workdir):
    records(spark, [event()]).write.parquet(f"{workdir}/in")
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{workdir}/in")
    assert silver.clean_records(stream, F.current_timestamp()).isStreaming


def test_text_field_of_another_json_type_is_null(spark):
    # Made-up payloads with a number, a boolean and an object in text fields.
    rows = clean(spark, [
        {"patient_id": 5, "bed_id": "B1", "activity_type": "Admission"},
        {"patient_id": "q", "gender": True, "department": {"x": 1}, "bed_id": ["B"], "activity_type": 1},
        {"patient_id": "r", "patient_id ": "ignored", "hospital_id": "7", "age": 40.5},
    ])
    got = {(r.patient_id, r.gender, r.department, r.bed_id, r.activity_type, r.age, r.hospital_id)
           for r in rows}
    assert (None, "Unknown", None, "B1", "Admission", None, None) in got
    assert ("q", "Unknown", None, None, None, None, None) in got
    assert ("r", "Unknown", None, None, None, None, None) in got
    quarantined = silver.unparseable_records(records(spark, [{"patient_id": 5}, {"patient_id": "ok"}]))
    assert [r.offset for r in quarantined.collect()] == [0]
