"""What a gold run shuffles and writes: each value once, and large state tables without a shuffle of their own."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardflow.functions.keys import change_hash, fact_key
from wardflow.operators.scd2 import scd2_merge
from wardflow.operators.select import latest_per_key
from wardflow.plans import kpi_store, kpis, silver
from wardflow.plans.gold import close_facts, current_patient_keys, insert_facts, merge_facts
from wardflow.schemas import DIM_DEPARTMENT, DIM_PATIENT, FACT

AT = dt.datetime(2025, 3, 1)


def exchanged(df) -> str:
    """The aggregate before the shuffle, as planned."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Joins planned as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> int:
    return exchanged(df).count("Exchange hashpartitioning")


def versions(spark, rows):
    """Patient versions from (patient_id, gender, age, is_current, surrogate_key), with their hashes."""
    df = spark.createDataFrame(rows, "patient_id string, gender string, age int, is_current boolean, surrogate_key string")
    return df.withColumns({"effective_from": F.lit(AT), "effective_to": F.lit(None).cast("timestamp"), "_hash": change_hash("gender", "age")}).select(*DIM_PATIENT.names)


def test_versions_and_batch_meet_in_one_shuffle(spark, large_tables):
    dim = versions(spark, [("same", "F", 1, True, "a"), ("moved", "F", 2, True, "b"), ("moved", "F", 2, True, "b"), ("moved", "M", 3, False, "c"),
                           ("absent", "M", 4, True, "d"), (None, "M", 5, True, "e"), ("open", "M", None, None, "f")])
    batch = spark.createDataFrame([("same", "F", 1), ("moved", "M", 3), ("new", "M", None), (None, "M", 5), ("open", "M", None)], "patient_id string, gender string, age int")
    merged = scd2_merge(dim, batch, "patient_id", ["gender", "age"], F.lit(AT + dt.timedelta(days=1)))
    assert shuffles(merged) == 1
    old = lambda r: r.surrogate_key if len(r.surrogate_key) == 1 else "new"
    got = sorted(((r.patient_id, r.age, r.is_current, r.effective_to is not None, old(r)) for r in merged.collect()), key=str)
    assert got == sorted([("same", 1, True, False, "a"), ("moved", 2, False, True, "b"), ("moved", 2, False, True, "b"), ("moved", 3, False, False, "c"), ("moved", 3, True, False, "new"),
                          ("absent", 4, True, False, "d"), (None, 5, True, False, "e"), (None, 5, True, False, "new"), ("new", None, True, False, "new"),
                          ("open", None, None, False, "f"), ("open", None, True, False, "new")], key=str)


def test_versions_are_shuffled_once_for_the_kpis(spark, large_tables):
    dim = versions(spark, [("p", "F", 1, True, "a"), ("p", "F", 1, True, "a")])
    fact = spark.createDataFrame([("k", "a", "d", AT, None, AT.date(), None, True, "b", AT)], FACT)
    joined = kpis.joined_facts(fact, dim)
    assert joined.count() == 1 and shuffles(joined) == 2


def test_partial_kpis_shuffle_versions_once(spark, large_tables):
    dim = versions(spark, [("p", "F", 1, True, "a"), ("p", "F", 1, True, "a")])
    fact = spark.createDataFrame([("k", "a", "d", AT, None, AT.date(), None, True, "b", AT)], FACT)
    partials = kpi_store.partial_results(fact, dim, spark.createDataFrame([("d", "ICU", 1)], DIM_DEPARTMENT))
    assert exchanged(partials).count("Exchange hashpartitioning(patient_sk") == 2
    assert [(r.gender, r.department, r.stays) for r in partials.collect()] == [("F", "ICU", 1)]


def test_record_positions_end_with_the_choice_of_a_record(spark):
    rows = [("p", "b", "Admission", AT, AT, 0, at, gender) for at, gender in ((2, "M"), (1, "F"))]
    df = spark.createDataFrame(rows, "patient_id string, bed_id string, activity_type string, activity_time timestamp, timestamp timestamp, partition int, offset long, gender string")
    assert [r.asDict() for r in silver.dedup_earliest(df).collect()] == [{"patient_id": "p", "bed_id": "b", "activity_type": "Admission", "activity_time": AT, "gender": "F"}]


def test_latest_row_is_not_shuffled_beside_its_order(spark):
    rows = [("p", AT, "b", 1), ("p", AT, "a", 2), ("p", AT - dt.timedelta(hours=1), "A", 3), ("q", None, None, 4), ("q", AT, "z", 5)]
    df = spark.createDataFrame(rows, "k string, at timestamp, tie string, other int")
    latest = latest_per_key(df, ["k"], "at", ["tie"])
    assert latest.columns == df.columns
    # an unknown time sorts first
    assert sorted(map(tuple, latest.collect())) == [("p", AT, "a", 2), ("q", None, None, 4)]
    assert "min_by" not in exchanged(latest)


def test_latest_of_several_current_versions(spark):
    later = AT + dt.timedelta(days=1)
    rows = [("p", "F", 1, AT, None, True, "h", "z"), ("p", "F", 2, later, None, True, "h", "b"), ("p", "F", 2, later, None, True, "h", "c"), ("p", "F", 3, later, AT, False, "h", "d")]
    keys = current_patient_keys(spark.createDataFrame(rows, DIM_PATIENT))
    assert [tuple(r) for r in keys.collect()] == [("p", "c")]
    assert "max_by" not in exchanged(keys)


def test_facts_are_inserted_closed_and_gathered_in_one_shuffle(spark, large_tables):
    now, day = AT + dt.timedelta(days=9), dt.timedelta(days=1)
    stay = lambda patient, at, end=None, bed="b": (patient, at, end, bed)
    stored = [stay("open", AT), stay("closing", AT), stay("closed", AT, AT + day), stay("twice", AT), stay("twice", AT)]
    new = [stay("open", AT, bed="other"), stay("new", AT + day), stay("short", AT + day)]
    matches = spark.createDataFrame([("closing", "b", AT, AT + day), ("closing", "c", AT, AT + 2 * day), ("short", "b", AT + day, AT + 2 * day), ("twice", "b", AT, AT + day), ("absent", "b", AT, AT + day)],
                                    "patient_id string, bed_id string, admission_time timestamp, discharge_time timestamp")

    def facts(rows):
        df = spark.createDataFrame(rows, "patient_id string, admission_time timestamp, discharge_time timestamp, bed_id string")
        known = {"fact_key": fact_key(), "admission_date": F.to_date("admission_time"), "is_currently_admitted": F.col("discharge_time").isNull(), "event_ingestion_time": F.lit(AT)}
        return df.select(*[known[f.name].alias(f.name) if f.name in known else F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT])

    expected = close_facts(insert_facts(facts(stored), facts(new)), matches, F.lit(now))
    for shares in (1, 3):
        merged = merge_facts(facts(stored), facts(new), matches, F.lit(now), shares)
        assert shuffles(merged) == 1
        assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
