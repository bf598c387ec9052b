"""Invariants of a gold run over the small table folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.support import data_root
from wardflow import jobs
from wardflow.plans.gold_run import run_gold


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def after_run(spark, folder):
    store = jobs.seeded_store(spark, folder, "props")
    sv = jobs.written_silver(spark, folder)
    first = run_gold(spark, store.root, sv, jobs.RUN_CLOCK)
    second = run_gold(spark, store.root, sv, jobs.RUN_CLOCK)
    return store, sv, first, second


def test_fact_keys_unique_and_stays_non_negative(after_run):
    store = after_run[0]
    facts = store.facts()
    assert facts.count() == facts.select("fact_key").distinct().count()
    assert facts.filter(F.col("length_of_stay_hours") < 0).count() == 0


def test_one_current_version_per_batch_patient(after_run, spark, folder):
    store = after_run[0]
    batch_patients = jobs.read_increment(spark, folder).select("patient_id").distinct()
    current = (store.read("dim_patient").filter("is_current")
               .join(batch_patients, "patient_id", "left_semi")
               .groupBy("patient_id").agg(F.count_distinct("surrogate_key").alias("n")))
    assert current.filter(F.col("n") != 1).count() == 0
    assert current.count() == batch_patients.count()


def test_new_open_facts_have_open_sessions(after_run):
    store = after_run[0]
    now = F.lit(jobs.RUN_CLOCK).cast("timestamp")
    new_open = store.facts().filter(F.col("is_currently_admitted") & (F.col("event_ingestion_time") == now))
    sessions = store.read("open_sessions").select(
        F.sha2(F.concat_ws("||", "patient_id", F.col("admission_time").cast("string")), 256).alias("fact_key"))
    assert new_open.join(sessions, "fact_key", "left_anti").count() == 0


def test_rerun_is_empty(after_run):
    assert after_run[2].status == "published" and after_run[3].status == "empty"


def test_one_day_replay_equals_incremental_run(spark, folder, after_run):
    start = jobs.REPLAY_START + dt.timedelta(days=60)
    replayed = jobs.gold_daily_replay(spark, folder, start=start, days=1)
    assert sorted(replayed.collect()) == sorted(after_run[0].facts().collect())
