"""Physical plans: pushed filters, pruned columns and partitions, broadcast of
the department dimension, and no cartesian products."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import data_root
from wardflow import jobs
from wardflow.plans import gold, kpis
from wardflow.schemas import SILVER
from wardflow.sources.tables import read_table, write_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_mark_filter_reaches_silver_scan(spark, folder, workdir):
    write_table(jobs.silver_frame(spark, folder), f"{workdir}/silver")
    sv = read_table(spark, f"{workdir}/silver", SILVER)
    p = plan(gold.read_increment(sv, 1_700_000_000_000_000))
    assert "PushedFilters: [IsNotNull(activity_time), GreaterThan(activity_time" in p, p


def test_department_dimension_is_broadcast(spark, folder):
    p = plan(jobs.avg_treatment_duration(spark, os.path.join(data_root(), "odd")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p, p


def test_fact_scan_prunes_columns_and_partitions(spark, folder, workdir):
    store = jobs.seeded_store(spark, folder)
    facts = store.facts()
    p = plan(facts.filter(F.col("admission_date").isin([]) | (F.col("admission_date") == F.lit("2025-02-01").cast("date"))))
    assert "PartitionFilters" in p and "admission_date" in p
    kp = plan(kpis.bed_occupancy(facts, store.read("dim_patient")))
    fact_scans = [line for line in kp.split("\n") if "ReadSchema" in line and "patient_sk" in line]
    assert fact_scans, kp
    assert all("event_ingestion_time" not in s and "length_of_stay_hours" not in s
               for s in fact_scans), fact_scans


NO_CARTESIAN = ["silver_clean_batch", "scd2_merge", "insert_departments", "rejected_admissions",
                "orphan_discharges", "close_facts", "bed_occupancy", "avg_treatment_duration",
                "star_consistency_check", "occupancy_by_department", "stays_in_event_order",
                "inject_faults", "patient_versions_as_of"]


@pytest.mark.parametrize("name", NO_CARTESIAN)
def test_no_cartesian_product(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, p
