"""Readmissions with overlapping stays, and fault donors without an id."""

import datetime as dt

import pytest

from wardflow.plans import kpis, replay
from wardflow.schemas import DIM_DEPARTMENT, DIM_PATIENT, FACT, SILVER


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_readmission_looks_past_overlapping_stays(spark):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    stays = [(1, 10), (5, 6), (12, 13), (20, 20)]
    fact = frame(spark, FACT, [{"fact_key": str(k), "patient_sk": "s", "department_sk": "d", "admission_time": day(a), "discharge_time": day(b)}
                               for k, (a, b) in enumerate(stays)])
    row = kpis.readmissions(fact, frame(spark, DIM_PATIENT, [{"surrogate_key": "s", "patient_id": "p"}]),
                            frame(spark, DIM_DEPARTMENT, [{"surrogate_key": "d", "department": "ICU"}])).first()
    # the last stay has no length and no later admission
    assert (row.index_stays, row.readmissions) == (4, 3)


def test_a_donor_without_id_gives_none(spark):
    rows = [{"patient_id": None if i == 119 else f"p{i}", "bed_id": f"b{i}", "hospital_id": 1, "activity_type": "Admission"} for i in range(121)]
    events = frame(spark, SILVER, rows).selectExpr("*", "cast(substring(bed_id, 2) as bigint) as id")
    got = {r.id: r.patient_id for r in replay.inject_faults(events, "id").collect()}
    assert got[120] is None and got[118] == "p118"


def test_missing_input_is_an_error(spark, workdir):
    from wardflow import jobs
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.free_beds(spark, workdir).collect()
