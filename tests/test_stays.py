"""Stays by patient and bed against a plain replay of the events, one at a time."""

import datetime as dt
import os
import random

import pytest

from tests.support import data_root
from wardflow import jobs
from wardflow.plans.stays import stays_by_patient_and_bed
from wardflow.schemas import OPEN_SESSIONS, SILVER


def replayed(silver_rows, sessions) -> list[tuple]:
    events = sorted((r.activity_time, r.activity_type == "Admission", r.patient_id, r.bed_id) for r in silver_rows
                    if r.patient_id is not None and r.bed_id is not None and r.activity_type in ("Admission", "Discharge"))
    stays = [[p, b, since, None] for p, b, since in sessions]
    current = list(stays)
    for time, admission, patient, bed in events:
        if not admission:
            for stay in [s for s in current if s[:2] == [patient, bed] and s[2] <= time]:
                stay[3] = time
                current.remove(stay)
        elif not any(s[0] == patient or s[1] == bed for s in current):
            current.append([patient, bed, time, None])
            stays.append(current[-1])
    return sorted(map(tuple, stays), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_feeds(spark, seed):
    """Few patients, beds and times, so that conflicts run in long chains."""
    r = random.Random(seed)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(300))
    events = {(f"p{r.randrange(5)}", f"b{r.randrange(4)}", r.choice(["Admission", "Admission", "Discharge", "Transfer"]), at()) for _ in range(400)}
    silver = spark.createDataFrame([(p, "Male", 1, "ICU", 1, b, kind, t, False, False) for p, b, kind, t in events] + [(None, "Male", 1, None, None, "b1", "Admission", at(), False, False)], SILVER)
    sessions = spark.createDataFrame([("p1", "b1", dt.datetime(2024, 1, 1, 5)), ("p1", "b2", dt.datetime(2023, 12, 1)), ("p2", "b2", dt.datetime(2023, 12, 2))], OPEN_SESSIONS)
    got = sorted(map(tuple, stays_by_patient_and_bed(silver, sessions).collect()), key=str)
    assert got == replayed(silver.collect(), map(tuple, sessions.collect())) and len(got) > 10


def test_the_whole_feed(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sessions = jobs.load(spark, folder, "seed_open_sessions", OPEN_SESSIONS).collect()
    got = sorted(map(tuple, jobs.stays_by_patient_and_bed(spark, folder).collect()), key=str)
    assert got == replayed(jobs.silver_frame(spark, folder).collect(), map(tuple, sessions))
