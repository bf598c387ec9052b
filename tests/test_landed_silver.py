"""Silver follows the landed table, and a run without new records writes nothing. The payloads are made up for the test."""

import datetime as dt
import glob
import json

from wardflow.schemas import SILVER
from wardflow.sources.tables import read_table
from wardflow.streaming.landed import clean_new_landings, land_records

CLOCK = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _records(spark, *rows):
    columns = "value binary, partition int, offset long, timestamp timestamp"
    return spark.createDataFrame([(json.dumps(event).encode(), 0, offset, CLOCK) for offset, event in rows], columns)


def test_each_run_adds_only_new_keys(spark, workdir):
    bronze, silver = f"{workdir}/bronze", f"{workdir}/silver"
    event = {"patient_id": "P1", "bed_id": None, "activity_type": "Admission", "activity_time": "2025-04-01T10:00:00"}
    land_records(_records(spark, (1, event | {"age": 30})), bronze)
    clean_new_landings(spark, bronze, silver, CLOCK)
    land_records(_records(spark, (2, event | {"age": 99}), (3, event | {"patient_id": "P2"})), bronze)
    clean_new_landings(spark, bronze, silver, CLOCK)
    files = glob.glob(f"{silver}/**/*.parquet", recursive=True)
    land_records(_records(spark, (4, event | {"age": 50})), bronze)
    clean_new_landings(spark, bronze, silver, CLOCK)
    clean_new_landings(spark, bronze, silver, CLOCK)
    assert glob.glob(f"{silver}/**/*.parquet", recursive=True) == files
    assert {(r.patient_id, r.age) for r in read_table(spark, silver, SILVER, infer=False).collect()} == {("P1", 30), ("P2", None)}
