"""Compacted silver, promoted payload fields, refreshed KPIs and the change feed. All rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.support import assert_same, data_root, duck
from wardflow import jobs
from wardflow.plans import payload_fields, silver_sql

CLOCK = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def test_promoted_fields(spark):
    event = {"patient_id": "P", "bed_id": "B", "activity_type": "Admission", "activity_time": "2025-04-01T10:00:00"}
    texts = ['"schema_version": 2, "source": "a\\"é", "note": "n", "extra": [1]', '"schema_version": 2.0, "source": 5, "note": null', '"schema_version": 1e3, "Source": "x"',
             '"schema_version": 9223372036854775808', '"schema_version": "3"', '"schema_version": -9223372036854775808']
    rows = [((json.dumps(event | {"patient_id": str(i)})[:-1] + ", " + t + "}").encode(), 0, i, CLOCK) for i, t in enumerate(texts)] + [(b"junk", 0, 99, CLOCK)]
    kept = payload_fields.clean_with_other_fields(spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp"), CLOCK)
    fields = {"schema_version": LongType(), "source": StringType(), "note": StringType()}
    once = payload_fields.promote(kept, fields)
    shown = lambda df: sorted(((r.patient_id, r.schema_version, r.source, r.note, sorted(r.others or [])) for r in df.withColumn("others", F.map_keys("other_fields")).drop("other_fields").collect()), key=str)
    assert shown(once) == sorted([("0", 2, 'a"é', "n", ["extra"]), ("1", None, None, None, ["note", "schema_version", "source"]), ("2", None, None, None, ["Source", "schema_version"]),
                                  ("3", None, None, None, ["schema_version"]), ("4", None, None, None, ["schema_version"]), ("5", -2**63, None, None, []), (None, None, None, None, [])], key=str)
    assert shown(payload_fields.promote(once, fields)) == shown(once)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_promotion_keeps_silver(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(jobs.silver_promote_fields(spark, path).drop(*jobs.PROMOTED), duck(path), silver_sql.SILVER_CLEAN_BATCH_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_kpis_equal_a_recount(spark, folder):
    path = os.path.join(data_root(), folder)
    got, want = ({r[:4]: r[4] for r in job(spark, path).collect()} for job in (jobs.kpi_refresh_touched_dates, jobs.dashboard_after_gold_run))
    assert got.keys() == want.keys()
    for key, value in want.items():
        distinct = key[0] in ("vw_bed_occupancy", "vw_bed_turnover_rate", "vw_overstay_patients")
        assert got[key] == (value if value is None else pytest.approx(value, rel=0.05 if distinct else 1e-9)), key
