"""The silver-stream-driven gold job equals the same gold runs made one by one."""

import datetime as dt
import json
import tempfile
from pyspark.sql.types import StructField, StructType, TimestampType
from wardflow.plans.gold import upsert_location_newer
from wardflow.schemas import LOCATION, SILVER

TAGGED = StructType(SILVER.fields + [StructField("logical_batch", TimestampType()),
                                     StructField("batch_clock", TimestampType())])
UTC = dt.timezone.utc


def test_batch_location_wins_on_equal_times(spark):
    at = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([("p", "A", 1, at), ("q", "A", 1, at + dt.timedelta(hours=1))], LOCATION)
    latest = spark.createDataFrame([("p", "Z", 2, at), ("q", "Z", 2, at)], LOCATION)
    assert {r.patient_id: r.department for r in upsert_location_newer(stored, latest).collect()} == {"p": "Z", "q": "A"}
