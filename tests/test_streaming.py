"""Silver stream lateness, deduplication and restart on small made-up records."""

import datetime as dt
import json
from wardflow.schemas import TOPIC_RECORD

BROKER = dt.datetime(2024, 1, 2, 0, 0)


def batch_file(spark, folder, batch, rows):
    """One source file of made-up records (key, hh:mm)."""
    recs = []
    for i, (key, hhmm) in enumerate(rows):
        value = json.dumps({"patient_id": key, "bed_id": "B", "activity_type": "Admission",
                            "activity_time": f"2024-01-01T{hhmm}:00+00:00"}).encode()
        recs.append((None, value, "t", 0, batch * 100 + i, BROKER + dt.timedelta(minutes=batch), 0))
    spark.createDataFrame(recs, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


BATCHES = [
    [("a", "10:00"), ("a", "10:00")],
    [("b", "12:00")],
    [("late1", "11:00"), ("a", "10:00")],
    [("late2", "11:00"), ("edge", "11:50"), ("ok", "11:51")],
]


def test_stays_of_micro_batches_equal_those_of_all_events(spark, workdir):
    """Made-up events in three micro-batches, the second run twice; one bed's first occupant came later than the events."""
    from wardflow.plans.capacity import stays_in_event_order
    from wardflow.schemas import BED_STATE
    from wardflow.streaming import beds
    minute = lambda m: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m)
    columns = "patient_id string, bed_id string, activity_type string, activity_time timestamp"
    batches = [[("p", "a", "Admission", minute(20)), ("q", "a", "Admission", minute(12)), ("x", "b", "Discharge", minute(1))],
               [("q", "a", "Discharge", minute(15)), ("r", "a", "Admission", minute(16)), ("y", "b", "Admission", minute(40))],
               [("r", "a", "Discharge", minute(41)), ("z", "late", "Admission", minute(42)), ("w", "late", "Discharge", minute(43))]]
    occupied = spark.createDataFrame([("b", "x", minute(0)), ("late", "w", minute(9999)), ("still", "v", minute(0))], BED_STATE)
    beds.write_initial_occupants(occupied, workdir)
    for batch_id in (0, 1, 1, 2):
        beds.apply_micro_batch(spark.createDataFrame(batches[batch_id], columns), batch_id, workdir)
    expected = stays_in_event_order(spark.createDataFrame(sum(batches, []), columns), occupied)
    got = beds.read_stays(spark, workdir)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    # a stay that the watermark has passed is written once; the newest events wait
    assert spark.read.parquet(f"{workdir}/stays/batch=1").where("discharge_time IS NOT NULL").count() == 1
