"""The profile of payload fields, on payloads made up for the test."""

import datetime as dt

from wardflow.plans.silver import payload_field_profile


def test_fields_are_listed_by_name_and_type(spark):
    texts = ['{"age": 5, "Age": "x", "new": [1], "bed_id": null}', '{"age": "5", "new": {"a": 1}, "bed_id": "B", "ok": true}', '{"age": 7.5, "n\\u0061me ": ""}',
             '{"age": 1} {"age": 2}', "[1]", "", "{}", '{"twice": 1, "twice": 2}']
    rows = [(t.encode(), dt.datetime(2025, 1, 1 + i, tzinfo=dt.timezone.utc)) for i, t in enumerate(texts)] + [(None, None)]
    found = payload_field_profile(spark.createDataFrame(rows, "value binary, timestamp timestamp"))
    assert {(r.field, r.json_type): (r.records, r.first_seen.day, r.last_seen.day, r.expected) for r in found.collect()} == {
        ("age", "number"): (2, 1, 3, True), ("age", "string"): (1, 2, 2, False), ("Age", "string"): (1, 1, 1, False),
        ("new", "array"): (1, 1, 1, False), ("new", "object"): (1, 2, 2, False), ("bed_id", "null"): (1, 1, 1, False),
        ("bed_id", "string"): (1, 2, 2, True), ("ok", "boolean"): (1, 2, 2, False), ("name ", "string"): (1, 3, 3, False),
        ("twice", "number"): (1, 8, 8, False)}
