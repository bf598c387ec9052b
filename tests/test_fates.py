"""Record fates against the queries of the single steps."""

import os
from collections import Counter

import pytest

from tests.support import data_root
from wardflow import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fates_add_up(spark, folder):
    source = os.path.join(data_root(), folder)
    rows, steps = jobs.record_fates(spark, source).collect(), jobs.RunSteps(spark, source)
    records = jobs.records(spark, source).select("partition", "offset").collect()
    assert Counter({(r.partition, r.offset): r.copies for r in rows}) == Counter((r.partition, r.offset) for r in records) and len(rows) == len(set(records))
    fates = Counter(r.fate for r in rows)
    batch = steps.batch()
    ends = {(r.patient_id, r.bed_id, r.discharge_time) for r in steps.matches().collect()}
    assert fates["admitted"] == steps.valid().count() and fates["rejected"] == steps.rejected().count()
    assert fates["closed_stay"] == len(ends) and fates["orphan"] == steps.orphans().count()
    assert fates["other"] == batch.where("activity_type IS NULL OR activity_type NOT IN ('Admission', 'Discharge')").count()
    assert fates["unusable"] == jobs.unparseable_records(spark, source).select("partition", "offset").distinct().count()
    assert fates["before_mark"] + batch.count() == jobs.silver_frame(spark, source).where("patient_id IS NOT NULL").count()
