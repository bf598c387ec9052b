"""The star rebuilt from all silver events in event order, whatever batches they came in.

A daily gold run judges a whole batch against the state before it and links stays to what it knows at its end. A rebuild links each stay to
the patient version and the department that were true when the patient was admitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import change_hash, department_key, fact_key, hash_key
from wardflow.operators.as_of import as_of
from wardflow.operators.select import first_by
from wardflow.plans.capacity import rebuilt_stays
from wardflow.schemas import DIM_DEPARTMENT, DIM_PATIENT


def patient_versions(silver: DataFrame) -> DataFrame:
    """Type-2 patient versions in event time: one starts wherever gender or age differs from the patient's event before.

    Of events at the same time only the smallest (gender, age) counts, nulls first.
    """
    seen = (silver.where("patient_id IS NOT NULL").groupBy("patient_id", "activity_time").agg(F.min(F.struct("gender", "age")).alias("is")))
    by_time = Window.partitionBy("patient_id").orderBy("activity_time")
    changed = ~F.col("is").eqNullSafe(F.col("before")) | F.col("first")
    starts = seen.select("*", F.lag("is").over(by_time).alias("before"), (F.row_number().over(by_time) == 1).alias("first")).where(changed)
    ends = starts.select("patient_id", "is.gender", "is.age", F.col("activity_time").alias("effective_from"), F.lead("activity_time").over(by_time).alias("effective_to"))
    return ends.select("*", F.col("effective_to").isNull().alias("is_current"), change_hash("gender", "age").alias("_hash"),
                       hash_key("patient_id", "effective_from").alias("surrogate_key")).select(*DIM_PATIENT.fieldNames())


def departments(silver: DataFrame) -> DataFrame:
    """Every (department, hospital) pair of the events."""
    return silver.where("patient_id IS NOT NULL").select("department", "hospital_id").distinct().withColumn("surrogate_key", department_key()).select(*DIM_DEPARTMENT.fieldNames())


def facts_in_event_order(silver: DataFrame, bed_state: DataFrame, versions: DataFrame) -> DataFrame:
    """One fact per stay that an admission opened. If a patient is admitted to several beds at once, the lowest one counts."""
    opened = rebuilt_stays(silver, bed_state).where("NOT initial").drop("initial")
    stays = first_by(opened, ["patient_id", "admission_time"], [F.col("bed_id")])
    events = silver.where("activity_type = 'Admission'").select("patient_id", "bed_id", F.col("activity_time").alias("admission_time"), department_key().alias("department_sk"))
    linked = as_of(stays.join(events, ["patient_id", "bed_id", "admission_time"]), "admission_time", versions, "effective_from", "patient_id", "surrogate_key", "patient_sk")
    hours = (F.unix_seconds("discharge_time") - F.unix_seconds("admission_time")) / F.lit(3600.0)
    return linked.select(fact_key().alias("fact_key"), "patient_sk", "department_sk", "admission_time", "discharge_time", F.to_date("admission_time").alias("admission_date"),
                         hours.alias("length_of_stay_hours"), F.col("discharge_time").isNull().alias("is_currently_admitted"), "bed_id")
