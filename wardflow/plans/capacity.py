"""Bed capacity: the physical bed inventory, free beds, occupancy, and
stays rebuilt strictly in event order per bed."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-bed fold runs in Python workers; ship this module's code with the
# function so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Width of the zero-padded parts of a bed id, e.g. H1004-ICU-B017.
HOSPITAL_DIGITS, BED_DIGITS, DEPARTMENT_PREFIX = 2, 3, 3

def bed_id(hospital_id, department, number) -> F.Column:
    """'H' + hospital (>= 2 digits) + '-' + first 3 letters upper-cased + '-B' + bed (>= 3 digits)."""
    return F.format_string(f"H%0{HOSPITAL_DIGITS}d-%s-B%0{BED_DIGITS}d", hospital_id,
                           F.upper(F.substring(department, 1, DEPARTMENT_PREFIX)), number)


def bed_inventory(capacity: DataFrame) -> DataFrame:
    """One row per physical bed; a ward of 0 beds gives none."""
    wards = capacity.filter(F.col("beds") > 0)
    numbers = F.explode(F.sequence(F.col("first_bed"), F.col("first_bed") + F.col("beds") - 1))
    beds = wards.select("ward_id", "hospital_id", "department", numbers.alias("_n"))
    return beds.select(bed_id(F.col("hospital_id"), F.col("department"), F.col("_n")).alias("bed_id"),
                       "hospital_id", "department", "ward_id")


def free_beds(inventory: DataFrame, bed_state: DataFrame) -> DataFrame:
    """Inventory beds with no occupation; occupied ids outside the inventory are ignored."""
    busy = bed_state.select("bed_id").distinct()
    return inventory.join(busy, "bed_id", "left_anti").select("bed_id", "hospital_id", "department")


def occupancy_by_department(capacity: DataFrame, bed_state: DataFrame) -> DataFrame:
    """Occupied inventory beds over capacity per (hospital, department)."""
    cap = capacity.groupBy("hospital_id", "department").agg(
        F.sum(F.col("beds").cast("long")).alias("capacity"))
    busy = bed_state.select("bed_id").distinct()
    occupied = (bed_inventory(capacity).join(busy, "bed_id", "left_semi")
                .groupBy("hospital_id", "department")
                .agg(F.count_distinct("bed_id").alias("occupied_beds")))
    j = cap.join(occupied, ["hospital_id", "department"], "left")
    occ = F.coalesce(F.col("occupied_beds"), F.lit(0)).cast("long")
    return j.select("hospital_id", "department", "capacity", occ.alias("occupied_beds"),
                    F.try_divide(F.lit(100.0) * occ, F.col("capacity").cast("double"))
                    .alias("occupancy_percent"))


# Event kinds in processing order at equal times: discharges before admissions.
INITIAL, DISCHARGE_KIND, ADMISSION_KIND = -1, 0, 1


def bed_events(silver: DataFrame) -> DataFrame:
    """Admissions and discharges with a patient and a bed, as (bed, kind, time, patient)."""
    t = F.col("activity_type")
    ev = silver.filter(F.col("patient_id").isNotNull() & F.col("bed_id").isNotNull()
                       & t.isin("Admission", "Discharge"))
    return ev.select("bed_id", F.when(t == "Discharge", F.lit(DISCHARGE_KIND))
                     .otherwise(F.lit(ADMISSION_KIND)).alias("kind"),
                     "activity_time", "patient_id")


def initial_occupants(bed_state: DataFrame) -> DataFrame:
    """Per bed, the occupation with the earliest (since, patient)."""
    first = (bed_state.filter(F.col("bed_id").isNotNull() & F.col("patient_id").isNotNull())
             .groupBy("bed_id")
             .agg(F.min(F.struct("occupied_since", "patient_id")).alias("_f")))
    return first.select("bed_id", F.lit(INITIAL).alias("kind"),
                        F.col("_f.occupied_since").alias("activity_time"),
                        F.col("_f.patient_id").alias("patient_id"))


FOLD_SCHEMA = "bed_id string, patient_id string, admitted long, discharged long, initial boolean"


def fold_sorted_beds(batches):
    """Fold a partition of bed events sorted by (bed, initial first, time,
    discharges first, patient): an admission takes a free bed, its occupant's
    discharge frees it, every other event is rejected.

    Arrow batches are consumed in order and the fold carries across batch
    boundaries, so memory is bounded by the batch size, not by a bed's history.
    """
    bed = occupant = since = initial = None
    for pdf in batches:
        beds, patients = pdf["bed_id"].tolist(), pdf["patient_id"].tolist()
        kinds, times = pdf["kind"].tolist(), pdf["t_us"].tolist()
        out = ([], [], [], [], [])

        def emit(b, p, a, d, i):
            out[0].append(b)
            out[1].append(p)
            out[2].append(a)
            out[3].append(d)
            out[4].append(i)

        for b, k, t, p in zip(beds, kinds, times, patients):
            if b != bed:
                if occupant is not None:
                    emit(bed, occupant, since, None, initial)
                bed, occupant, since = b, None, None
            if k == INITIAL or k == ADMISSION_KIND:
                if occupant is None:
                    occupant, since, initial = p, t, k == INITIAL
            elif occupant is not None and occupant == p:
                emit(bed, occupant, since, t, initial)
                occupant = since = None
        yield pd.DataFrame({"bed_id": out[0], "patient_id": out[1],
                            "admitted": pd.array(out[2], dtype="Int64"),
                            "discharged": pd.array(out[3], dtype="Int64"), "initial": pd.array(out[4], dtype="boolean")})
    if occupant is not None:
        yield pd.DataFrame({"bed_id": [bed], "patient_id": [occupant],
                            "admitted": pd.array([since], dtype="Int64"),
                            "discharged": pd.array([None], dtype="Int64"), "initial": [initial]})


def stays_in_event_order(silver: DataFrame, bed_state: DataFrame) -> DataFrame:
    """Stays per bed rebuilt in event order, independent of batch boundaries."""
    return rebuilt_stays(silver, bed_state).drop("initial")


def rebuilt_stays(silver: DataFrame, bed_state: DataFrame) -> DataFrame:
    """As stays_in_event_order; ``initial`` marks stays that were open before the first event."""
    return folded_stays(initial_occupants(bed_state).unionByName(bed_events(silver)))


def folded_stays(events: DataFrame) -> DataFrame:
    """The stays that bed events (bed, kind, time, patient) make, applied in order.

    Events are hash-partitioned by bed and sorted within partitions by the
    JVM; one Python pass per partition folds the beds in order.
    """
    timed = events.select("bed_id", "kind", F.unix_micros("activity_time").alias("t_us"), "patient_id")
    ordered = (timed.repartition("bed_id")
               .sortWithinPartitions("bed_id", (F.col("kind") != F.lit(INITIAL)), "t_us", "kind",
                                     "patient_id"))
    stays = ordered.mapInPandas(fold_sorted_beds, FOLD_SCHEMA)
    return stays.select("bed_id", "patient_id", F.timestamp_micros("admitted").alias("admission_time"),
                        F.timestamp_micros("discharged").alias("discharge_time"), "initial")
