"""The KPIs kept as partial results per admission date, so that a gold run recomputes only the dates it touched.

A partial result holds counts, sums and distinct-count sketches, all of which can be merged over dates. The KPIs need only these small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.scd2 import current_rows
from wardflow.plans.gold_store import FACT_PARTITION, GoldStore, Snapshot
from wardflow.plans.kpis import OVERSTAY_HOURS
from wardflow.schemas import KPI_PARTIALS, KPI_REFRESHED
from wardflow.sources.tables import read_or_empty, write_partitioned

# Relative standard error of a distinct count: about 0.8%.
SKETCH_BITS = 14
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def partial_results(fact: DataFrame, dim_patient: DataFrame, dim_department: DataFrame) -> DataFrame:
    """One row per admission date, gender and department. Facts without a current patient version or without a department have rows of their own."""
    versions = current_rows(dim_patient).select(F.col("surrogate_key").alias("patient_sk"), "gender", F.lit(True).alias("has_patient")).repartition("patient_sk").distinct()
    members = dim_department.select(F.col("surrogate_key").alias("department_sk"), "department", F.lit(True).alias("has_department")).distinct()
    joined = fact.join(versions, "patient_sk", "left").join(members, "department_sk", "left").fillna(False, ["has_patient", "has_department"])
    is_open, is_long = F.col("is_currently_admitted"), F.col("length_of_stay_hours") > OVERSTAY_HOURS
    return joined.groupBy(FACT_PARTITION, "has_patient", "gender", "has_department", "department").agg(
        F.count("*").alias("stays"), F.count_if(is_open).alias("open"), F.count_if(is_open & F.col("bed_id").isNotNull()).alias("in_bed"),
        F.count("length_of_stay_hours").alias("closed"), F.sum("length_of_stay_hours").alias("hours"), F.count_if(is_long).alias("long_stays"),
        F.hll_sketch_agg("bed_id", F.lit(SKETCH_BITS)).alias("beds"), F.hll_sketch_agg(F.when(is_long, F.col("patient_sk")), F.lit(SKETCH_BITS)).alias("long_patients"),
    ).select(*KPI_PARTIALS.names)


def merged_kpis(partials: DataFrame) -> DataFrame:
    """All rows of the seven KPI views: view_name, the columns the view groups by (null where it has none), and value."""
    distinct = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
    known = partials.where("has_patient")

    def views(rows: DataFrame, groups: list[str], values: dict[str, Column]) -> DataFrame:
        merged = rows.groupBy(*groups).agg(*[value.cast("double").alias(name) for name, value in values.items()], F.sum("long_stays").alias("long_stays"))
        every = F.array(*[F.struct(F.lit(name).alias("view_name"), F.col(name).alias("value")) for name in values])
        shown = F.filter(every, lambda v: (v["view_name"] != "vw_overstay_patients") | (F.col("long_stays") > 0))
        place = {FACT_PARTITION: "date", "department": "string", "gender": "string"}
        return merged.select(F.explode(shown).alias("v"), *groups).select(
            "v.view_name", *[(F.col(c) if c in groups else F.lit(None).cast(t)).alias(c) for c, t in place.items()], "v.value")

    of_gender = views(known, ["gender"], {
        "vw_bed_occupancy": F.try_divide(100.0 * F.sum("in_bed"), distinct("beds")),
        "vw_bed_turnover_rate": F.try_divide(F.sum("stays"), distinct("beds")),
        "vw_patient_demographics": F.sum("open")})
    of_ward = views(known.where("has_department"), ["department", "gender"], {
        "vw_avg_treatment_duration": F.try_divide(F.sum("hours"), F.sum("closed")),
        "vw_department_inflow": F.sum("open"),
        "vw_overstay_patients": distinct("long_patients")})
    return of_gender.unionByName(of_ward).unionByName(views(known, [FACT_PARTITION, "gender"], {"vw_patient_volume_trend": F.sum("stays")}))


def touched_dates(before: Snapshot, after: Snapshot) -> list[str]:
    """Admission dates (as parts of the fact table) whose KPIs can differ: those with rewritten facts, or with facts of a changed patient or department.

    Only the rewritten parts of the dimensions are compared. Of the other dates' facts, just the keys are read.
    """
    dates = after.changed_parts(before, "fact_patient_flow")
    others = after.read("fact_patient_flow", {*after.parts("fact_patient_flow")} - dates)

    def behind(table: str, key: str, name: str) -> DataFrame:
        parts = after.changed_parts(before, table)
        shown = lambda rows: (current_rows(rows) if table == "dim_patient" else rows).select(F.col("surrogate_key").alias(key), name)
        old, new = (shown(snapshot.read(table, parts)) for snapshot in (before, after))
        return others.join(old.subtract(new).union(new.subtract(old)), key, "left_semi").select(F.coalesce(F.col(FACT_PARTITION).cast("string"), F.lit(NULL_PART)))

    moved = behind("dim_patient", "patient_sk", "gender").union(behind("dim_department", "department_sk", "department")).distinct()
    return sorted(dates | {r[0] for r in moved.collect()})


def refresh_kpis(store: GoldStore, path: str) -> list[str]:
    """Bring the partial results under `path` up to the gold tables; returns the dates that were computed anew.

    The first refresh computes all. If one stops half-way, the next does the same dates again. Gold runs never delete facts, so a date once there keeps a row.
    """
    spark, after = store.spark, store.snapshot()
    done = read_or_empty(spark, f"{path}/refreshed", KPI_REFRESHED, infer=False).agg({"seq": "max"}).first()[0] or 0
    if done == after.seq:
        return []
    dates = touched_dates(store.snapshot(until=done), after)
    if dates:
        fresh = partial_results(after.read("fact_patient_flow", dates), after.read("dim_patient"), after.read("dim_department"))
        write_partitioned(fresh, f"{path}/partials", FACT_PARTITION)
    spark.createDataFrame([(after.seq,)], KPI_REFRESHED).write.mode("append").parquet(f"{path}/refreshed")
    return dates


def stored_kpis(store: GoldStore, path: str) -> DataFrame:
    """The KPIs from the partial results alone."""
    return merged_kpis(read_or_empty(store.spark, f"{path}/partials", KPI_PARTIALS, infer=False))
