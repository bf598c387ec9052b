"""KPI views over the star schema.

Every view joins facts to patient versions on patient_sk.  By default only
current versions count, so a stay whose patient has since changed drops
out; ``history=True`` joins every version instead, so each stay counts under
the version it was admitted with.  Department views also join the
department dimension and group by department name, merging hospitals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.scd2 import current_rows

# Stays longer than this many hours are overstays.
OVERSTAY_HOURS = 50.0
# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def joined_facts(fact: DataFrame, dim_patient: DataFrame, history: bool = False) -> DataFrame:
    """Facts with the gender of their patient version; unmatched facts drop out."""
    dim = dim_patient if history else current_rows(dim_patient)
    # Identical repeated rows count once. Dealt by key, the versions are
    # shuffled once for both the distinct and the join.
    versions = dim.select(F.col("surrogate_key").alias("_psk"), "gender").repartition("_psk").distinct()
    return fact.join(versions, fact["patient_sk"] == versions["_psk"], "inner").drop("_psk")


def with_department(df: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Add the department name through an inner join on department_sk."""
    d = dim_department.select(F.col("surrogate_key").alias("_dsk"), "department").distinct()
    return df.join(d, df["department_sk"] == d["_dsk"], "inner").drop("_dsk")


def _open() -> F.Column:
    return F.col("is_currently_admitted")


def bed_occupancy(fact, dim_patient, history=False):
    j = joined_facts(fact, dim_patient, history)
    occupied = F.count(F.when(_open() & F.col("bed_id").isNotNull(), F.lit(1)))
    return j.groupBy("gender").agg(
        F.try_divide(F.lit(100.0) * occupied, F.count_distinct("bed_id").cast("double"))
        .alias("bed_occupancy_percent"))


def bed_turnover_rate(fact, dim_patient, history=False):
    j = joined_facts(fact, dim_patient, history)
    return j.groupBy("gender").agg(
        F.try_divide(F.count(F.lit(1)).cast("double"),  # each stay is one fact
                     F.count_distinct("bed_id").cast("double")).alias("bed_turnover_rate"))


def bed_turnover_rate_approx(fact, dim_patient, history=False, rsd=APPROX_RSD):
    j = joined_facts(fact, dim_patient, history)
    return j.groupBy("gender").agg(
        F.try_divide(F.approx_count_distinct("fact_key", rsd).cast("double"),
                     F.approx_count_distinct("bed_id", rsd).cast("double"))
        .alias("bed_turnover_rate"))


def patient_demographics(fact, dim_patient, history=False):
    j = joined_facts(fact, dim_patient, history)
    return j.groupBy("gender").agg(F.count(F.when(_open(), F.lit(1))).alias("total_patients"))


def avg_treatment_duration(fact, dim_patient, dim_department, history=False):
    j = with_department(joined_facts(fact, dim_patient, history), dim_department)
    return j.groupBy("department", "gender").agg(
        F.avg("length_of_stay_hours").alias("avg_treatment_duration"))


def patient_volume_trend(fact, dim_patient, history=False):
    j = joined_facts(fact, dim_patient, history)
    return j.groupBy("admission_date", "gender").agg(
        F.count(F.lit(1)).alias("patient_count"))


def patient_volume_trend_approx(fact, dim_patient, history=False, rsd=APPROX_RSD):
    j = joined_facts(fact, dim_patient, history)
    return j.groupBy("admission_date", "gender").agg(
        F.approx_count_distinct("fact_key", rsd).alias("patient_count"))


def department_inflow(fact, dim_patient, dim_department, history=False):
    j = with_department(joined_facts(fact, dim_patient, history), dim_department)
    return j.groupBy("department", "gender").agg(
        F.count(F.when(_open(), F.lit(1))).alias("patient_count"))


def overstay_patients(fact, dim_patient, dim_department, history=False, hours=OVERSTAY_HOURS):
    long_stays = fact.filter(F.col("length_of_stay_hours") > F.lit(float(hours)))
    j = with_department(joined_facts(long_stays, dim_patient, history), dim_department)
    return j.groupBy("department", "gender").agg(
        F.count_distinct("patient_sk").alias("overstay_count"))


# Published view name -> builder over (fact, dim_patient, dim_department).
VIEWS = {
    "vw_bed_occupancy": lambda f, p, d: bed_occupancy(f, p),
    "vw_bed_turnover_rate": lambda f, p, d: bed_turnover_rate(f, p),
    "vw_patient_demographics": lambda f, p, d: patient_demographics(f, p),
    "vw_avg_treatment_duration": lambda f, p, d: avg_treatment_duration(f, p, d),
    "vw_patient_volume_trend": lambda f, p, d: patient_volume_trend(f, p),
    "vw_department_inflow": lambda f, p, d: department_inflow(f, p, d),
    "vw_overstay_patients": lambda f, p, d: overstay_patients(f, p, d),
}


def register_kpi_views(spark: SparkSession) -> DataFrame:
    """Publish the seven views over the registered star tables.

    Returns one row per view with the number of rows it gives, computed as
    one job over all seven.
    """
    f, p, d = (spark.table("fact_patient_flow"), spark.table("dim_patient"),
               spark.table("dim_department"))
    counts = None
    for name, build in VIEWS.items():
        build(f, p, d).createOrReplaceTempView(name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("view_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def table_counts(dim_patient: DataFrame, dim_department: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the two dimensions and the fact table, repeats included."""
    parts = [("dim_patient", dim_patient), ("dim_department", dim_department),
             ("fact_patient_flow", fact)]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in key order (a top-n, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def daily_census(fact: DataFrame, dim_department: DataFrame, as_of: F.Column) -> DataFrame:
    """Stays in a bed at the end of each day, per department name.

    A stay counts on day D when it was admitted before D ends and was not
    discharged by then; open stays count up to the last full day before
    ``as_of``.  Each stay expands to the days it spans (bounded by the length
    of the feed), and the counts are partial-aggregated before the shuffle.
    Facts whose department key is unknown group under a null department.
    """
    last_day = F.date_sub(F.to_date(F.coalesce(F.col("discharge_time"), as_of)), 1)
    # Stays discharged on their admission day span no full day.
    spans = fact.filter((F.col("admission_time") < as_of) & (last_day >= F.col("admission_date")))
    days = spans.select("bed_id", "department_sk",
                        F.explode(F.sequence(F.col("admission_date"), last_day)).alias("census_date"))
    d = dim_department.select(F.col("surrogate_key").alias("_dsk"), "department").distinct()
    j = days.join(d, days["department_sk"] == d["_dsk"], "left")
    return j.groupBy("census_date", "department").agg(
        F.count(F.lit(1)).alias("patients_in_bed"),
        F.count_distinct("bed_id").alias("beds_in_use"))


# A new stay admitted within this many days after a discharge is a readmission.
READMISSION_DAYS = 30


def readmissions(fact: DataFrame, dim_patient: DataFrame, dim_department: DataFrame,
                 days: int = READMISSION_DAYS) -> DataFrame:
    """Closed stays followed by another stay of the same patient within ``days``
    after discharge, per department name of the closed stay.

    Facts are tied to patients through every version (so a patient's stays
    stay linked across attribute changes).  The next admission comes from a
    window per patient, bounded by that patient's stays.  Facts whose
    department key is unknown group under a null department.
    """
    versions = (dim_patient.select(F.col("surrogate_key").alias("_psk"), "patient_id").distinct())
    stays = fact.join(versions, fact["patient_sk"] == versions["_psk"], "inner")
    # Admissions and discharges of a patient in one time order: the next
    # admission behind a discharge is its readmission, however stays overlap.
    # A stay of no length is admitted before discharges of the same instant,
    # so it is never its own readmission.
    brief = F.coalesce(F.col("admission_time") == F.col("discharge_time"), F.lit(False))
    moments = stays.select("patient_id", "department_sk", "discharge_time", F.explode(F.array(
        F.struct(F.col("admission_time").alias("at"), F.when(brief, 0).otherwise(2).alias("kind")),
        F.struct(F.col("discharge_time").alias("at"), F.lit(1).alias("kind")))).alias("m")).where("m.at IS NOT NULL")
    w = Window.partitionBy("patient_id").orderBy("m.at", "m.kind").rowsBetween(1, Window.unboundedFollowing)
    admitted = F.when(F.col("m.kind") != 1, F.col("m.at"))
    closed = moments.withColumn("_next", F.first(admitted, ignorenulls=True).over(w)).where("m.kind = 1")
    within = F.col("_next") <= F.col("discharge_time") + F.expr(f"INTERVAL {int(days)} DAYS")
    d = dim_department.select(F.col("surrogate_key").alias("_dsk"), "department").distinct()
    j = closed.join(d, closed["department_sk"] == d["_dsk"], "left")
    return j.groupBy("department").agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count(F.when(within, F.lit(1))).alias("readmissions"),
        (F.count(F.when(within, F.lit(1))) / F.count(F.lit(1))).alias("readmission_rate"))


# Percentile sketch accuracy: rank error at most 1/ACCURACY of a group's stays.
PERCENTILE_ACCURACY = 10_000


def length_of_stay_percentiles(fact: DataFrame, dim_department: DataFrame,
                               accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of closed-stay hours per department name.

    ``percentile_approx`` keeps a bounded sketch per group, so a department
    holding a large share of the facts never gathers its values in one task.
    Facts whose department key is unknown group under a null department.
    """
    closed = fact.filter(F.col("length_of_stay_hours").isNotNull())
    d = dim_department.select(F.col("surrogate_key").alias("_dsk"), "department").distinct()
    j = closed.join(d, closed["department_sk"] == d["_dsk"], "left")
    q = F.percentile_approx("length_of_stay_hours", [0.5, 0.9], accuracy)
    return (j.groupBy("department")
            .agg(F.count(F.lit(1)).alias("closed_stays"), q.alias("_q"))
            .select("department", "closed_stays", F.col("_q")[0].alias("median_hours"),
                    F.col("_q")[1].alias("p90_hours")))
