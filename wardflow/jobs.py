"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the deployment's
tables (``<name>.parquet``: the landed topic records ``adt_messages``,
``ward_capacity`` and the ``seed_*`` gold tables) and returns a DataFrame.
Jobs that write tables put them under a fresh folder below the session's
checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from wardflow.plans import capacity, change_feed, fates, gold, kpi_store, kpis, payload_fields, planning, quality, rebuild, serving, silver, stays, topic_audit
from wardflow.plans.gold_run import RunStopped, run_gold, seed_store
from wardflow.plans.gold_store import GoldStore
from wardflow.schemas import (
    BED_STATE, CONTROL, DIM_DEPARTMENT, DIM_PATIENT, FACT, GOLD_CHANGES, GOLD_TABLES, LOCATION,
    OPEN_SESSIONS, SEED_TABLES, SILVER, WARD_CAPACITY,
)
from wardflow.session import scratch_path, use_utc
from wardflow.sources.tables import read_table, register_star_tables, write_partitioned, write_table
from wardflow.sources.topic import read_landed_records

UTC = dt.timezone.utc
# Clock of the batch cleaning job: the end of the feed window.
CLEANING_CLOCK = dt.datetime(2025, 5, 1, 0, 0, 0, tzinfo=UTC)
# Clock of the gold run that follows it.
RUN_CLOCK = dt.datetime(2025, 5, 1, 6, 0, 0, tzinfo=UTC)
# Clock of the discharge forecast: the start of the feed window.
FORECAST_CLOCK = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=UTC)
# Instant of the point-in-time patient lookup.
AS_OF = dt.datetime(2025, 2, 15, 0, 0, 0, tzinfo=UTC)

TOPIC_TABLE = "adt_messages"
# Payload fields that newer producers send, as columns.
PROMOTED = {"schema_version": LongType(), "source": StringType(), "note": StringType()}


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A table of the folder, typed; an absent table is an error."""
    use_utc(spark)
    return read_table(spark, _path(source_dir, name), schema)


def records(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_landed_records(spark, _path(source_dir, TOPIC_TABLE))


def seeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {g: load(spark, source_dir, s, GOLD_TABLES[g]) for g, s in SEED_TABLES.items()}


# ---------------------------------------------------------------- bronze and silver

def silver_frame(spark: SparkSession, source_dir: str,
                 clock: dt.datetime = CLEANING_CLOCK) -> DataFrame:
    return silver.clean_records(records(spark, source_dir), clock)


def silver_clean_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all topic records in one batch and write the silver table."""
    out = scratch_path(spark, "silver")
    write_table(silver_frame(spark, source_dir), out)
    return read_table(spark, out, SILVER)


def silver_promote_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver written with all other payload fields, three of which then become columns of the stored table."""
    kept, out = scratch_path(spark, "silver-fields"), scratch_path(spark, "silver-promoted")
    write_table(payload_fields.clean_with_other_fields(records(spark, source_dir), CLEANING_CLOCK), kept)
    write_table(payload_fields.promote(read_table(spark, kept), PROMOTED), out)
    return read_table(spark, out).select(*SILVER.names, *PROMOTED)


def unparseable_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine records that are not a JSON event, next to bronze."""
    out = scratch_path(spark, "quarantine")
    write_table(silver.unparseable_records(records(spark, source_dir)), out)
    return spark.read.parquet(out)


def quality_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows and quality flags per hospital."""
    return silver.quality_flag_summary(silver_frame(spark, source_dir), CLEANING_CLOCK)


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and JSON types that producers send."""
    return silver.payload_field_profile(records(spark, source_dir))


def silver_from_landed_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic in two portions, the earlier half of its time span first, and clean bronze after each."""
    from wardflow.streaming.landed import clean_new_landings, land_records
    bronze, out = scratch_path(spark, "bronze"), scratch_path(spark, "silver")
    topic = records(spark, source_dir)
    first, last = topic.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    later = F.unix_micros("timestamp") > ((first or 0) + (last or 0)) // 2
    for portion in (topic.where(~later), topic.where(later)):
        land_records(portion, bronze)
        clean_new_landings(spark, bronze, out, CLEANING_CLOCK)
    return read_table(spark, out, SILVER, infer=False)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every topic record as raw JSON in an append-only bronze table."""
    from wardflow.streaming.bronze import ingest_landed_records
    path = ingest_landed_records(spark, source_dir, scratch_path(spark, "bronze"),
                                 name_glob=f"{TOPIC_TABLE}.parquet")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- one gold run, step by step

class RunSteps:
    """The steps of one gold run over a folder's seed tables, each a DataFrame.

    The batch is cleaned and written once; every step is built on that
    written table, so the topic is parsed once however many steps a result
    combines.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self._batch = None

    def table(self, name, schema):
        return load(self.spark, self.source_dir, name, schema)

    def batch(self) -> DataFrame:
        if self._batch is None:
            control = self.table("seed_control", CONTROL)
            rows = gold.read_increment(silver_frame(self.spark, self.source_dir),
                                       gold.high_water_micros(control))
            out = scratch_path(self.spark, "batch")
            write_table(rows, out)
            self._batch = read_table(self.spark, out, SILVER, infer=False)
        return self._batch

    def now(self):
        return gold.ts_literal(RUN_CLOCK)

    def dim_patient(self):
        return gold.merge_patients(self.table("seed_dim_patient", DIM_PATIENT), gold.patient_attributes(self.batch()), self.now())

    def dim_department(self):
        return gold.insert_departments(self.table("seed_dim_department", DIM_DEPARTMENT), self.batch())

    def judged(self):
        return gold.judge_admissions(gold.admissions(self.batch()),
                                     self.table("seed_open_sessions", OPEN_SESSIONS),
                                     self.table("seed_bed_state", BED_STATE))

    def valid(self):
        return gold.valid_admissions(self.judged())

    def rejected(self):
        return gold.rejected_admissions(self.judged())

    def opened(self):
        return gold.open_sessions_insert(self.table("seed_open_sessions", OPEN_SESSIONS), self.valid())

    def occupied(self):
        return gold.occupy_beds(self.table("seed_bed_state", BED_STATE), self.valid())

    def location(self):
        return gold.upsert_location(self.table("seed_patient_location", LOCATION), gold.patient_attributes(self.batch()))

    def matches(self):
        return gold.match_discharges(self.batch(), self.opened())

    def orphans(self):
        return gold.orphan_discharges(self.batch(), self.opened(), self.matches())

    def open_sessions(self):
        return gold.close_sessions(self.opened(), self.matches())

    def bed_state(self):
        return gold.release_beds(self.occupied(), self.matches())

    def inserted_facts(self):
        new_rows = gold.new_fact_rows(self.valid(), self.dim_patient(), self.dim_department(),
                                      self.location(), self.now())
        return gold.insert_facts(self.table("seed_fact_patient_flow", FACT), new_rows)

    def closed_facts(self):
        return gold.close_facts(self.inserted_facts(), self.matches(), self.now())

    def control(self):
        return gold.advance_high_water(self.table("seed_control", CONTROL), self.batch())


def read_increment(spark, source_dir):
    """Silver rows after the stored high-water mark: the batch of one gold run."""
    return RunSteps(spark, source_dir).batch()


def scd2_merge(spark, source_dir):
    """The patient dimension after applying the batch as type-2 versions."""
    return RunSteps(spark, source_dir).dim_patient()


def insert_departments(spark, source_dir):
    """The department dimension with the batch's unseen (department, hospital) pairs."""
    return RunSteps(spark, source_dir).dim_department()


def valid_admissions(spark, source_dir):
    """Admissions whose patient has no open stay and whose bed is free before the batch."""
    return RunSteps(spark, source_dir).valid()


def rejected_admissions(spark, source_dir):
    """Admissions the run rejects, with the reason."""
    return RunSteps(spark, source_dir).rejected()


def open_sessions_insert(spark, source_dir):
    """Open stays with the valid admissions added, before discharges."""
    return RunSteps(spark, source_dir).opened()


def occupy_beds(spark, source_dir):
    """Bed occupations with the valid admissions added, before discharges."""
    return RunSteps(spark, source_dir).occupied()


def upsert_location(spark, source_dir):
    """Latest department and hospital per patient after the batch."""
    return RunSteps(spark, source_dir).location()


def match_discharges(spark, source_dir):
    """Open stays paired with their earliest discharge in the batch."""
    return RunSteps(spark, source_dir).matches()


def orphan_discharges(spark, source_dir):
    """Discharges that close no stay, with the reason."""
    return RunSteps(spark, source_dir).orphans()


def close_sessions(spark, source_dir):
    """Open stays after the batch's discharges."""
    return RunSteps(spark, source_dir).open_sessions()


def release_beds(spark, source_dir):
    """Bed occupations after the batch's discharges."""
    return RunSteps(spark, source_dir).bed_state()


def insert_facts(spark, source_dir):
    """The fact table with one open fact per newly accepted stay."""
    return RunSteps(spark, source_dir).inserted_facts()


def close_facts(spark, source_dir):
    """The fact table after the batch's admissions and discharges."""
    return RunSteps(spark, source_dir).closed_facts()


def advance_high_water(spark, source_dir):
    """The control table with the new high-water mark."""
    return RunSteps(spark, source_dir).control()


# ---------------------------------------------------------------- whole gold runs

def seeded_store(spark: SparkSession, source_dir: str, name: str = "gold") -> GoldStore:
    """A fresh gold folder initialised from the seed tables."""
    store = GoldStore(spark, scratch_path(spark, name))
    seed_store(spark, store, seeds(spark, source_dir))
    return store


def written_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "silver")
    write_table(silver_frame(spark, source_dir), out)
    return read_table(spark, out, SILVER)


def gold_incremental_run(spark, source_dir):
    """One incremental run over the seeded star; returns the fact table after it."""
    store = seeded_store(spark, source_dir)
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    return store.facts()


def gold_initial_load(spark, source_dir):
    """First run from empty targets over all silver rows."""
    store = GoldStore(spark, scratch_path(spark, "gold-initial"))
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    return store.facts()


def gold_retry_after_failure(spark, source_dir, stop_after: int = 3):
    """A run stopped after some table writes, then retried with the same inputs."""
    store = seeded_store(spark, source_dir)
    sv = written_silver(spark, source_dir)
    try:
        run_gold(spark, store.root, sv, RUN_CLOCK, stop_after=stop_after)
    except RunStopped:
        pass
    run_gold(spark, store.root, sv, RUN_CLOCK)
    return store.facts()


def write_fact_partitions(spark, source_dir):
    """Facts after one run, written partitioned by admission date; rows per date."""
    store = seeded_store(spark, source_dir)
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    return store.facts().groupBy("admission_date").agg(F.count(F.lit(1)).alias("fact_rows"))


# First cut of the daily replay and the number of daily runs.
REPLAY_START = dt.datetime(2025, 3, 1, tzinfo=UTC)
REPLAY_DAYS = 61
REPLAY_RUN_LAG = dt.timedelta(hours=6)


def gold_daily_replay(spark, source_dir, start: dt.datetime = REPLAY_START,
                      days: int = REPLAY_DAYS):
    """One gold run per day in order; each sees silver up to its cut."""
    store = seeded_store(spark, source_dir)
    sv = written_silver(spark, source_dir)
    for d in range(1, days + 1):
        cut = start + dt.timedelta(days=d)
        run_gold(spark, store.root, sv.filter(F.col("activity_time") <= gold.ts_literal(cut)),
                 cut + REPLAY_RUN_LAG)
    return store.facts()


def dashboard_after_gold_run(spark, source_dir):
    """The KPI views, registered before a gold run and read by name after it."""
    store = seeded_store(spark, source_dir)
    database = f"star_{uuid.uuid4().hex[:12]}"
    serving.serve_star(spark, store, database)
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK, database=database)
    return serving.dashboard(spark, database)


def kpi_refresh_touched_dates(spark, source_dir):
    """The KPIs after a gold run, of which only the admission dates it touched were computed anew."""
    store, partials = seeded_store(spark, source_dir), scratch_path(spark, "kpis")
    kpi_store.refresh_kpis(store, partials)
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    kpi_store.refresh_kpis(store, partials)
    return kpi_store.stored_kpis(store, partials)


def gold_change_feed(spark, source_dir):
    """The gold rows that a run inserted, updated or deleted, written as a table with their new values."""
    store, out = seeded_store(spark, source_dir), scratch_path(spark, "gold-changes")
    before = store.snapshot()
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    write_table(change_feed.gold_changes(before, store.snapshot()), out)
    return read_table(spark, out, GOLD_CHANGES, infer=False).drop("new_values")


def _run_star(spark, source_dir):
    store = seeded_store(spark, source_dir)
    run_gold(spark, store.root, written_silver(spark, source_dir), RUN_CLOCK)
    return store


def feed_to_kpis(spark, source_dir):
    """Bronze, silver, one gold run, then the average treatment duration view."""
    from wardflow.streaming.bronze import ingest_landed_records
    bronze_root = scratch_path(spark, "bronze")
    ingest_landed_records(spark, source_dir, bronze_root, name_glob=f"{TOPIC_TABLE}.parquet")
    store = _run_star(spark, source_dir)
    return kpis.avg_treatment_duration(store.facts(), store.read("dim_patient"),
                                       store.read("dim_department"))


# ---------------------------------------------------------------- serving

def _star(spark, source_dir):
    return (load(spark, source_dir, "seed_fact_patient_flow", FACT),
            load(spark, source_dir, "seed_dim_patient", DIM_PATIENT),
            load(spark, source_dir, "seed_dim_department", DIM_DEPARTMENT))


def register_star_tables_job(spark, source_dir):
    """Register the dimensions and facts as SQL tables; returns the fact table."""
    frames = register_star_tables(spark, {
        "dim_patient": _path(source_dir, "seed_dim_patient"),
        "dim_department": _path(source_dir, "seed_dim_department"),
        "fact_patient_flow": _path(source_dir, "seed_fact_patient_flow"),
    })
    return spark.sql("SELECT * FROM fact_patient_flow") if frames else None


def register_kpi_views_job(spark, source_dir):
    """Register the seven KPI views; returns each view's row count."""
    register_star_tables_job(spark, source_dir)
    return kpis.register_kpi_views(spark)


def bed_occupancy(spark, source_dir):
    """Occupancy percentage per gender over beds ever used."""
    f, p, _ = _star(spark, source_dir)
    return kpis.bed_occupancy(f, p)


def bed_turnover_rate(spark, source_dir):
    """Stays per bed used, per gender."""
    f, p, _ = _star(spark, source_dir)
    return kpis.bed_turnover_rate(f, p)


def bed_turnover_rate_approx(spark, source_dir):
    """Approximate stays per bed used, per gender."""
    f, p, _ = _star(spark, source_dir)
    return kpis.bed_turnover_rate_approx(f, p)


def patient_demographics(spark, source_dir):
    """Patients currently admitted per gender."""
    f, p, _ = _star(spark, source_dir)
    return kpis.patient_demographics(f, p)


def avg_treatment_duration(spark, source_dir):
    """Mean hours of closed stays per department and gender."""
    return kpis.avg_treatment_duration(*_star(spark, source_dir))


def avg_treatment_duration_history(spark, source_dir):
    """Mean closed-stay hours per department and gender, every patient version."""
    return kpis.avg_treatment_duration(*_star(spark, source_dir), history=True)


def patient_volume_trend(spark, source_dir):
    """Stays per admission day and gender."""
    f, p, _ = _star(spark, source_dir)
    return kpis.patient_volume_trend(f, p)


def patient_volume_trend_history(spark, source_dir):
    """Stays per admission day and gender, every patient version."""
    f, p, _ = _star(spark, source_dir)
    return kpis.patient_volume_trend(f, p, history=True)


def patient_volume_trend_approx(spark, source_dir):
    """Approximate stays per admission day and gender."""
    f, p, _ = _star(spark, source_dir)
    return kpis.patient_volume_trend_approx(f, p)


def department_inflow(spark, source_dir):
    """Stays currently open per department and gender."""
    return kpis.department_inflow(*_star(spark, source_dir))


def overstay_patients(spark, source_dir):
    """Patient versions with a closed stay over 50 hours, per department and gender."""
    return kpis.overstay_patients(*_star(spark, source_dir))


def overstay_patients_history(spark, source_dir):
    """Overstays over 50 hours per department and gender, every patient version."""
    return kpis.overstay_patients(*_star(spark, source_dir), history=True)


def daily_census(spark, source_dir):
    """Stays in a bed at the end of each day per department, as of the run clock."""
    f, _, d = _star(spark, source_dir)
    return kpis.daily_census(f, d, gold.ts_literal(RUN_CLOCK))


def readmissions(spark, source_dir):
    """Thirty-day readmissions per department of the closed stay."""
    return kpis.readmissions(*_star(spark, source_dir))


def length_of_stay_percentiles(spark, source_dir):
    """Median and 90th percentile of closed-stay hours per department."""
    f, _, d = _star(spark, source_dir)
    return kpis.length_of_stay_percentiles(f, d)


def table_counts(spark, source_dir):
    """Row counts of the two dimensions and the fact table."""
    f, p, d = _star(spark, source_dir)
    return kpis.table_counts(p, d, f)


def preview_tables(spark, source_dir):
    """The ten facts with the smallest keys."""
    return kpis.preview(load(spark, source_dir, "seed_fact_patient_flow", FACT), ["fact_key"])


def star_consistency_check(spark, source_dir):
    """Violations of the star and state invariants."""
    return quality.star_consistency_check(
        load(spark, source_dir, "seed_dim_patient", DIM_PATIENT),
        load(spark, source_dir, "seed_fact_patient_flow", FACT),
        load(spark, source_dir, "seed_open_sessions", OPEN_SESSIONS),
        load(spark, source_dir, "seed_bed_state", BED_STATE))


def patient_versions_as_of(spark, source_dir):
    """Each patient's dimension version valid at the lookup instant."""
    return quality.patient_versions_as_of(load(spark, source_dir, "seed_dim_patient", DIM_PATIENT),
                                          gold.ts_literal(AS_OF))


# ---------------------------------------------------------------- replay

def encode_events(spark, source_dir):
    """Silver events as JSON messages, written to text files for replay."""
    from wardflow.plans import replay
    out = scratch_path(spark, "messages")
    (replay.encode_events(silver_frame(spark, source_dir))
     .select(F.decode("value", "UTF-8").alias("value")).write.text(out))
    return spark.read.text(out).select(F.encode("value", "UTF-8").alias("value"))


def inject_faults(spark, source_dir):
    """Clean silver events with the six feed faults and repeats."""
    from wardflow.plans import replay
    return replay.inject_faults(replay.clean_events_numbered(silver_frame(spark, source_dir)))


# ---------------------------------------------------------------- capacity

def bed_inventory(spark, source_dir):
    """One row per physical bed of the ward capacity."""
    return capacity.bed_inventory(load(spark, source_dir, "ward_capacity", WARD_CAPACITY))


def free_beds(spark, source_dir):
    """Inventory beds nobody occupies."""
    return capacity.free_beds(bed_inventory(spark, source_dir),
                              load(spark, source_dir, "seed_bed_state", BED_STATE))


def occupancy_by_department(spark, source_dir):
    """Occupied beds over capacity per hospital and department."""
    return capacity.occupancy_by_department(load(spark, source_dir, "ward_capacity", WARD_CAPACITY),
                                            load(spark, source_dir, "seed_bed_state", BED_STATE))


def stays_in_event_order(spark, source_dir):
    """Stays per bed rebuilt strictly in event order."""
    return capacity.stays_in_event_order(silver_frame(spark, source_dir),
                                         load(spark, source_dir, "seed_bed_state", BED_STATE))


def star_rebuild_in_event_order(spark, source_dir):
    """The star rebuilt from all events, each stay tied to the patient version and department of its admission."""
    root = scratch_path(spark, "rebuilt-star")
    write_table(silver_frame(spark, source_dir), f"{root}/silver")
    events = read_table(spark, f"{root}/silver", SILVER, infer=False)
    write_table(rebuild.patient_versions(events), f"{root}/dim_patient")
    write_table(rebuild.departments(events), f"{root}/dim_department")
    versions = read_table(spark, f"{root}/dim_patient", DIM_PATIENT, infer=False)
    facts = rebuild.facts_in_event_order(events, load(spark, source_dir, "seed_bed_state", BED_STATE), versions)
    write_partitioned(facts, f"{root}/fact_patient_flow", "admission_date")
    return spark.read.schema(facts.schema).parquet(f"{root}/fact_patient_flow").select(*facts.columns)


def stays_by_patient_and_bed(spark, source_dir):
    """Stays rebuilt event by event, each patient in one bed and each bed with one patient at a time."""
    return stays.stays_by_patient_and_bed(silver_frame(spark, source_dir), load(spark, source_dir, "seed_open_sessions", OPEN_SESSIONS))


def record_fates(spark, source_dir):
    """What became of every topic record in cleaning and the gold run after it."""
    mark = gold.high_water_micros(load(spark, source_dir, "seed_control", CONTROL))
    return fates.record_fates(records(spark, source_dir), CLEANING_CLOCK, mark, load(spark, source_dir, "seed_open_sessions", OPEN_SESSIONS),
                              load(spark, source_dir, "seed_bed_state", BED_STATE))


def topic_loss_report(spark, source_dir):
    """Runs of present and of lost offsets per topic partition."""
    return topic_audit.topic_loss_report(records(spark, source_dir))


def peak_bed_load(spark, source_dir):
    """Each day's peak of beds in use against capacity."""
    return planning.peak_bed_load(load(spark, source_dir, "seed_fact_patient_flow", FACT),
                                  load(spark, source_dir, "ward_capacity", WARD_CAPACITY))


def expected_discharges(spark, source_dir):
    """Open stays that will probably end within a day of the forecast clock."""
    return planning.expected_discharges(load(spark, source_dir, "seed_fact_patient_flow", FACT),
                                        load(spark, source_dir, "seed_dim_department", DIM_DEPARTMENT),
                                        gold.ts_literal(FORECAST_CLOCK))
