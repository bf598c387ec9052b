"""One gold run: compute everything from the tables before the run, write it aside, then publish it at once.

A run reads and rewrites only what its batch touches: the state buckets of its patients and beds, the patient versions that expire
today, and the admission dates with a new or closed stay. If it stops before publishing, nothing has changed and the next run starts over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans import gold, serving
from wardflow.plans.gold_store import PARTITIONS, GoldStore, Part, Snapshot
from wardflow.schemas import SILVER
from wardflow.session import use_utc

# Independent table writes of one run are submitted as concurrent Spark jobs.
WRITE_THREADS = 8
SMALL_BATCH = 20_000
# Up to so many parts of a state table are written without gathering their rows, unless the batch is small.
FEW_PARTS = 8
# The facts of a day are cut into one more share for every so many rows of the batch, which could all be of that day.
SHARE_ROWS = 2_000_000


class RunStopped(RuntimeError):
    """Raised when a run is deliberately stopped before it publishes."""


@dataclass
class RunResult:
    status: str  # "published", "known" (this run was published before) or "empty"
    run_id: str


def seed_store(spark: SparkSession, store: GoldStore, seeds: dict[str, DataFrame]) -> None:
    """Initialise the gold tables from seed frames.

    Each task writes its share of every part. Later runs gather the parts that they touch, so the seeds aren't shuffled for it.
    """
    snapshot = store.snapshot()
    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        parts = pool.map(lambda seed: store.write(snapshot, *seed, gather=snapshot.buckets > 1 and seed[0] in PARTITIONS), seeds.items())
        store.publish(snapshot, "seed", [part for written in parts for part in written])


def _compute(store: GoldStore, snapshot: Snapshot, batch: DataFrame, touched: dict[str, list[str]], now: Column,
             newer_location: bool, pipeline: str, stop_after: int | None) -> list[Part]:
    """Write every output of the run and return what was written.

    The judged admissions, matched discharges and latest rows feed several outputs; they are kept in memory for the writing jobs. They
    derive only from the tables before the run, which don't change, so a lost block is recomputed to the same rows.
    """
    gather = touched["rows"] <= SMALL_BATCH or max(len(touched["patients"]), len(touched["beds"])) > FEW_PARTS
    patients, beds, today = touched["patients"], touched["beds"], f"expired-{touched['today']}"
    sessions, occupied = snapshot.read("open_sessions", patients), snapshot.read("bed_state", beds)
    judged = gold.judge_admissions(gold.admissions(batch), sessions, occupied).persist()
    valid = gold.valid_admissions(judged)
    opened = gold.open_sessions_insert(sessions, valid)
    matches = gold.match_discharges(batch, opened).persist()
    latest = gold.patient_attributes(batch).persist()
    upsert = gold.upsert_location_newer if newer_location else gold.upsert_location

    def facts() -> list[Part]:
        # a control list, bounded by the days that the batch's stays began on
        dates = [str(r[0]) for r in gold.touched_dates(valid, matches).collect()]
        if not dates:
            return []
        patient, department, location = (store.read_parts(jobs[t].result()) for t in ("dim_patient", "dim_department", "patient_department_state"))
        new = gold.new_fact_rows(valid, patient, department, location, now)
        merged = gold.merge_facts(snapshot.read("fact_patient_flow", dates), new, matches, now, 1 + touched["rows"] // SHARE_ROWS)
        return store.write(snapshot, "fact_patient_flow", merged, dates, gather=False)

    # The rows of each table and the parts they replace. Each is built in its own thread: for a small batch, planning takes as long as the job.
    outputs: dict[str, Callable[[], tuple]] = {
        "dim_patient": lambda: (gold.merge_patients(snapshot.read("dim_patient", [*patients, today]), latest, now), [*patients, today]),
        "dim_department": lambda: (gold.insert_departments(snapshot.read("dim_department"), batch),),
        "patient_department_state": lambda: (upsert(snapshot.read("patient_department_state", patients), latest), patients),
        "open_sessions": lambda: (gold.close_sessions(opened, matches), patients),
        "bed_state": lambda: (gold.release_beds(gold.occupy_beds(occupied, valid), matches), beds),
        "control": lambda: (gold.advance_high_water(snapshot.read("control"), batch, pipeline),),
    }
    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        jobs = {name: pool.submit(lambda name=name, rows=rows: store.write(snapshot, name, *rows(), gather=gather)) for name, rows in [*outputs.items()][:stop_after]}
        if stop_after is None or stop_after > len(outputs):
            jobs["fact_patient_flow"] = pool.submit(facts)
    written = [part for job in jobs.values() for part in job.result()]
    for df in (latest, judged, matches):
        df.unpersist()
    if stop_after is not None:
        raise RunStopped(f"stopped after writing {stop_after} tables")
    return written


def run_gold(spark: SparkSession, root: str, silver: DataFrame, now: dt.datetime | Column, *, pipeline: str = gold.PIPELINE,
             use_mark: bool = True, run_id: str | None = None, newer_location: bool = False, stop_after: int | None = None,
             database: str | None = None) -> RunResult:
    """Run the gold job once over ``silver`` into the tables under ``root``.

    With ``use_mark`` the batch is the silver rows after the stored mark and the run is named after that mark; otherwise (stream-driven
    runs) the whole frame is the batch and ``run_id`` names the run. A run whose name was published before does nothing.
    ``database`` names the SQL tables that serving.serve_star made; they show the new content afterwards.
    ``stop_after`` (for failure drills) writes that many tables and then stops.
    """
    use_utc(spark)
    store = GoldStore(spark, root)
    snapshot = store.snapshot()
    if use_mark:
        mark = gold.high_water_micros(snapshot.read("control"), pipeline)
        batch = gold.read_increment(silver, mark)
        run_id = run_id or f"mark-{mark}"
    else:
        batch = silver.filter(F.col("patient_id").isNotNull())
        if run_id is None:
            raise ValueError("run_id is required when the mark is not used")
    if run_id in snapshot.runs:
        return RunResult("known", run_id)
    now_col = gold.ts_literal(now)
    kept = batch.select(*SILVER.fieldNames()).persist()
    # control values, bounded by the number of buckets
    touched = kept.agg(F.count("*").alias("rows"), F.collect_set(snapshot.bucket("patient_id")).alias("patients"), F.collect_set(snapshot.bucket("bed_id")).alias("beds"),
                        F.to_date(now_col).cast("string").alias("today")).first().asDict()
    if not touched["patients"]:
        kept.unpersist()
        return RunResult("empty", run_id)
    # a small batch in one partition needs no shuffles of its own
    batch = kept.coalesce(1) if touched["rows"] <= SMALL_BATCH else kept
    written = _compute(store, snapshot, batch, touched, now_col, newer_location, pipeline, stop_after)
    kept.unpersist()
    store.publish(snapshot, run_id, written)
    if database:
        serving.switch(spark, store.root, database, written)
    return RunResult("published", run_id)
