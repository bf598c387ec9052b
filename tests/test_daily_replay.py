"""Daily gold runs chained in Spark against the same runs chained in DuckDB,
each run's output tables becoming the next run's state."""

import datetime as dt
import os

from tests.support import data_root, duck, rows_of_spark, rows_of_sql, diff
from wardflow import jobs
from wardflow.plans.gold_sql import STATE_TABLES, run_sql

DAYS = 4


def replay_in_duckdb(con, start, days):
    for d in range(1, days + 1):
        cut = start + dt.timedelta(days=d)
        now = cut + jobs.REPLAY_RUN_LAG
        sqls = run_sql(f"TIMESTAMP '{now:%Y-%m-%d %H:%M:%S}'", f"{now:%Y-%m-%d %H:%M:%S}",
                       f"TIMESTAMP '{cut:%Y-%m-%d %H:%M:%S}'")
        if not con.execute(sqls["batch"]).fetchall():
            continue
        for table, sql in sqls.items():
            if table != "batch":
                con.execute(f"CREATE TABLE run{d}_{table} AS {sql}")
        for table, seed in STATE_TABLES.items():
            name = f"run{d}_{table}"
            for col, typ in con.execute(f"SELECT column_name, data_type FROM information_schema.columns "
                                        f"WHERE table_name = '{name}'").fetchall():
                if typ == "TIMESTAMP":
                    con.execute(f"ALTER TABLE {name} ALTER {col} TYPE TIMESTAMPTZ")
            con.execute(f"CREATE OR REPLACE VIEW {seed} AS SELECT * FROM {name}")
    return "SELECT * FROM seed_fact_patient_flow"


def test_daily_runs_match_chained_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = rows_of_spark(jobs.gold_daily_replay(spark, folder, days=DAYS))
    con = duck(folder)
    want = rows_of_sql(con, replay_in_duckdb(con, jobs.REPLAY_START, DAYS))
    assert got == want, diff(got, want)
