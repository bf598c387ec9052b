"""Reference SQL (DuckDB) for the steps of one gold run over the seed
tables, with the run clock 2025-05-01 06:00:00 UTC."""

from wardflow.plans.silver_sql import SILVER_CTE

NOW_SQL = "TIMESTAMP '2025-05-01 06:00:00'"
NOW_TEXT = "2025-05-01 06:00:00"

# The batch: silver rows after the stored mark, with a patient.
BATCH_CTE = SILVER_CTE + """,
mark AS (
  SELECT coalesce(max(last_processed_ts AT TIME ZONE 'UTC'), TIMESTAMP '1900-01-01 00:00:00') AS m
  FROM seed_control WHERE pipeline_name = 'patient_flow_gold'
),
batch AS (
  SELECT silver.* FROM silver, mark
  WHERE silver.activity_time > mark.m AND silver.patient_id IS NOT NULL
)"""

# Latest batch row per patient, ties to the smallest other values.
LATEST_CTE = """
latest AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY activity_time DESC, gender NULLS FIRST, age NULLS FIRST, department NULLS FIRST,
             hospital_id NULLS FIRST, bed_id NULLS FIRST, activity_type NULLS FIRST) = 1
)"""

DIM_PATIENT_CTE = LATEST_CTE + """,
attrs AS (
  SELECT patient_id, gender, age,
         sha256(coalesce(gender, 'NA') || '||' || coalesce(CAST(age AS VARCHAR), 'NA')) AS _hash
  FROM latest
),
changed AS (
  SELECT a.* FROM attrs a
  WHERE NOT EXISTS (SELECT 1 FROM seed_dim_patient d
                    WHERE d.is_current AND d.patient_id = a.patient_id AND d._hash = a._hash)
),
dim_patient AS (
  SELECT d.patient_id, d.gender, d.age, d.effective_from AT TIME ZONE 'UTC' AS effective_from,
         CASE WHEN d.is_current AND d.patient_id IN (SELECT patient_id FROM changed)
              THEN """ + NOW_SQL + """ ELSE d.effective_to AT TIME ZONE 'UTC' END AS effective_to,
         CASE WHEN d.is_current AND d.patient_id IN (SELECT patient_id FROM changed)
              THEN false ELSE d.is_current END AS is_current,
         d._hash, d.surrogate_key
  FROM seed_dim_patient d
  UNION ALL
  SELECT patient_id, gender, age, """ + NOW_SQL + """, NULL::TIMESTAMP, true, _hash,
         sha256(patient_id || '||""" + NOW_TEXT + """')
  FROM changed
)"""

DIM_DEPARTMENT_CTE = """
pairs AS (SELECT DISTINCT department, hospital_id FROM batch),
dim_department AS (
  SELECT surrogate_key, department, hospital_id FROM seed_dim_department
  UNION ALL
  SELECT sha256(concat_ws('||', department, CAST(hospital_id AS VARCHAR))), department, hospital_id
  FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM seed_dim_department d
                    WHERE d.department IS NOT DISTINCT FROM p.department
                      AND d.hospital_id IS NOT DISTINCT FROM p.hospital_id)
)"""

JUDGED_CTE = """
adm AS (
  SELECT DISTINCT patient_id, bed_id, activity_time AS admission_time
  FROM batch WHERE activity_type = 'Admission'
),
judged AS (
  SELECT a.*,
    CASE WHEN p AND b THEN 'both' WHEN p THEN 'patient_open' WHEN b THEN 'bed_occupied' END AS reason
  FROM (SELECT adm.*,
          EXISTS (SELECT 1 FROM seed_open_sessions o WHERE o.patient_id = adm.patient_id) AS p,
          EXISTS (SELECT 1 FROM seed_bed_state s WHERE s.bed_id = adm.bed_id) AS b
        FROM adm) a
),
valid AS (SELECT patient_id, bed_id, admission_time FROM judged WHERE reason IS NULL)"""

OPENED_CTE = """
new_stays AS (
  SELECT patient_id, min(bed_id) AS bed_id, admission_time FROM valid
  GROUP BY patient_id, admission_time
),
opened AS (
  SELECT patient_id, bed_id, admission_time AT TIME ZONE 'UTC' AS admission_time FROM seed_open_sessions
  UNION ALL
  SELECT n.patient_id, n.bed_id, n.admission_time FROM new_stays n
  WHERE NOT EXISTS (SELECT 1 FROM seed_open_sessions o
                    WHERE o.patient_id = n.patient_id
                      AND o.admission_time AT TIME ZONE 'UTC' = n.admission_time)
)"""

OCCUPIED_CTE = """
new_occ AS (
  SELECT bed_id, min(patient_id) AS patient_id, admission_time AS occupied_since FROM valid
  GROUP BY bed_id, admission_time
),
occupied AS (
  SELECT bed_id, patient_id, occupied_since AT TIME ZONE 'UTC' AS occupied_since FROM seed_bed_state
  UNION ALL
  SELECT n.bed_id, n.patient_id, n.occupied_since FROM new_occ n
  WHERE NOT EXISTS (SELECT 1 FROM seed_bed_state s
                    WHERE s.bed_id IS NOT DISTINCT FROM n.bed_id
                      AND s.occupied_since AT TIME ZONE 'UTC' = n.occupied_since)
)"""

MATCHES_CTE = """
dis AS (
  SELECT patient_id, bed_id, activity_time AS discharge_time FROM batch
  WHERE activity_type = 'Discharge'
),
matches AS (
  SELECT o.patient_id, o.bed_id, o.admission_time, min(d.discharge_time) AS discharge_time
  FROM opened o JOIN dis d
    ON d.patient_id = o.patient_id AND d.bed_id = o.bed_id AND d.discharge_time >= o.admission_time
  GROUP BY o.patient_id, o.bed_id, o.admission_time
)"""

LOCATION_CTE = """
location AS (
  SELECT patient_id, department, hospital_id, activity_time AT TIME ZONE 'UTC' AS activity_time
  FROM seed_patient_location
  WHERE patient_id NOT IN (SELECT patient_id FROM latest)
  UNION ALL
  SELECT patient_id, department, hospital_id, activity_time FROM latest
)"""

FACTS_CTE = """
seed_facts AS (
  SELECT fact_key, patient_sk, department_sk, admission_time AT TIME ZONE 'UTC' AS admission_time,
         discharge_time AT TIME ZONE 'UTC' AS discharge_time, admission_date, length_of_stay_hours,
         is_currently_admitted, bed_id, event_ingestion_time AT TIME ZONE 'UTC' AS event_ingestion_time
  FROM seed_fact_patient_flow
),
cur_keys AS (
  SELECT patient_id, max_by(surrogate_key, (effective_from, surrogate_key)) AS patient_sk
  FROM dim_patient WHERE is_current GROUP BY patient_id
),
dept_keys AS (
  SELECT department, hospital_id, min(surrogate_key) AS department_sk
  FROM dim_department GROUP BY department, hospital_id
),
new_facts AS (
  SELECT sha256(n.patient_id || '||' || CAST(n.admission_time AS VARCHAR)) AS fact_key,
         c.patient_sk, k.department_sk, n.admission_time, NULL::TIMESTAMP AS discharge_time,
         CAST(n.admission_time AS DATE) AS admission_date, NULL::DOUBLE AS length_of_stay_hours,
         true AS is_currently_admitted, n.bed_id, """ + NOW_SQL + """ AS event_ingestion_time
  FROM new_stays n
  LEFT JOIN cur_keys c ON c.patient_id = n.patient_id
  LEFT JOIN location l ON l.patient_id = n.patient_id
  LEFT JOIN dept_keys k ON k.department IS NOT DISTINCT FROM l.department
                       AND k.hospital_id IS NOT DISTINCT FROM l.hospital_id
),
inserted AS (
  SELECT * FROM seed_facts
  UNION ALL
  SELECT * FROM new_facts WHERE fact_key NOT IN (SELECT fact_key FROM seed_facts)
),
closed AS (
  SELECT sha256(patient_id || '||' || CAST(admission_time AS VARCHAR)) AS fact_key,
         min(discharge_time) AS discharge_time
  FROM matches GROUP BY 1
),
facts AS (
  SELECT i.fact_key, i.patient_sk, i.department_sk, i.admission_time,
         CASE WHEN c.fact_key IS NULL THEN i.discharge_time ELSE c.discharge_time END AS discharge_time,
         i.admission_date,
         CASE WHEN c.fact_key IS NULL THEN i.length_of_stay_hours
              ELSE (epoch_us(c.discharge_time) // 1000000 - epoch_us(i.admission_time) // 1000000) / 3600.0
         END AS length_of_stay_hours,
         CASE WHEN c.fact_key IS NULL THEN i.is_currently_admitted ELSE false END AS is_currently_admitted,
         i.bed_id,
         CASE WHEN c.fact_key IS NULL THEN i.event_ingestion_time ELSE """ + NOW_SQL + """ END AS event_ingestion_time
  FROM inserted i LEFT JOIN closed c ON c.fact_key = i.fact_key
)"""

_W = "WITH " + BATCH_CTE

READ_INCREMENT_SQL = _W + "\nSELECT * FROM batch"
SCD2_MERGE_SQL = _W + "," + DIM_PATIENT_CTE + "\nSELECT * FROM dim_patient"
INSERT_DEPARTMENTS_SQL = _W + "," + DIM_DEPARTMENT_CTE + "\nSELECT * FROM dim_department"
VALID_ADMISSIONS_SQL = _W + "," + JUDGED_CTE + "\nSELECT * FROM valid"
REJECTED_ADMISSIONS_SQL = (_W + "," + JUDGED_CTE +
                           "\nSELECT patient_id, bed_id, admission_time, reason FROM judged WHERE reason IS NOT NULL")
OPEN_SESSIONS_INSERT_SQL = _W + "," + JUDGED_CTE + "," + OPENED_CTE + "\nSELECT * FROM opened"
OCCUPY_BEDS_SQL = _W + "," + JUDGED_CTE + "," + OCCUPIED_CTE + "\nSELECT * FROM occupied"
UPSERT_LOCATION_SQL = _W + "," + LATEST_CTE + "," + LOCATION_CTE + "\nSELECT * FROM location"
_M = _W + "," + JUDGED_CTE + "," + OPENED_CTE + "," + MATCHES_CTE
MATCH_DISCHARGES_SQL = _M + "\nSELECT * FROM matches"
ORPHAN_DISCHARGES_SQL = _M + """
SELECT d.patient_id, d.bed_id, d.discharge_time,
  CASE WHEN NOT EXISTS (SELECT 1 FROM opened o WHERE o.patient_id = d.patient_id) THEN 'no_open_stay'
       WHEN NOT EXISTS (SELECT 1 FROM opened o WHERE o.patient_id = d.patient_id AND o.bed_id = d.bed_id)
         THEN 'wrong_bed'
       WHEN NOT EXISTS (SELECT 1 FROM opened o WHERE o.patient_id = d.patient_id AND o.bed_id = d.bed_id
                          AND o.admission_time <= d.discharge_time) THEN 'before_admission'
       ELSE 'repeat' END AS reason
FROM (SELECT DISTINCT * FROM dis) d
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.patient_id = d.patient_id AND m.bed_id = d.bed_id
                    AND m.discharge_time = d.discharge_time)
"""
CLOSE_SESSIONS_SQL = _M + """
SELECT * FROM opened o
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.patient_id = o.patient_id AND m.bed_id = o.bed_id
                    AND m.admission_time = o.admission_time)
"""
RELEASE_BEDS_SQL = _M + "," + OCCUPIED_CTE + """
SELECT * FROM occupied s
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.bed_id = s.bed_id AND m.patient_id = s.patient_id)
"""
_F = (_M + "," + DIM_PATIENT_CTE + "," + DIM_DEPARTMENT_CTE + "," + LOCATION_CTE + "," + FACTS_CTE)
INSERT_FACTS_SQL = _F + "\nSELECT * FROM inserted"
CLOSE_FACTS_SQL = _F + "\nSELECT * FROM facts"
FACT_PARTITION_COUNTS_SQL = _F + "\nSELECT admission_date, count(*)::BIGINT AS fact_rows FROM facts GROUP BY 1"
AVG_TREATMENT_DURATION_AFTER_RUN_SQL = _F + """
SELECT d.department, p.gender, avg(f.length_of_stay_hours) AS avg_treatment_duration
FROM facts f
JOIN (SELECT DISTINCT surrogate_key, gender FROM dim_patient WHERE is_current) p ON f.patient_sk = p.surrogate_key
JOIN (SELECT DISTINCT surrogate_key, department FROM dim_department) d ON f.department_sk = d.surrogate_key
GROUP BY d.department, p.gender
"""
ADVANCE_HIGH_WATER_SQL = _W + """
SELECT pipeline_name, last_processed_ts AT TIME ZONE 'UTC' AS last_processed_ts FROM seed_control
WHERE pipeline_name IS DISTINCT FROM 'patient_flow_gold' OR NOT EXISTS (SELECT 1 FROM batch)
UNION ALL
SELECT 'patient_flow_gold', max(activity_time) FROM batch HAVING count(*) > 0
"""

# Typed empty stand-ins for the seed tables: a first run from empty targets.
EMPTY_SEEDS = {
    "seed_dim_patient": "(SELECT NULL::VARCHAR AS patient_id, NULL::VARCHAR AS gender, NULL::INTEGER AS age, "
                        "NULL::TIMESTAMPTZ AS effective_from, NULL::TIMESTAMPTZ AS effective_to, "
                        "NULL::BOOLEAN AS is_current, NULL::VARCHAR AS _hash, NULL::VARCHAR AS surrogate_key WHERE false)",
    "seed_dim_department": "(SELECT NULL::VARCHAR AS surrogate_key, NULL::VARCHAR AS department, "
                           "NULL::INTEGER AS hospital_id WHERE false)",
    "seed_fact_patient_flow": "(SELECT NULL::VARCHAR AS fact_key, NULL::VARCHAR AS patient_sk, "
                              "NULL::VARCHAR AS department_sk, NULL::TIMESTAMPTZ AS admission_time, "
                              "NULL::TIMESTAMPTZ AS discharge_time, NULL::DATE AS admission_date, "
                              "NULL::DOUBLE AS length_of_stay_hours, NULL::BOOLEAN AS is_currently_admitted, "
                              "NULL::VARCHAR AS bed_id, NULL::TIMESTAMPTZ AS event_ingestion_time WHERE false)",
    "seed_open_sessions": "(SELECT NULL::VARCHAR AS patient_id, NULL::VARCHAR AS bed_id, "
                          "NULL::TIMESTAMPTZ AS admission_time WHERE false)",
    "seed_bed_state": "(SELECT NULL::VARCHAR AS bed_id, NULL::VARCHAR AS patient_id, "
                      "NULL::TIMESTAMPTZ AS occupied_since WHERE false)",
    "seed_patient_location": "(SELECT NULL::VARCHAR AS patient_id, NULL::VARCHAR AS department, "
                             "NULL::INTEGER AS hospital_id, NULL::TIMESTAMPTZ AS activity_time WHERE false)",
    "seed_control": "(SELECT NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMPTZ AS last_processed_ts WHERE false)",
}


def _from_empty(sql: str) -> str:
    for name in sorted(EMPTY_SEEDS, key=len, reverse=True):
        sql = sql.replace(f"FROM {name}", f"FROM {EMPTY_SEEDS[name]}")
    return sql


INITIAL_LOAD_FACTS_SQL = _from_empty(CLOSE_FACTS_SQL)

# Gold tables and the seed tables that hold their state before a run.
STATE_TABLES = {
    "dim_patient": "seed_dim_patient",
    "dim_department": "seed_dim_department",
    "fact_patient_flow": "seed_fact_patient_flow",
    "open_sessions": "seed_open_sessions",
    "bed_state": "seed_bed_state",
    "patient_department_state": "seed_patient_location",
    "control": "seed_control",
}


def run_sql(now_sql: str = NOW_SQL, now_text: str = NOW_TEXT, cut_sql: str | None = None) -> dict[str, str]:
    """SQL of every gold table after one run with clock ``now`` whose batch
    also stops at ``cut`` (a daily run), plus the batch itself."""
    def adapt(sql: str) -> str:
        sql = sql.replace(NOW_SQL, now_sql).replace(NOW_TEXT, now_text)
        if cut_sql:
            sql = sql.replace("WHERE silver.activity_time > mark.m AND",
                              f"WHERE silver.activity_time > mark.m AND silver.activity_time <= {cut_sql} AND")
        return sql
    return {
        "batch": adapt(READ_INCREMENT_SQL),
        "dim_patient": adapt(SCD2_MERGE_SQL),
        "dim_department": adapt(INSERT_DEPARTMENTS_SQL),
        "fact_patient_flow": adapt(CLOSE_FACTS_SQL),
        "open_sessions": adapt(CLOSE_SESSIONS_SQL),
        "bed_state": adapt(RELEASE_BEDS_SQL),
        "patient_department_state": adapt(UPSERT_LOCATION_SQL),
        "control": adapt(ADVANCE_HIGH_WATER_SQL),
    }
