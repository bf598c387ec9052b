"""Reference SQL (DuckDB) for the KPI views over the seed star."""

_CURRENT = ("(SELECT DISTINCT surrogate_key, gender FROM seed_dim_patient WHERE is_current)")
_ALL = "(SELECT DISTINCT surrogate_key, gender FROM seed_dim_patient)"
_DEPT = "(SELECT DISTINCT surrogate_key, department FROM seed_dim_department)"


def _joined(versions: str, with_department: bool) -> str:
    sql = f"seed_fact_patient_flow f JOIN {versions} p ON f.patient_sk = p.surrogate_key"
    if with_department:
        sql += f" JOIN {_DEPT} d ON f.department_sk = d.surrogate_key"
    return sql


BED_OCCUPANCY_SQL = f"""
SELECT p.gender,
       100.0 * count(*) FILTER (WHERE f.is_currently_admitted AND f.bed_id IS NOT NULL)
         / nullif(count(DISTINCT f.bed_id), 0) AS bed_occupancy_percent
FROM {_joined(_CURRENT, False)} GROUP BY p.gender
"""

BED_TURNOVER_RATE_SQL = f"""
SELECT p.gender, count(DISTINCT f.fact_key) / nullif(count(DISTINCT f.bed_id), 0) AS bed_turnover_rate
FROM {_joined(_CURRENT, False)} GROUP BY p.gender
"""

PATIENT_DEMOGRAPHICS_SQL = f"""
SELECT p.gender, count(*) FILTER (WHERE f.is_currently_admitted)::BIGINT AS total_patients
FROM {_joined(_CURRENT, False)} GROUP BY p.gender
"""


def _avg_duration(versions: str) -> str:
    return f"""
SELECT d.department, p.gender, avg(f.length_of_stay_hours) AS avg_treatment_duration
FROM {_joined(versions, True)} GROUP BY d.department, p.gender
"""


def _volume(versions: str) -> str:
    return f"""
SELECT f.admission_date, p.gender, count(DISTINCT f.fact_key)::BIGINT AS patient_count
FROM {_joined(versions, False)} GROUP BY f.admission_date, p.gender
"""


def _overstay(versions: str) -> str:
    return f"""
SELECT d.department, p.gender, count(DISTINCT f.patient_sk)::BIGINT AS overstay_count
FROM {_joined(versions, True)} WHERE f.length_of_stay_hours > 50 GROUP BY d.department, p.gender
"""


AVG_TREATMENT_DURATION_SQL = _avg_duration(_CURRENT)
AVG_TREATMENT_DURATION_HISTORY_SQL = _avg_duration(_ALL)
PATIENT_VOLUME_TREND_SQL = _volume(_CURRENT)
PATIENT_VOLUME_TREND_HISTORY_SQL = _volume(_ALL)
OVERSTAY_PATIENTS_SQL = _overstay(_CURRENT)
OVERSTAY_PATIENTS_HISTORY_SQL = _overstay(_ALL)

DEPARTMENT_INFLOW_SQL = f"""
SELECT d.department, p.gender, count(*) FILTER (WHERE f.is_currently_admitted)::BIGINT AS patient_count
FROM {_joined(_CURRENT, True)} GROUP BY d.department, p.gender
"""

TABLE_COUNTS_SQL = """
SELECT 'dim_patient' AS table_name, count(*)::BIGINT AS row_count FROM seed_dim_patient
UNION ALL SELECT 'dim_department', count(*)::BIGINT FROM seed_dim_department
UNION ALL SELECT 'fact_patient_flow', count(*)::BIGINT FROM seed_fact_patient_flow
"""

PREVIEW_FACTS_SQL = """
SELECT * FROM seed_fact_patient_flow ORDER BY fact_key LIMIT 10
"""

STAR_FACTS_SQL = "SELECT * FROM seed_fact_patient_flow"

KPI_VIEW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in [
        ("vw_bed_occupancy", BED_OCCUPANCY_SQL),
        ("vw_bed_turnover_rate", BED_TURNOVER_RATE_SQL),
        ("vw_patient_demographics", PATIENT_DEMOGRAPHICS_SQL),
        ("vw_avg_treatment_duration", AVG_TREATMENT_DURATION_SQL),
        ("vw_patient_volume_trend", PATIENT_VOLUME_TREND_SQL),
        ("vw_department_inflow", DEPARTMENT_INFLOW_SQL),
        ("vw_overstay_patients", OVERSTAY_PATIENTS_SQL),
    ])

# Stays in a bed at the end of each day per department, as of the run clock.
DAILY_CENSUS_SQL = """
WITH spans AS (
  SELECT f.bed_id, f.department_sk, f.admission_date,
         CAST(coalesce(f.discharge_time AT TIME ZONE 'UTC', TIMESTAMP '2025-05-01 06:00:00') AS DATE)
           - 1 AS last_day
  FROM seed_fact_patient_flow f
  WHERE f.admission_time AT TIME ZONE 'UTC' < TIMESTAMP '2025-05-01 06:00:00'
),
days AS (
  SELECT bed_id, department_sk, CAST(unnest(range(admission_date, last_day + 1, INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM spans WHERE last_day >= admission_date
)
SELECT d.census_date, dep.department, count(*)::BIGINT AS patients_in_bed,
       count(DISTINCT d.bed_id)::BIGINT AS beds_in_use
FROM days d
LEFT JOIN (SELECT DISTINCT surrogate_key, department FROM seed_dim_department) dep
  ON d.department_sk = dep.surrogate_key
GROUP BY d.census_date, dep.department
"""

# Closed stays with another stay of the same patient admitted within 30
# days after discharge, per department of the closed stay.
READMISSIONS_SQL = """
WITH stays AS (
  SELECT f.*, v.patient_id
  FROM seed_fact_patient_flow f
  JOIN (SELECT DISTINCT surrogate_key, patient_id FROM seed_dim_patient) v ON f.patient_sk = v.surrogate_key
),
closed AS (
  SELECT c.*, (SELECT min(n.admission_time) FROM stays n
               WHERE n.patient_id = c.patient_id AND n.admission_time >= c.discharge_time
                 AND (n.admission_time > c.discharge_time OR n.discharge_time IS DISTINCT FROM n.admission_time)) AS nxt
  FROM stays c WHERE c.discharge_time IS NOT NULL)
SELECT d.department, count(*)::BIGINT AS index_stays,
       count(*) FILTER (WHERE nxt >= discharge_time AND nxt <= discharge_time + INTERVAL 30 DAY)::BIGINT
         AS readmissions,
       count(*) FILTER (WHERE nxt >= discharge_time AND nxt <= discharge_time + INTERVAL 30 DAY) / count(*)
         AS readmission_rate
FROM closed c
LEFT JOIN (SELECT DISTINCT surrogate_key, department FROM seed_dim_department) d ON c.department_sk = d.surrogate_key
GROUP BY d.department
"""
