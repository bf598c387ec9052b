"""Reference SQL (DuckDB) for the bed planning queries."""

from wardflow.plans.capacity_sql import BED_INVENTORY_SQL

# Counts the beds in use afresh at every midnight and every admission.
PEAK_BED_LOAD_SQL = f"""
WITH beds AS (SELECT DISTINCT bed_id, hospital_id, department FROM ({BED_INVENTORY_SQL})),
wards AS (SELECT hospital_id, department, count(*) AS capacity FROM beds GROUP BY ALL),
f AS (SELECT bed_id, admission_time AT TIME ZONE 'UTC' AS a, discharge_time AT TIME ZONE 'UTC' AS d FROM seed_fact_patient_flow),
days AS (SELECT unnest(generate_series(date_trunc('day', min(a)), date_trunc('day', greatest(max(a), max(d))), INTERVAL 1 DAY)) AS instant FROM f),
used AS (SELECT f.a, f.d, beds.* FROM f JOIN beds USING (bed_id)),
moments AS (SELECT hospital_id, department, CAST(instant AS TIMESTAMP) AS instant FROM wards, days UNION SELECT hospital_id, department, a FROM used),
levels AS (
  SELECT m.hospital_id, m.department, m.instant, count(DISTINCT u.bed_id) AS n
  FROM moments m LEFT JOIN used u
    ON u.hospital_id = m.hospital_id AND u.department = m.department AND u.a <= m.instant AND (u.d IS NULL OR m.instant < u.d)
  GROUP BY ALL
)
SELECT hospital_id, department, CAST(instant AS DATE) AS day, any_value(capacity), max(n), arg_min(instant, (-n, instant)), 100.0 * max(n) / any_value(capacity)
FROM levels JOIN wards USING (hospital_id, department) GROUP BY hospital_id, department, CAST(instant AS DATE)
"""

# Looks up the risk of each of the 24 hours ahead for every open stay.
EXPECTED_DISCHARGES_SQL = """
WITH stays AS (
  SELECT d.hospital_id, d.department, f.is_currently_admitted AS open, row_number() OVER () AS id,
         CAST(floor(CASE WHEN f.is_currently_admitted
                         THEN (epoch(TIMESTAMP '2025-03-01') - floor(epoch(f.admission_time AT TIME ZONE 'UTC'))) / 3600
                         ELSE f.length_of_stay_hours END) AS BIGINT) AS h
  FROM seed_fact_patient_flow f
  JOIN (SELECT DISTINCT surrogate_key, hospital_id, department FROM seed_dim_department) d ON f.department_sk = d.surrogate_key
),
ended AS (SELECT department, h, count(*) AS n FROM stays WHERE NOT open AND h IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT e.department, e.h, any_value(e.n) / count(*) AS risk
  FROM ended e JOIN stays s ON s.department IS NOT DISTINCT FROM e.department AND s.h >= e.h GROUP BY ALL
),
chances AS (
  SELECT s.id, s.hospital_id, s.department, 1 - coalesce(product(1 - r.risk), 1) AS chance
  FROM stays s LEFT JOIN risks r ON r.department IS NOT DISTINCT FROM s.department AND r.h BETWEEN s.h + 1 AND s.h + 24
  WHERE s.open GROUP BY ALL
)
SELECT hospital_id, department, count(*), sum(chance) FROM chances GROUP BY ALL
"""
