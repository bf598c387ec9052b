"""Reference SQL (DuckDB) for the consistency checks and point-in-time lookup."""

STAR_CONSISTENCY_CHECK_SQL = """
WITH v AS (SELECT DISTINCT * FROM seed_dim_patient),
sess AS (SELECT DISTINCT sha256(patient_id || '||' || CAST(admission_time AT TIME ZONE 'UTC' AS VARCHAR)) AS k
         FROM seed_open_sessions),
open_f AS (SELECT DISTINCT fact_key FROM seed_fact_patient_flow WHERE is_currently_admitted)
SELECT 'multiple_current' AS "check", patient_id AS item FROM v WHERE is_current
  GROUP BY patient_id HAVING count(DISTINCT surrogate_key) > 1
UNION ALL
SELECT DISTINCT 'overlapping_versions', a.patient_id FROM v a JOIN v b
  ON a.patient_id = b.patient_id AND a.surrogate_key < b.surrogate_key
  AND greatest(a.effective_from, b.effective_from)
      < least(coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
              coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
UNION ALL
SELECT 'open_fact_without_session', fact_key FROM open_f WHERE fact_key NOT IN (SELECT k FROM sess)
UNION ALL
SELECT 'session_without_open_fact', k FROM sess WHERE k NOT IN (SELECT fact_key FROM open_f)
UNION ALL
SELECT DISTINCT 'negative_stay', fact_key FROM seed_fact_patient_flow WHERE length_of_stay_hours < 0
UNION ALL
SELECT 'bed_double_booked', bed_id FROM seed_bed_state GROUP BY bed_id HAVING count(*) > 1
"""

PATIENT_VERSIONS_AS_OF_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM seed_dim_patient
  WHERE effective_from <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
    AND (effective_to IS NULL OR TIMESTAMPTZ '2025-02-15 00:00:00+00' < effective_to)
)
SELECT patient_id, gender, age, surrogate_key FROM v
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY effective_from DESC, surrogate_key DESC) = 1
"""
