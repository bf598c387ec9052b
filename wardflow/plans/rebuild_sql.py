"""Reference SQL (DuckDB) of the star rebuilt in event order."""

from wardflow.plans.capacity_sql import STAYS_IN_EVENT_ORDER_SQL
from wardflow.plans.silver_sql import SILVER_CLEAN_BATCH_SQL

STAR_REBUILD_SQL = f"""
WITH silver AS MATERIALIZED ({SILVER_CLEAN_BATCH_SQL}),
stays AS ({STAYS_IN_EVENT_ORDER_SQL}),
seen AS (SELECT patient_id, activity_time, gender, age FROM silver WHERE patient_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY patient_id, activity_time ORDER BY gender NULLS FIRST, age NULLS FIRST) = 1),
versions AS (SELECT patient_id, activity_time AS since FROM seen
             WINDOW w AS (PARTITION BY patient_id ORDER BY activity_time)
             QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w OR age IS DISTINCT FROM lag(age) OVER w),
opened AS (SELECT s.*, e.department, e.hospital_id FROM stays s
           JOIN silver e ON e.activity_type = 'Admission' AND (e.patient_id, e.bed_id, e.activity_time) = (s.patient_id, s.bed_id, s.admission_time)
           QUALIFY row_number() OVER (PARTITION BY s.patient_id, s.admission_time ORDER BY s.bed_id) = 1),
linked AS (SELECT o.*, (SELECT max(since) FROM versions v WHERE v.patient_id = o.patient_id AND v.since <= o.admission_time) AS since FROM opened o)
SELECT sha256(concat_ws('||', patient_id, CAST(admission_time AS VARCHAR))) AS fact_key, sha256(concat_ws('||', patient_id, CAST(since AS VARCHAR))) AS patient_sk,
       sha256(concat_ws('||', department, hospital_id)) AS department_sk, admission_time, discharge_time, admission_time::DATE AS admission_date,
       (epoch_us(discharge_time) // 1000000 - epoch_us(admission_time) // 1000000) / 3600.0 AS length_of_stay_hours, discharge_time IS NULL AS is_currently_admitted, bed_id
FROM linked
"""
