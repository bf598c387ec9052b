"""Reference SQL (DuckDB) for the bed inventory, occupancy and per-bed stay queries."""

from wardflow.plans.silver_sql import SILVER_CTE, STREAM_SILVER_CTE

BED_INVENTORY_SQL = """
SELECT printf('H%02d-%s-B%03d', w.hospital_id, upper(substr(w.department, 1, 3)), n.b) AS bed_id,
       w.hospital_id, w.department, w.ward_id
FROM ward_capacity w,
     LATERAL (SELECT unnest(generate_series(w.first_bed, w.first_bed + w.beds - 1)) AS b) n
WHERE w.beds > 0
"""

FREE_BEDS_SQL = f"""
SELECT i.bed_id, i.hospital_id, i.department FROM ({BED_INVENTORY_SQL}) i
WHERE NOT EXISTS (SELECT 1 FROM seed_bed_state s WHERE s.bed_id = i.bed_id)
"""

OCCUPANCY_BY_DEPARTMENT_SQL = f"""
WITH cap AS (
  SELECT hospital_id, department, sum(beds)::BIGINT AS capacity FROM ward_capacity
  GROUP BY hospital_id, department
),
occ AS (
  SELECT i.hospital_id, i.department, count(DISTINCT i.bed_id)::BIGINT AS occupied_beds
  FROM ({BED_INVENTORY_SQL}) i
  WHERE EXISTS (SELECT 1 FROM seed_bed_state s WHERE s.bed_id = i.bed_id)
  GROUP BY i.hospital_id, i.department
)
SELECT c.hospital_id, c.department, c.capacity, coalesce(o.occupied_beds, 0)::BIGINT AS occupied_beds,
       100.0 * coalesce(o.occupied_beds, 0) / nullif(c.capacity, 0) AS occupancy_percent
FROM cap c LEFT JOIN occ o ON o.hospital_id = c.hospital_id AND o.department = c.department
"""

# Stays per bed in event order, walked one event at a time by a recursive
# CTE: an admission takes a free bed, its occupant's discharge frees it.
STAYS_IN_EVENT_ORDER_SQL_TEMPLATE = """
WITH RECURSIVE {silver_cte},
ev AS (
  SELECT bed_id, activity_time AS t, CASE WHEN activity_type = 'Discharge' THEN 0 ELSE 1 END AS k,
         patient_id AS p,
         row_number() OVER (PARTITION BY bed_id ORDER BY activity_time,
                            CASE WHEN activity_type = 'Discharge' THEN 0 ELSE 1 END, patient_id) AS rn
  FROM silver
  WHERE patient_id IS NOT NULL AND bed_id IS NOT NULL AND activity_type IN ('Admission', 'Discharge')
),
init AS (
  SELECT bed_id, arg_min(patient_id, (occupied_since, patient_id)) AS p,
         min(occupied_since AT TIME ZONE 'UTC') AS since
  FROM seed_bed_state WHERE bed_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY bed_id
),
beds AS (SELECT bed_id FROM ev UNION SELECT bed_id FROM init),
walk(bed_id, rn, occ, since, opened, prev_occ, prev_since, closed_t) AS (
  SELECT b.bed_id, 0::BIGINT, i.p, i.since, i.p IS NOT NULL, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP
  FROM beds b LEFT JOIN init i USING (bed_id)
  UNION ALL
  SELECT w.bed_id, e.rn,
    CASE WHEN e.k = 1 AND w.occ IS NULL THEN e.p WHEN e.k = 0 AND w.occ = e.p THEN NULL ELSE w.occ END,
    CASE WHEN e.k = 1 AND w.occ IS NULL THEN e.t WHEN e.k = 0 AND w.occ = e.p THEN NULL ELSE w.since END,
    e.k = 1 AND w.occ IS NULL,
    w.occ, w.since,
    CASE WHEN e.k = 0 AND w.occ = e.p THEN e.t END
  FROM walk w JOIN ev e ON e.bed_id = w.bed_id AND e.rn = w.rn + 1
)
SELECT o.bed_id, o.occ AS patient_id, o.since AS admission_time, c.closed_t AS discharge_time
FROM walk o
LEFT JOIN walk c ON c.bed_id = o.bed_id AND c.closed_t IS NOT NULL
                AND c.prev_occ = o.occ AND c.prev_since = o.since
WHERE o.opened
"""

STAYS_IN_EVENT_ORDER_SQL = STAYS_IN_EVENT_ORDER_SQL_TEMPLATE.format(silver_cte=SILVER_CTE.strip())
STAYS_IN_EVENT_ORDER_STREAM_SQL = STAYS_IN_EVENT_ORDER_SQL_TEMPLATE.format(
    silver_cte=STREAM_SILVER_CTE.strip())
