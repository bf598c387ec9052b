"""Reference SQL (DuckDB) for the bronze/silver queries, over tables
registered under their own names.  Used by the tests as an independent
statement of what the Spark code must return."""

# Cleaning clock of the batch silver job, as SQL text.
CLEANING_CLOCK_SQL = "TIMESTAMP '2025-05-01 00:00:00'"

# One row per topic record: position, broker time and the parsed payload.
# A string field of another JSON type, or an int field that is not an
# integer, is null; text that is not one JSON object gives all nulls.
PARSED_RECORDS_CTE = """
rec AS (
  SELECT "partition" AS part, "offset" AS off, "timestamp" AT TIME ZONE 'UTC' AS ts,
         try(decode(value)) AS txt
  FROM adt_messages
),
obj AS (
  SELECT part, off, ts,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM rec
),
fields AS (
  SELECT part, off, ts,
    CASE WHEN json_type(j, '$.patient_id') = 'VARCHAR' THEN json_extract_string(j, '$.patient_id') END AS patient_id,
    CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN json_extract_string(j, '$.gender') END AS gender,
    CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
    CASE WHEN json_type(j, '$.department') = 'VARCHAR' THEN json_extract_string(j, '$.department') END AS department,
    CASE WHEN json_type(j, '$.hospital_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.hospital_id') AS INTEGER) END AS hospital_id,
    CASE WHEN json_type(j, '$.bed_id') = 'VARCHAR' THEN json_extract_string(j, '$.bed_id') END AS bed_id,
    CASE WHEN json_type(j, '$.activity_type') = 'VARCHAR' THEN json_extract_string(j, '$.activity_type') END AS activity_type,
    CASE WHEN json_type(j, '$.activity_time') = 'VARCHAR' THEN json_extract_string(j, '$.activity_time') END AS time_text
  FROM obj
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(time_text, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
         THEN TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
         ELSE TRY_CAST(time_text AS TIMESTAMP) END AS parsed_time
  FROM fields
)"""

# Silver rows for a clock given as SQL text in place of {clock}.
SILVER_CTE_TEMPLATE = PARSED_RECORDS_CTE + """,
clamped AS (
  SELECT *, CASE WHEN parsed_time IS NULL OR parsed_time > {clock} THEN {clock}
                 ELSE parsed_time END AS activity_time
  FROM timed
),
dedup AS (
  SELECT * FROM clamped
  QUALIFY row_number() OVER (PARTITION BY patient_id, bed_id, activity_type, activity_time
                             ORDER BY ts, part, off) = 1
),
silver AS (
  SELECT patient_id,
         CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
         age, department, hospital_id, bed_id, activity_type, activity_time,
         (CASE WHEN upper(gender) IN ('M', 'MALE', 'F', 'FEMALE') THEN false ELSE true END) AS unknown_gender,
         (age <= 0 OR age > 110) AS invalid_age
  FROM dedup
)"""

SILVER_CTE = SILVER_CTE_TEMPLATE.format(clock=CLEANING_CLOCK_SQL)

SILVER_CLEAN_BATCH_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

# Positions of records that are not a JSON event.  DuckDB cannot decode
# invalid UTF-8 with replacement, so this states the selection, not the text.
UNPARSEABLE_POSITIONS_SQL = """
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM (SELECT *, try(decode(value)) AS txt FROM adt_messages)
WHERE NOT coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT'
                   AND json_type(txt, '$.patient_id') = 'VARCHAR', false)
"""

QUALITY_FLAG_SUMMARY_SQL = "WITH " + SILVER_CTE + f"""
SELECT hospital_id,
       count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE unknown_gender)::BIGINT AS unknown_gender_rows,
       count(*) FILTER (WHERE invalid_age)::BIGINT AS invalid_age_rows,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS missing_age_rows,
       count(*) FILTER (WHERE activity_time = {CLEANING_CLOCK_SQL})::BIGINT AS clamped_time_rows
FROM silver GROUP BY hospital_id
"""

# The silver stream's result: logical micro-batches are UTC hours of broker
# time, each with its clock (largest broker time) and watermark (largest
# clamped time of all earlier hours minus 10 minutes).
_STREAM_CTE = PARSED_RECORDS_CTE + """,
hourly AS (SELECT *, date_trunc('hour', ts) AS hr, max(ts) OVER (PARTITION BY date_trunc('hour', ts)) AS clock
           FROM timed),
clamped AS (
  SELECT *, CASE WHEN parsed_time IS NULL OR parsed_time > clock THEN clock ELSE parsed_time END AS activity_time
  FROM hourly
),
hour_max AS (SELECT hr, max(activity_time) AS m FROM clamped GROUP BY hr),
marks AS (
  SELECT hr, max(m) OVER (ORDER BY hr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 10 MINUTE AS watermark
  FROM hour_max
),
judged AS (
  SELECT c.*, k.watermark, (k.watermark IS NOT NULL AND c.activity_time <= k.watermark) AS is_late
  FROM clamped c JOIN marks k USING (hr)
),
emitted AS (
  SELECT * FROM judged WHERE NOT is_late
  QUALIFY row_number() OVER (PARTITION BY patient_id, bed_id, activity_type, activity_time
                             ORDER BY hr, ts, part, off) = 1
)"""

_STREAM_ROWS = """SELECT patient_id,
       CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
       age, department, hospital_id, bed_id, activity_type, activity_time,
       (CASE WHEN upper(gender) IN ('M', 'MALE', 'F', 'FEMALE') THEN false ELSE true END) AS unknown_gender,
       (age <= 0 OR age > 110) AS invalid_age
"""

# The rows the silver stream emits, as a CTE named silver.
STREAM_SILVER_CTE = _STREAM_CTE + f""",
silver AS (
{_STREAM_ROWS}FROM emitted
)"""

SILVER_STREAM_SQL = "WITH " + STREAM_SILVER_CTE + "\nSELECT * FROM silver"

# The same with late events added: one row for every event key, an emitted one if there is any.
SILVER_BACKFILLED_SQL = "WITH " + _STREAM_CTE + f"""
{_STREAM_ROWS}FROM judged
QUALIFY row_number() OVER (PARTITION BY patient_id, bed_id, activity_type, activity_time ORDER BY is_late, ts, part, off) = 1
"""

LATE_EVENTS_SQL = "WITH " + _STREAM_CTE + """
SELECT patient_id, bed_id, activity_type, activity_time, watermark FROM judged WHERE is_late
"""

# Clean silver rows numbered by (time, patient, bed, type) with the six
# faults applied by id mod 120 and rows with id mod 97 = 0 repeated.
INJECT_FAULTS_SQL = "WITH " + SILVER_CTE + """,
clean AS (
  SELECT (row_number() OVER (ORDER BY activity_time NULLS FIRST, patient_id NULLS FIRST,
                                      bed_id NULLS FIRST, activity_type NULLS FIRST) - 1)::BIGINT AS id,
         patient_id, gender, age, department, hospital_id, bed_id, activity_type, activity_time
  FROM silver WHERE unknown_gender = false AND invalid_age = false
),
donors AS (
  SELECT *, id % 120 AS m, id // 120 AS r,
    last_value(CASE WHEN id % 120 >= 6 THEN patient_id END IGNORE NULLS) OVER w AS dp,
    last_value(CASE WHEN id % 120 >= 6 THEN id END IGNORE NULLS) OVER w AS did,
    last_value(CASE WHEN id % 120 >= 6 THEN bed_id END IGNORE NULLS) OVER w AS db
  FROM clean
  WINDOW w AS (PARTITION BY hospital_id, activity_type ORDER BY id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
faulted AS (
  SELECT id,
    CASE WHEN m = 0 AND did IS NOT NULL THEN dp WHEN m = 2 THEN 'X' || CAST(id AS VARCHAR)
         ELSE patient_id END AS patient_id,
    CASE WHEN m = 5 THEN (['M', 'F', 'Unknown'])[r % 3 + 1] ELSE gender END AS gender,
    CASE WHEN m = 4 THEN (CASE WHEN r % 2 = 0 THEN -5 ELSE 150 END) ELSE age END AS age,
    department, hospital_id,
    CASE WHEN m = 1 AND did IS NOT NULL THEN db ELSE bed_id END AS bed_id,
    CASE WHEN m = 2 THEN 'Discharge' ELSE activity_type END AS activity_type,
    CASE WHEN m = 3 THEN activity_time + to_hours(CAST(1 + r % 72 AS INTEGER)) ELSE activity_time END AS activity_time
  FROM donors
)
SELECT f.* FROM faulted f, (SELECT unnest([0, 1]) AS c) copies
WHERE copies.c = 0 OR f.id % 97 = 0
"""
