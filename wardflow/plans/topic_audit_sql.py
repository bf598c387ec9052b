"""Reference SQL (DuckDB) of the topic audit."""

TOPIC_LOSS_REPORT_SQL = """
WITH o AS (SELECT partition, "offset" AS o, count(*) AS n, min(timestamp) AS t FROM adt_messages GROUP BY ALL),
runs AS (SELECT partition, min(o) AS first_offset, max(o) AS last_offset, sum(n)::BIGINT AS records, min_by(t, o) AS start_time, max_by(t, o) AS end_time
         FROM (SELECT *, o - row_number() OVER (PARTITION BY partition ORDER BY o) AS island FROM o) GROUP BY partition, island),
nexts AS (SELECT *, lead(first_offset) OVER w AS next_offset, lead(start_time) OVER w AS next_time FROM runs WINDOW w AS (PARTITION BY partition ORDER BY first_offset))
SELECT partition, first_offset, last_offset, false AS lost, records, start_time, end_time FROM runs
UNION ALL
SELECT partition, last_offset + 1, next_offset - 1, true, 0, end_time, next_time FROM nexts WHERE next_offset IS NOT NULL
"""
