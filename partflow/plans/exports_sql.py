"""Reference SQL (DuckDB dialect) stating what the export jobs return."""

from partflow.plans.segments_sql import SEGMENT_OBJECTS

#: one export line per exportable object: customer, day and the TSV line
EXPORT_LINES = SEGMENT_OBJECTS + """
, export_lines AS (
    SELECT customer_id, dt,
           coalesce(user_id, 'null') || chr(9) ||
           array_to_string(list_transform(segments, lambda s: coalesce(s, 'null')), ',') AS data
    FROM seg WHERE customer_id IS NOT NULL AND segments IS NOT NULL),
targets AS (
    SELECT DISTINCT rtrim(prefix, '/') || '/dt=' || strftime(export_date, '%Y%m%d') || '/' ||
           stamp || '-' || customer_id || '-user.tsv.gz' AS target, customer_id, export_date
    FROM export_requests WHERE customer_id IS NOT NULL)
"""

STAGED_SEGMENT_EXPORT_SQL = EXPORT_LINES + """
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY data) - 1)::BIGINT AS line_index, data
FROM targets t JOIN export_lines l ON l.customer_id = t.customer_id AND l.dt = t.export_date
"""

STAGED_EXPORT_STATUS_SQL = EXPORT_LINES + """
, counts AS (SELECT customer_id, dt, count(*)::BIGINT AS n FROM export_lines GROUP BY ALL)
SELECT target, t.customer_id, export_date, coalesce(n, 0)::BIGINT AS n_lines,
       CASE WHEN n > 0 THEN 'ok' ELSE 'missing' END AS status
FROM targets t LEFT JOIN counts c ON c.customer_id = t.customer_id AND c.dt = t.export_date
"""

DIRECT_SEGMENT_EXPORT_SQL = EXPORT_LINES + """
SELECT customer_id, data FROM export_lines
"""

DAILY_CUSTOMER_EXPORT_SQL = EXPORT_LINES + """
SELECT customer_id, dt,
       (row_number() OVER (PARTITION BY customer_id, dt ORDER BY data) - 1)::BIGINT AS line_index, data
FROM export_lines
WHERE customer_id IN (SELECT customer_id FROM accounts WHERE status = 'active')
"""

EXPORT_REQUEST_VALIDATION_SQL = EXPORT_LINES + """
, reqs AS (SELECT DISTINCT run_id, customer_id, export_date FROM export_requests)
SELECT run_id, customer_id, CASE
    WHEN customer_id IS NULL THEN 'null_customer'
    WHEN customer_id NOT IN (SELECT customer_id FROM accounts) THEN 'unknown_customer'
    WHEN NOT EXISTS (SELECT 1 FROM export_lines l WHERE l.customer_id = r.customer_id
                     AND l.dt = r.export_date) THEN 'no_data'
    ELSE 'ok' END AS status
FROM reqs r
"""

EXPORT_DUPLICATE_TARGETS_SQL = """
WITH named AS (
    SELECT rtrim(prefix, '/') || '/dt=' || strftime(export_date, '%Y%m%d') || '/' ||
           stamp || '-' || customer_id || '-user.tsv.gz' AS target, run_id
    FROM export_requests WHERE customer_id IS NOT NULL)
SELECT target, count(DISTINCT run_id)::BIGINT AS n_runs, list_sort(list(DISTINCT run_id)) AS run_ids
FROM named GROUP BY target HAVING count(DISTINCT run_id) >= 2
"""

EXPORT_RUN_SUMMARY_SQL = EXPORT_LINES + """
, counts AS (SELECT customer_id, dt, count(*)::BIGINT AS n FROM export_lines GROUP BY ALL),
asked AS (SELECT DISTINCT run_id, customer_id, export_date FROM export_requests
          WHERE customer_id IS NOT NULL),
runs AS (SELECT run_id, min(export_date) AS export_date FROM export_requests GROUP BY run_id)
SELECT r.run_id, r.export_date, count(a.customer_id)::BIGINT AS n_customers,
       count(c.n)::BIGINT AS n_delivered, coalesce(sum(c.n), 0)::BIGINT AS n_lines
FROM runs r LEFT JOIN asked a ON a.run_id = r.run_id
LEFT JOIN counts c ON c.customer_id = a.customer_id AND c.dt = a.export_date
GROUP BY r.run_id, r.export_date
"""

LATE_EXPORT_REFRESH_SQL = SEGMENT_OBJECTS + """
, named AS (SELECT rtrim(prefix, '/') || '/dt=' || strftime(export_date, '%Y%m%d') || '/' ||
                   stamp || '-' || customer_id || '-user.tsv.gz' AS target, customer_id, export_date, requested_at
            FROM export_requests WHERE customer_id IS NOT NULL),
written AS (SELECT target, customer_id, export_date, max(requested_at) AS written_at FROM named GROUP BY ALL)
SELECT target, written_at, count(*) FILTER (WHERE arrived_at <= written_at)::BIGINT AS n_sent,
       count(*) FILTER (WHERE arrived_at > written_at)::BIGINT AS n_late
FROM written w LEFT JOIN seg s ON s.customer_id = w.customer_id AND s.dt = w.export_date AND s.segments IS NOT NULL
GROUP BY target, written_at
"""
