"""Reference SQL (DuckDB dialect) for the change files."""

from partflow.plans.segments_sql import SEGMENT_OBJECTS

EXPORT_DELTA_SQL = SEGMENT_OBJECTS + """,
users AS (
    SELECT customer_id, dt, coalesce(user_id, 'null') AS user_id,
           list_sort(list(coalesce(user_id, 'null') || chr(9) ||
                          array_to_string(list_transform(segments, lambda s: coalesce(s, 'null')), ','))) AS lines
    FROM seg JOIN (SELECT DISTINCT customer_id FROM accounts WHERE status = 'active') USING (customer_id)
    WHERE segments IS NOT NULL AND dt IS NOT NULL GROUP BY ALL),
files AS (
    SELECT customer_id, dt, lag(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS previous
    FROM (SELECT DISTINCT customer_id, dt FROM users)),
now AS (SELECT f.customer_id, f.dt, u.user_id, u.lines FROM files f JOIN users u USING (customer_id, dt)),
before AS (SELECT f.customer_id, f.dt, u.user_id, u.lines FROM files f JOIN users u ON u.customer_id = f.customer_id AND u.dt = f.previous)
SELECT customer_id, dt, user_id,
       CASE WHEN b.lines IS NULL THEN 'added' WHEN n.lines IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(n.lines, []) AS lines
FROM now n FULL JOIN before b USING (customer_id, dt, user_id)
WHERE n.lines IS DISTINCT FROM b.lines
"""
