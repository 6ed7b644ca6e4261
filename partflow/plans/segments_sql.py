"""Reference SQL (DuckDB dialect) stating what the segment-feed jobs return.

Each statement reads the feed tables as relations named after them and is
used by the tests to check the Spark jobs on small data.
"""

#: segment-feed lines that are JSON objects, with day, ids and segment list
SEGMENT_OBJECTS = r"""
WITH seg_raw AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT' AS is_obj
    FROM segment_lines),
seg_json AS (
    SELECT line_id, path, line_no, line, arrived_at,
           CASE WHEN is_obj THEN CAST(line AS JSON) END AS j
    FROM seg_raw WHERE is_obj),
seg AS (
    SELECT line_id, path, line_no, line, arrived_at,
           TRY_CAST(NULLIF(regexp_extract(path, '^dt=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS dt,
           j->>'$.customerId' AS customer_id,
           j->>'$.userId' AS user_id,
           CAST(j->'$.segments' AS VARCHAR[]) AS segments
    FROM seg_json),
member AS (
    SELECT DISTINCT customer_id, user_id, dt, s AS segment
    FROM (SELECT customer_id, user_id, dt, unnest(segments) AS s FROM seg
          WHERE customer_id IS NOT NULL AND user_id IS NOT NULL)
    WHERE s IS NOT NULL)
"""

SEGMENT_LINES_PER_CUSTOMER_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, count(*)::BIGINT AS n_lines, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT dt)::BIGINT AS n_days,
       count_if(segments IS NULL)::BIGINT AS n_no_segments
FROM seg WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SEGMENT_REACH_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, segment, count(DISTINCT user_id)::BIGINT AS users
FROM member GROUP BY customer_id, segment
"""

SEGMENT_REACH_DAILY_SQL = SEGMENT_OBJECTS + """
SELECT dt, customer_id, segment, count(DISTINCT user_id)::BIGINT AS users
FROM member GROUP BY dt, customer_id, segment
"""

TOP_SEGMENTS_PER_CUSTOMER_SQL = SEGMENT_OBJECTS + """
, reach AS (SELECT customer_id, segment, count(DISTINCT user_id)::BIGINT AS users
            FROM member GROUP BY customer_id, segment),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY users DESC, CAST(segment AS HUGEINT), segment) AS rank FROM reach)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, segment, users FROM ranked WHERE rank <= 10
"""

CUSTOMER_DAILY_VOLUME_SQL = SEGMENT_OBJECTS + """
SELECT dt, customer_id, count(*)::BIGINT AS lines, count(DISTINCT user_id)::BIGINT AS users,
       sum(coalesce(len(list_filter(segments, lambda x: x IS NOT NULL)), 0))::BIGINT AS entries
FROM seg WHERE customer_id IS NOT NULL GROUP BY dt, customer_id
"""

SEGMENT_PAIR_OVERLAP_SQL = SEGMENT_OBJECTS + """
, cu AS (SELECT DISTINCT customer_id, segment, user_id FROM member),
sizes AS (SELECT customer_id, segment, count(*)::BIGINT AS users FROM cu GROUP BY ALL),
pairs AS (SELECT a.customer_id, a.segment AS segment_a, b.segment AS segment_b,
                 count(*)::BIGINT AS shared
          FROM cu a JOIN cu b ON a.customer_id = b.customer_id AND a.user_id = b.user_id
           AND CAST(a.segment AS HUGEINT) < CAST(b.segment AS HUGEINT)
          GROUP BY ALL HAVING count(*) >= 20)
SELECT p.customer_id, segment_a, segment_b, shared, sa.users AS users_a, sb.users AS users_b
FROM pairs p JOIN sizes sa ON sa.customer_id = p.customer_id AND sa.segment = p.segment_a
JOIN sizes sb ON sb.customer_id = p.customer_id AND sb.segment = p.segment_b
"""

CUSTOMER_PAIR_OVERLAP_SQL = SEGMENT_OBJECTS + """
, cu AS (SELECT DISTINCT customer_id, user_id FROM seg
         WHERE customer_id IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT customer_id, count(*)::BIGINT AS users FROM cu GROUP BY ALL),
pairs AS (SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*)::BIGINT AS shared
          FROM cu a JOIN cu b ON a.user_id = b.user_id AND a.customer_id < b.customer_id
          GROUP BY ALL)
SELECT customer_a, customer_b, shared, sa.users AS users_a, sb.users AS users_b
FROM pairs JOIN sizes sa ON sa.customer_id = customer_a JOIN sizes sb ON sb.customer_id = customer_b
"""

SEGMENT_PARSE_SQL = SEGMENT_OBJECTS + """
SELECT line_id, dt, customer_id, user_id, segments FROM seg
"""

SEGMENT_QUARANTINE_SQL = r"""
SELECT line_id, CASE
    WHEN NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
        THEN 'malformed'
    WHEN json_extract_string(line, '$.customerId') IS NULL THEN 'no_customer'
    WHEN json_extract_string(line, '$.userId') IS NULL THEN 'no_user'
    WHEN json_type(line, '$.segments') IS NULL OR json_type(line, '$.segments') = 'NULL'
        THEN 'no_segments'
    END AS reason
FROM segment_lines
WHERE NOT regexp_full_match(line, '\s*') AND reason IS NOT NULL
"""

SEGMENT_UNKNOWN_CUSTOMERS_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, count(*)::BIGINT AS n_lines, count(DISTINCT user_id)::BIGINT AS n_users
FROM seg WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM accounts)
GROUP BY customer_id
"""

SEGMENT_LINE_DUPLICATES_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, count(*)::BIGINT AS n_lines, count(DISTINCT line)::BIGINT AS n_texts,
       count(DISTINCT {'dt': dt, 'u': user_id, 's': segments})::BIGINT AS n_records
FROM seg WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ACCOUNT_FEED_ACTIVITY_SQL = SEGMENT_OBJECTS + """
, act AS (SELECT customer_id, count(*)::BIGINT AS lines, count(DISTINCT dt)::BIGINT AS n_days,
                 max(dt) AS last_dt FROM seg WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT a.customer_id, a.status, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(n_days, 0)::BIGINT AS n_days, last_dt
FROM accounts a LEFT JOIN act USING (customer_id)
"""

SEGMENT_MEMBERSHIP_UPSERT_SQL = SEGMENT_OBJECTS + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, user_id
                  ORDER BY dt DESC, arrived_at DESC, path DESC, line_no DESC) AS rn
             FROM seg WHERE customer_id IS NOT NULL AND user_id IS NOT NULL
               AND segments IS NOT NULL)
SELECT customer_id, user_id, dt, segments FROM ranked WHERE rn = 1
"""

SEGMENT_MEMBERSHIP_HISTORY_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, user_id, segment, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT dt)::BIGINT AS n_days
FROM member GROUP BY customer_id, user_id, segment
"""

SEGMENT_MEMBERSHIP_CHANGES_SQL = SEGMENT_OBJECTS + """
, days AS (SELECT DISTINCT customer_id, user_id, dt FROM seg
           WHERE customer_id IS NOT NULL AND user_id IS NOT NULL),
sets AS (SELECT d.customer_id, d.user_id, d.dt,
                coalesce(list(DISTINCT m.segment) FILTER (WHERE m.segment IS NOT NULL), []) AS cur
         FROM days d LEFT JOIN member m USING (customer_id, user_id, dt) GROUP BY ALL),
seq AS (SELECT *, coalesce(lag(cur) OVER (PARTITION BY customer_id, user_id ORDER BY dt), [])
               AS prev FROM sets),
diff AS (SELECT customer_id, user_id, dt,
                list_sort(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS a,
                list_sort(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS r FROM seq)
SELECT customer_id, user_id, dt,
       list_transform(list_sort(list_transform(a, lambda x: {'n': CAST(x AS HUGEINT), 's': x})), lambda y: y.s) AS added,
       list_transform(list_sort(list_transform(r, lambda x: {'n': CAST(x AS HUGEINT), 's': x})), lambda y: y.s) AS removed
FROM diff WHERE len(a) > 0 OR len(r) > 0
"""

SEGMENT_USER_PAIRS_SQL = SEGMENT_OBJECTS + """
SELECT DISTINCT customer_id, user_id FROM seg
WHERE customer_id IS NOT NULL AND user_id IS NOT NULL
"""

LATE_FILE_REPORT_SQL = r"""
WITH files AS (
    SELECT 'segment' AS feed, path, max(arrived_at) AS arrived_at, count(*)::BIGINT AS n_lines
    FROM segment_lines GROUP BY path
    UNION ALL
    SELECT 'profile', path, max(arrived_at), count(*)::BIGINT FROM profile_lines GROUP BY path),
dated AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(path, '^dt=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS dt
          FROM files)
SELECT feed, path, dt, arrived_at,
       epoch_us(arrived_at - CAST(dt AS TIMESTAMP)) / 3.6e9 AS delay_hours, n_lines
FROM dated WHERE arrived_at >= CAST(dt AS TIMESTAMP) + INTERVAL 2 DAY
"""

SEGMENT_FILE_QUALITY_SQL = r"""
WITH parsed AS (
    SELECT path, arrived_at, regexp_full_match(line, '\s*') AS blank,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS obj,
           line FROM segment_lines),
fields AS (
    SELECT *, CASE WHEN obj THEN json_extract_string(line, '$.customerId') END AS c,
           CASE WHEN obj THEN json_extract_string(line, '$.userId') END AS u,
           CASE WHEN obj THEN coalesce(json_type(line, '$.segments'), 'NULL') END AS st
    FROM parsed),
files AS (
    SELECT path, max(arrived_at) AS arrived_at, count(*)::BIGINT AS lines,
           count_if(blank)::BIGINT AS blank, count_if(NOT blank AND NOT obj)::BIGINT AS malformed,
           count_if(obj)::BIGINT AS objects, count_if(obj AND c IS NULL)::BIGINT AS no_customer,
           count_if(obj AND u IS NULL)::BIGINT AS no_user,
           count_if(obj AND st = 'NULL')::BIGINT AS no_segments
    FROM fields GROUP BY path),
dated AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(path, '^dt=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS dt
          FROM files)
SELECT path, dt, arrived_at, epoch_us(arrived_at - CAST(dt AS TIMESTAMP)) / 3.6e9 AS delay_hours,
       lines, blank, malformed, objects, no_customer, no_user, no_segments
FROM dated
"""

CUSTOMER_AUDIENCE_GROWTH_SQL = SEGMENT_OBJECTS + """
, cu AS (SELECT customer_id, user_id, dt FROM seg
         WHERE customer_id IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL),
daily AS (SELECT customer_id, dt, count(DISTINCT user_id)::BIGINT AS users FROM cu GROUP BY ALL),
first AS (SELECT customer_id, user_id, min(dt) AS dt FROM cu GROUP BY ALL),
new AS (SELECT customer_id, dt, count(*)::BIGINT AS new_users FROM first GROUP BY ALL)
SELECT d.customer_id, d.dt, users, coalesce(new_users, 0)::BIGINT AS new_users,
       sum(coalesce(new_users, 0)) OVER (PARTITION BY d.customer_id ORDER BY d.dt)::BIGINT AS audience
FROM daily d LEFT JOIN new n ON n.customer_id = d.customer_id AND n.dt = d.dt
"""
