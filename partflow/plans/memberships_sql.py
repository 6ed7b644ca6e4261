"""Reference SQL (DuckDB dialect) for memberships over time, profiles as of a record, and reach within a period."""

from partflow.plans.profiles_sql import PROFILE_OBJECTS
from partflow.plans.segments_sql import SEGMENT_OBJECTS

MEMBERSHIP_SPELLS_SQL = SEGMENT_OBJECTS + """,
days AS (
    SELECT customer_id, user_id, dt, row_number() OVER w AS day, lead(dt) OVER w AS next_dt
    FROM (SELECT DISTINCT customer_id, user_id, dt FROM seg WHERE customer_id IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id, user_id ORDER BY dt)),
held AS (
    SELECT *, day - row_number() OVER (PARTITION BY customer_id, user_id, segment ORDER BY day) AS spell
    FROM member JOIN days USING (customer_id, user_id, dt))
SELECT customer_id, user_id, segment, min(dt) AS first_dt, max(dt) AS last_dt, count(*)::BIGINT AS n_days, arg_max_null(next_dt, dt) AS ended_dt
FROM held GROUP BY customer_id, user_id, segment, spell
"""

PROFILE_AS_OF_RECORD_SQL = (PROFILE_OBJECTS + "," + SEGMENT_OBJECTS.strip().removeprefix("WITH") + """
SELECT s.line_id, p.line_id AS profile_line_id, p.attributes
FROM seg s LEFT JOIN prof p ON p.id = s.user_id AND p.arrived_at <= s.arrived_at
WHERE s.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY p.created DESC NULLS LAST, p.arrived_at DESC, p.path DESC, p.line_no DESC,
                           p.line_id DESC) = 1
""")

#: exact users of both segments within the days, for a relation ``questions(first_dt, last_dt, segment_a, segment_b)``
PERIOD_REACH_SQL = SEGMENT_OBJECTS + """
SELECT customer_id, first_dt, last_dt, segment_a, segment_b, count(*) FILTER (in_a)::BIGINT AS users_a, count(*) FILTER (in_b)::BIGINT AS users_b,
       count(*)::BIGINT AS users_any, count(*) FILTER (in_a AND in_b)::BIGINT AS users_both
FROM (SELECT customer_id, user_id, first_dt, last_dt, segment_a, segment_b, bool_or(segment = segment_a) AS in_a, bool_or(segment = segment_b) AS in_b
      FROM member JOIN questions ON dt BETWEEN first_dt AND last_dt AND segment IN (segment_a, segment_b) GROUP BY ALL)
GROUP BY ALL
"""
