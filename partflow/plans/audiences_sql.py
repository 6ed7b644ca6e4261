"""Reference SQL (DuckDB dialect) stating what the jobs over several feeds return."""

from partflow.plans.folders_sql import ID_LINES
from partflow.plans.profiles_sql import PROFILE_OBJECTS
from partflow.plans.segments_sql import SEGMENT_OBJECTS


def _also(ctes: str) -> str:
    """Common table expressions as a continuation of earlier ones."""
    return ctes.replace("WITH ", ", ", 1)


BOTH_FEEDS = SEGMENT_OBJECTS + _also(PROFILE_OBJECTS)

ID_LIST_MATCH_RATE_SQL = BOTH_FEEDS + _also(ID_LINES) + """
, ids AS (SELECT DISTINCT key, line FROM id_lines),
matched AS (SELECT key, line <> '' AS is_id,
                   line <> '' AND line IN (SELECT user_id FROM seg WHERE user_id IS NOT NULL) AS s,
                   line <> '' AND line IN (SELECT id FROM prof WHERE id IS NOT NULL) AS p FROM ids)
SELECT key, count(*) FILTER (WHERE is_id)::BIGINT AS n_ids, count(*) FILTER (WHERE s)::BIGINT AS in_segments, count(*) FILTER (WHERE p)::BIGINT AS in_profiles,
       count(*) FILTER (WHERE s AND p)::BIGINT AS in_both, count(*) FILTER (WHERE is_id AND NOT s AND NOT p)::BIGINT AS unmatched
FROM matched GROUP BY key
"""

SEGMENT_ATTRIBUTE_LIFT_SQL = BOTH_FEEDS + """
, has AS (SELECT DISTINCT id AS user_id, a AS attribute
          FROM (SELECT id, unnest(attributes) AS a FROM prof WHERE id IS NOT NULL) WHERE a IS NOT NULL),
inside AS (SELECT DISTINCT customer_id, segment, user_id FROM member WHERE user_id IN (SELECT user_id FROM has)),
audience AS (SELECT DISTINCT customer_id, user_id FROM inside),
n_inside AS (SELECT customer_id, segment, count(*) AS n FROM inside GROUP BY ALL),
n_audience AS (SELECT customer_id, count(*) AS n FROM audience GROUP BY ALL),
a_inside AS (SELECT customer_id, segment, attribute, count(*) AS n FROM inside JOIN has USING (user_id) GROUP BY ALL),
a_audience AS (SELECT customer_id, attribute, count(*) AS n FROM audience JOIN has USING (user_id) GROUP BY ALL)
SELECT a.customer_id, a.segment, a.attribute, a.n::BIGINT AS users, a.n / s.n AS share,
       (a.n / s.n) / (b.n / c.n) AS lift
FROM a_inside a JOIN n_inside s USING (customer_id, segment) JOIN a_audience b USING (customer_id, attribute)
JOIN n_audience c USING (customer_id)
"""

CLOSED_ACCOUNT_PURGE_SQL = BOTH_FEEDS + """
, owned AS (SELECT 'segment_lines' AS feed, customer_id FROM seg
            UNION ALL SELECT 'profile_lines', owner FROM prof
            UNION ALL SELECT 'keyed_records', key FROM keyed_records),
closed AS (SELECT DISTINCT customer_id FROM accounts WHERE status = 'closed')
SELECT c.customer_id, f.feed, count(o.customer_id)::BIGINT AS n_removed
FROM closed c CROSS JOIN (VALUES ('segment_lines'), ('profile_lines'), ('keyed_records')) f(feed)
LEFT JOIN owned o ON o.customer_id = c.customer_id AND o.feed = f.feed
GROUP BY ALL
"""

AUDIENCE_PROFILE_EXPORT_SQL = BOTH_FEEDS + """
, record AS (SELECT customer_id, user_id, segments, row_number() OVER (PARTITION BY customer_id, user_id
                    ORDER BY dt DESC NULLS LAST, arrived_at DESC NULLS LAST, path DESC, line_no DESC) AS rn
             FROM seg WHERE customer_id IS NOT NULL AND user_id IS NOT NULL AND segments IS NOT NULL),
profile AS (SELECT id, attributes, row_number() OVER (PARTITION BY id
                   ORDER BY created DESC NULLS LAST, arrived_at DESC NULLS LAST, path DESC, line_no DESC) AS rn
            FROM prof WHERE id IS NOT NULL)
SELECT customer_id, user_id, user_id || chr(9) ||
       array_to_string(list_transform(segments, lambda s: coalesce(s, 'null')), ',') || chr(9) ||
       coalesce(array_to_string(list_transform(attributes, lambda a: coalesce(a::VARCHAR, 'null')), ','), '') AS data
FROM record r LEFT JOIN profile p ON p.id = r.user_id AND p.rn = 1 WHERE r.rn = 1
"""
