"""Reference SQL (DuckDB dialect) stating what the profile jobs return."""

#: profile lines that are JSON objects, with the first value of each field
PROFILE_OBJECTS = r"""
WITH prof_raw AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT' AS is_obj
    FROM profile_lines),
prof_json AS (
    SELECT line_id, path, line_no, line, arrived_at,
           CASE WHEN is_obj THEN CAST(line AS JSON) END AS j
    FROM prof_raw WHERE is_obj),
prof_elems AS (
    SELECT *, CAST(json_extract(j, '$.system[*]') AS JSON[]) AS elems FROM prof_json),
prof AS (
    SELECT line_id, path, line_no, arrived_at, j->>'$.id' AS id,
           json_type(j, '$.system') = 'ARRAY' AS has_system,
           CAST(j->'$.attributes' AS BIGINT[]) AS attributes,
           list_filter(list_transform(elems, lambda e: coalesce(e->>'$.version',
               CASE WHEN e->>'$.key' = 'version' THEN e->>'$.value' END)), lambda x: x IS NOT NULL)[1] AS version,
           TRY_CAST(list_filter(list_transform(elems, lambda e: coalesce(e->>'$.confidence',
               CASE WHEN e->>'$.key' = 'confidence' THEN e->>'$.value' END)), lambda x: x IS NOT NULL)[1] AS DOUBLE) AS confidence,
           TRY_CAST(list_filter(list_transform(elems, lambda e: coalesce(e->>'$.created',
               CASE WHEN e->>'$.key' = 'created' THEN e->>'$.value' END)), lambda x: x IS NOT NULL)[1] AS BIGINT) AS created,
           list_filter(list_transform(elems, lambda e: coalesce(e->>'$.owner',
               CASE WHEN e->>'$.key' = 'owner' THEN e->>'$.value' END)), lambda x: x IS NOT NULL)[1] AS owner
    FROM prof_elems)
"""

PROFILE_NORMALIZE_SQL = PROFILE_OBJECTS + """
SELECT line_id, id, version, confidence, created, owner, coalesce(has_system, false) AS has_system,
       attributes FROM prof
"""

PROFILE_QUARANTINE_SQL = r"""
SELECT line_id, CASE
    WHEN NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
        THEN 'malformed'
    WHEN json_extract_string(line, '$.id') IS NULL THEN 'no_id'
    END AS reason
FROM profile_lines
WHERE NOT regexp_full_match(line, '\s*') AND reason IS NOT NULL
"""

PROFILE_ID_PREVIEW_SQL = PROFILE_OBJECTS + """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos, id
FROM (SELECT id FROM prof WHERE id IS NOT NULL ORDER BY id LIMIT 20)
"""

PROFILE_UPSERT_SQL = PROFILE_OBJECTS + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created DESC NULLS LAST,
                  arrived_at DESC, path DESC, line_no DESC) AS rn FROM prof WHERE id IS NOT NULL)
SELECT id, version, confidence, created, owner, attributes FROM ranked WHERE rn = 1
"""

PROFILE_OWNER_COUNTS_SQL = PROFILE_OBJECTS + """
SELECT owner, count(*)::BIGINT AS n_profiles, count(DISTINCT id)::BIGINT AS n_ids
FROM prof WHERE owner IS NOT NULL GROUP BY owner
"""

PROFILE_ATTRIBUTE_REACH_SQL = PROFILE_OBJECTS + """
SELECT owner, attribute, count(DISTINCT id)::BIGINT AS ids
FROM (SELECT owner, id, unnest(attributes) AS attribute FROM prof WHERE id IS NOT NULL)
WHERE attribute IS NOT NULL GROUP BY owner, attribute
"""

#: each profile's system list as structs of the six element fields
PROFILE_SYSTEMS = PROFILE_OBJECTS + """
, prof_sys AS (
    SELECT p.line_id, p.id, p.attributes,
           CASE WHEN json_type(e.j, '$.system') = 'ARRAY' THEN
               list_transform(e.elems, lambda x: {
                   'confidence': TRY_CAST(x->>'$.confidence' AS DOUBLE),
                   'created': TRY_CAST(x->>'$.created' AS BIGINT),
                   'key': x->>'$.key', 'owner': x->>'$.owner',
                   'value': x->>'$.value', 'version': x->>'$.version'})
           END AS system
    FROM prof p JOIN prof_elems e USING (line_id))
"""

PROFILE_SQL_SQL = PROFILE_SYSTEMS + """
SELECT id, system, attributes FROM prof_sys WHERE system IS NOT NULL
"""

PROFILE_GROUPS_SQL = PROFILE_SYSTEMS + """
SELECT system, coalesce(string_agg(id, ',' ORDER BY id), '') AS ids, count(*)::BIGINT AS n
FROM prof_sys GROUP BY system
"""

OWNER_CUSTOMER_MISMATCH_SQL = PROFILE_OBJECTS + """
, owned AS (SELECT DISTINCT owner, id FROM prof WHERE owner IS NOT NULL AND id IS NOT NULL),
seg_users AS (
    SELECT DISTINCT json_extract_string(line, '$.customerId') AS owner,
                    json_extract_string(line, '$.userId') AS id
    FROM (SELECT line FROM segment_lines
          WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)))
SELECT o.owner, count(*)::BIGINT AS n_ids,
       count_if(s.id IS NULL)::BIGINT AS n_unmatched
FROM owned o LEFT JOIN seg_users s ON s.owner = o.owner AND s.id = o.id
GROUP BY o.owner
"""
