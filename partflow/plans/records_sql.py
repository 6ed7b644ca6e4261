"""Reference SQL (DuckDB dialect) stating what the keyed-record jobs return."""

KEYED_RECORD_COUNTS_SQL = """
WITH base AS (SELECT key, count(*)::BIGINT AS records, count(DISTINCT record.uid)::BIGINT AS users
              FROM keyed_records GROUP BY key),
names AS (SELECT key, count(DISTINCT sid)::BIGINT AS sids
          FROM (SELECT key, unnest(record.sids) AS sid FROM keyed_records) GROUP BY key)
SELECT base.key, records, users, coalesce(sids, 0)::BIGINT AS sids
FROM base LEFT JOIN names ON base.key IS NOT DISTINCT FROM names.key
"""

KEYED_RECORD_UPSERT_SQL = """
WITH ranked AS (
    SELECT key, record.uid AS uid, record.sids AS sids, updated_at, record_id,
           row_number() OVER (PARTITION BY key, record.uid
                              ORDER BY updated_at DESC, record_id DESC) AS rn
    FROM keyed_records
    WHERE key IS NOT NULL AND record IS NOT NULL AND record.uid IS NOT NULL)
SELECT key, uid, sids, updated_at, record_id FROM ranked WHERE rn = 1
"""

MULTI_FILE_EXPORT_SQL = """
SELECT key || '.txt' AS file_name,
       coalesce(record.uid, 'null') || chr(9) ||
       array_to_string(list_transform(record.sids, lambda s: coalesce(s, 'null')), ',') AS data
FROM keyed_records
WHERE record IS NOT NULL AND record.sids IS NOT NULL AND key IS NOT NULL
  AND key NOT IN ('', '.', '..') AND NOT contains(key, '/')
"""

KEYED_RECORD_REJECTS_SQL = """
SELECT record_id, key, CASE
    WHEN key IS NULL OR key IN ('', '.', '..') OR contains(key, '/') THEN 'unsafe_key'
    ELSE 'no_record' END AS reason
FROM keyed_records
WHERE key IS NULL OR key IN ('', '.', '..') OR contains(key, '/')
   OR record IS NULL OR record.sids IS NULL
"""
