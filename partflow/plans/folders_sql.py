"""Reference SQL (DuckDB dialect) stating what the folder-tree jobs return."""

#: id-list lines with their immediate parent folder and its partition value
ID_LINES = r"""
WITH id_lines AS (
    SELECT *, string_split(path, '/')[-2] AS folder,
           NULLIF(string_split(string_split(path, '/')[-2], '=')[2], '') AS key
    FROM id_files)
"""

FOLDER_COUNT_REPORT_SQL = ID_LINES + """
, counts AS (SELECT key, count(*)::BIGINT AS n FROM id_lines WHERE key IS NOT NULL GROUP BY key)
SELECT 'Map(' || coalesce(string_agg(key || ' -> ' || n, ', ' ORDER BY key), '') || ')' AS report
FROM counts
"""

FOLDER_VALUE_CHECK_SQL = ID_LINES + """
SELECT folder, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS n_lines
FROM id_lines WHERE key IS NULL GROUP BY folder
"""

FOLDER_DISTINCT_IDS_SQL = ID_LINES + """
SELECT key, count(*)::BIGINT AS n_lines,
       count(DISTINCT CASE WHEN line <> '' THEN line END)::BIGINT AS n_ids
FROM id_lines GROUP BY key
"""

ID_LINE_QUALITY_SQL = ID_LINES + """
, classed AS (SELECT key, line, line = '' AS empty,
                     regexp_full_match(line, '[A-Za-z0-9_-]{28}') AS valid FROM id_lines)
SELECT key, count(*)::BIGINT AS n_lines, count_if(empty)::BIGINT AS n_empty,
       count_if(valid)::BIGINT AS n_valid, count_if(NOT empty AND NOT valid)::BIGINT AS n_malformed,
       count(DISTINCT CASE WHEN valid THEN line END)::BIGINT AS n_distinct
FROM classed GROUP BY key
"""

FOLDER_ID_OVERLAP_SQL = ID_LINES + """
, ids AS (SELECT DISTINCT key, line FROM id_lines WHERE key IS NOT NULL AND line <> '')
SELECT a.key AS key_a, b.key AS key_b, count(*)::BIGINT AS shared
FROM ids a JOIN ids b ON a.line = b.line AND a.key < b.key
GROUP BY ALL
"""

ID_CATALOG_UPSERT_SQL = ID_LINES + """
SELECT line AS id, count(*)::BIGINT AS n_lines,
       coalesce(list_sort(list(DISTINCT key) FILTER (WHERE key IS NOT NULL)), []) AS keys,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM id_lines WHERE line <> '' GROUP BY line
"""

UNMAPPED_IDS_SQL = ID_LINES + """
SELECT line AS id, min(modified_at) FILTER (key = 'raw') AS first_seen
FROM id_lines WHERE line != '' AND key IN ('raw', 'mapped') GROUP BY line HAVING NOT bool_or(key = 'mapped')
"""
