"""Reference SQL (DuckDB dialect) for the report on partners' deliveries."""

PARTNER_DELIVERY_REPORT_SQL = r"""
WITH feed_lines AS (
    SELECT 'segment' AS feed, path, line, arrived_at FROM segment_lines
    UNION ALL SELECT 'profile', path, line, arrived_at FROM profile_lines),
judged AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(path, '^dt=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS dt,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) OR regexp_full_match(line, '\s*') AS is_fine
    FROM feed_lines),
files AS (
    SELECT feed, path, count(*) AS n, count(*) FILTER (NOT is_fine) AS bad,
           coalesce(bool_or(arrived_at >= CAST(dt AS TIMESTAMP) + INTERVAL 2 DAY), false) AS is_late
    FROM judged GROUP BY feed, path),
announced AS (
    SELECT feed, path, partner_id FROM partner_files
    QUALIFY row_number() OVER (PARTITION BY feed, path ORDER BY sent_at DESC, notice_id DESC) = 1)
SELECT partner_id, count(*)::BIGINT AS files, count(*) FILTER (n IS NULL)::BIGINT AS missing, count(*) FILTER (is_late)::BIGINT AS late,
       coalesce(sum(n), 0)::BIGINT AS lines, coalesce(sum(bad), 0)::BIGINT AS malformed
FROM files FULL JOIN announced USING (feed, path) GROUP BY partner_id
"""
