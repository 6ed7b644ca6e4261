"""Reference SQL (DuckDB dialect) stating what the text jobs return."""

#: lines of every document: pieces between LF, no piece after a final LF
DOCUMENT_LINES = r"""
WITH doc_lines AS (
    SELECT unnest(CASE WHEN text = '' THEN []
                       WHEN suffix(text, chr(10)) THEN string_split(text[1:-2], chr(10))
                       ELSE string_split(text, chr(10)) END) AS line
    FROM documents)
"""

TERM_LINE_COUNTS_SQL = DOCUMENT_LINES + """
SELECT t.term, count_if(contains(line, t.term))::BIGINT AS lines
FROM doc_lines, (VALUES ('a'), ('b'), ('the'), ('data'), ('.*')) t(term)
GROUP BY t.term
"""
