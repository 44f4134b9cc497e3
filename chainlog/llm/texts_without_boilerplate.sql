-- Each text without the lines that at least four pages, and over 2% of all pages, of its source have.
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM placed),
sites AS (SELECT source, count(*) AS site_pages FROM documents GROUP BY source),
counted AS (
    SELECT trimmed.*, site_pages, count(DISTINCT doc_id) OVER (PARTITION BY trimmed.source, content) AS pages
    FROM trimmed JOIN sites ON trimmed.source IS NOT DISTINCT FROM sites.source
),
judged AS (SELECT *, content != '' AND pages >= 4 AND pages / site_pages > 0.02 AS dropped FROM counted),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
