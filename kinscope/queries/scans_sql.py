"""DuckDB reference SQL for the scan queries."""

from kinscope.queries.inputs_sql import HAS_KEYWORD, RESPONSES, TOKENS, latest_fields

_NUMBERED_DOCUMENTS = """(
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS row_offset, count(*) OVER () AS num_found FROM index_docs)"""

PAGED_DOCUMENTS = f"""
SELECT id, row_offset, row_offset // 1000 * 1000 AS page_start, num_found,
       coalesce(cardinality(doc_fields), 0)::INT AS n_fields,
       coalesce(list_count(flatten(map_values(doc_fields))), 0) AS n_values
FROM {_NUMBERED_DOCUMENTS}"""

DOCUMENT_SLICE = f"SELECT row_offset, id, host, num_found FROM {_NUMBERED_DOCUMENTS} WHERE row_offset BETWEEN 100 AND 2599"

PROJECTED_FIELDS = """
SELECT id, doc_fields['title'] AS title, doc_fields['tags'] AS tags,
       doc_fields['lang'] AS lang, doc_fields['page_count'] AS page_count
FROM index_docs"""

SELECTED_DOCUMENTS = f"""
SELECT id, host, content_type, indexed_at FROM index_docs
WHERE lower(content_type) IN ('text/html', 'application/pdf') AND list_contains(doc_fields['lang'], 'en')
    AND indexed_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND NOT {HAS_KEYWORD}"""

HITS_PER_QUERY = f"""
SELECT query AS query_text, count(id) AS num_found, count(id) * (count(id) - 1) // 2 AS n_possible_pairs
FROM (SELECT DISTINCT coalesce(query_text, '*:*') AS query FROM run_requests)
LEFT JOIN (SELECT id, host, {TOKENS} AS words FROM index_docs)
    ON CASE WHEN query = '*:*' THEN true
            WHEN starts_with(query, 'host:') THEN host = query[6:]
            ELSE list_contains(words, lower(query)) END
GROUP BY query"""

ALL_RECORDS = "SELECT * FROM file_records"

INGESTED_FIELDS = (
    f"SELECT id, field_name, field_values, response_id FROM {latest_fields('id')}"
)

RESUME_POINTS = f"""
WITH pages AS MATERIALIZED (FROM {RESPONSES}),
covered AS (
    SELECT scan_id, unnest(range(start_row, start_row + json_array_length(parsed, '$.response.docs')::BIGINT)) AS place
    FROM pages WHERE is_good),
gaps AS (
    SELECT scan_id, 0 AS place FROM pages
    UNION SELECT scan_id, place + 1 FROM covered WHERE place >= 0
    EXCEPT SELECT * FROM covered),
totals AS (
    SELECT scan_id, if(json_type(parsed, '$.response.numFound') IN ('BIGINT', 'UBIGINT'),
                       try_cast(parsed ->> '$.response.numFound' AS BIGINT), NULL) AS num_found
    FROM pages WHERE is_good QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY response_id DESC) = 1)
SELECT scan_id, num_found, next_start, coalesce(next_start >= num_found, false) AS is_complete, n_bad
FROM (SELECT scan_id, count(*) FILTER (NOT is_good) AS n_bad FROM pages GROUP BY scan_id)
JOIN (SELECT scan_id, min(place) AS next_start FROM gaps GROUP BY scan_id) USING (scan_id)
LEFT JOIN totals USING (scan_id)"""
