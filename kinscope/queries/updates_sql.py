"""DuckDB reference SQL for the final results of batch and streaming updates."""

from kinscope.queries.inputs_sql import (
    DELIVERED_DOCUMENTS,
    DICTIONARY,
    LENGTH_ENTRIES,
    IS_LISTED_FIELD,
    RESPONSES,
    SIMILAR_PAIRS,
    length_entries,
    scored_pairs,
    stored_fields,
    total_length,
)

_ADDITIONS = """(
    SELECT DISTINCT ON (doc_version) * FROM index_updates WHERE change_type = 'add' AND id IS NOT NULL)"""

_MERGED = """(
    FROM (
        SELECT id, doc_version, host, content_type, doc_fields, 'stored' AS change_type FROM index_docs
        UNION ALL
        SELECT id, doc_version, host, content_type, doc_fields, change_type FROM index_updates
        WHERE id IS NOT NULL AND change_type IN ('add', 'delete'))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, change_type = 'stored' DESC) = 1
        AND change_type != 'delete')"""

MERGED_DICTIONARY = f"""
SELECT field_name, dim, false AS is_new FROM {DICTIONARY}
UNION ALL
SELECT field_name,
       (SELECT count(*) FROM {DICTIONARY}) + row_number() OVER (ORDER BY min(doc_version), field_name) - 1, true
FROM {stored_fields(_ADDITIONS)} WHERE NOT {IS_LISTED_FIELD} GROUP BY field_name"""

MERGED_INDEX = f"""
SELECT id, doc_version, host, content_type, coalesce(cardinality(doc_fields), 0)::INT AS n_fields,
       CASE WHEN change_type = 'stored' THEN 'kept' WHEN id IN (SELECT id FROM index_docs) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM {_MERGED}"""

PAIR_CHANGES = f"""
SELECT id_a, id_b,
       CASE WHEN later.score IS NULL THEN 'removed' WHEN earlier.score IS NULL THEN 'added' ELSE 'kept' END AS status,
       later.score
FROM {SIMILAR_PAIRS} earlier
FULL JOIN (FROM {scored_pairs(length_entries(_MERGED))} WHERE score >= 0.9) later USING (id_a, id_b)"""

MERGED_VECTORS = f"""
SELECT id, doc_version, coalesce(field_names, []) AS field_names, coalesce(lengths, []) AS lengths,
       coalesce(norm, 0) AS norm
FROM {_MERGED} LEFT JOIN (
    SELECT id, list(dim ORDER BY dim) AS field_names, list(weight::BIGINT ORDER BY dim) AS lengths,
           sqrt(sum(weight * weight)) AS norm
    FROM {length_entries(_MERGED)} GROUP BY id) USING (id)"""

_NORM = "sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm"

ARRIVAL_MATCHES = f"""
WITH scored AS (
    SELECT a.id AS doc_version, b.id AS match_id, sum(a.weight * b.weight) / (a.norm * b.norm) AS score
    FROM (SELECT *, {_NORM} FROM {length_entries(_ADDITIONS, "doc_version")}) a
    JOIN (SELECT *, {_NORM} FROM {LENGTH_ENTRIES}) b USING (dim)
    GROUP BY a.id, b.id, a.norm, b.norm)
SELECT doc_version, id, match_id, score FROM scored JOIN {_ADDITIONS} USING (doc_version)
WHERE score >= 0.9 AND id != match_id"""

WINDOW_PAIRS = f"""
WITH timely AS MATERIALIZED (
    FROM {_ADDITIONS} WHERE epoch_us(arrived_at) - epoch_us(event_time) BETWEEN 0 AND 3600000000)
SELECT a.doc_version AS version_a, b.doc_version AS version_b, a.id AS id_a, b.id AS id_b, score
FROM {scored_pairs(length_entries("timely", "doc_version"))} pair
JOIN timely a ON a.doc_version = pair.id_a JOIN timely b ON b.doc_version = pair.id_b
WHERE score >= 0.9 AND a.id != b.id AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 3600000000"""

UNLISTED_FIELDS_PER_DAY = f"""
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, field_name, count(*) AS n_adds,
       sum({total_length("field_values")})::BIGINT AS skipped_length
FROM {stored_fields(_ADDITIONS)} WHERE event_time IS NOT NULL AND NOT {IS_LISTED_FIELD} GROUP BY ALL"""

SCAN_INGEST_REPORT = f"""
SELECT scan_id, n_good, n_bad, coalesce(n_delivered, 0) AS n_delivered, coalesce(n_without_id, 0) AS n_without_id,
       coalesce(n_docs, 0) AS n_docs, last_fetched_at
FROM (
    SELECT scan_id, count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_bad,
           max(fetched_at) AS last_fetched_at
    FROM {RESPONSES} GROUP BY scan_id)
LEFT JOIN (
    SELECT scan_id, count(*) AS n_delivered, count(*) - count(id) AS n_without_id, count(DISTINCT id) AS n_docs
    FROM {DELIVERED_DOCUMENTS} GROUP BY scan_id) USING (scan_id)"""
