"""DuckDB reference SQL for the end-to-end similarity jobs."""

from kinscope.queries.inputs_sql import (
    HAS_KEYWORD,
    LENGTH_ENTRIES,
    LENGTH_PAIRS,
    IS_LISTED_FIELD,
    RECORD_PAIRS,
    SIMILAR_PAIRS,
    TOKENS,
    file_name,
    latest_fields,
    length_entries,
    scored_pairs,
    total_length,
)
from kinscope.queries.pairs_sql import PAIRS_BY_HASH


def _pair_lines_sql(pairs: str) -> str:
    return f"""
SELECT id_a, id_b, score, concat_ws(',', id_a, id_b, score::VARCHAR::DECIMAL(9, 6)) AS line FROM {pairs}"""


def _cluster_tree_sql(pairs: str) -> str:
    return f"""
SELECT (dense_rank() OVER (ORDER BY id_a))::INT AS group_pos,
       (row_number() OVER (PARTITION BY id_a ORDER BY round(score, 9) DESC, id_b))::INT AS child_pos,
       id_a AS group_id, {file_name("id_a")} AS group_name,
       id_b AS child_id, {file_name("id_b")} AS child_name, score
FROM {pairs}
QUALIFY group_pos <= 51 AND child_pos <= 51"""


_HITS = f"(FROM index_docs WHERE {HAS_KEYWORD})"
_KEYWORD_PAIRS = f"(FROM {scored_pairs(length_entries(_HITS))} WHERE score >= 0.9)"

PAIR_TABLE = f"SELECT * FROM {SIMILAR_PAIRS}"
PAIR_LINES = _pair_lines_sql(SIMILAR_PAIRS)
CLUSTER_TREE = _cluster_tree_sql(SIMILAR_PAIRS)
KEYWORD_PAIR_LINES = _pair_lines_sql(_KEYWORD_PAIRS)
KEYWORD_CLUSTER_TREE = _cluster_tree_sql(_KEYWORD_PAIRS)
RECORD_CLUSTER_TREE = _cluster_tree_sql(
    f"(SELECT id_a, id_b, round(score, 9) AS score FROM {RECORD_PAIRS} WHERE round(score, 9) >= 0.9)"
)

HASH_ORDERED_OUTPUT = f"""
WITH oriented AS MATERIALIZED ({PAIRS_BY_HASH})
SELECT pair.*, group_pos, child_pos
FROM ({_pair_lines_sql("oriented")}) pair LEFT JOIN ({_cluster_tree_sql("oriented")}) ON group_id = id_a AND child_id = id_b"""

REQUEST_REPORT = f"""
WITH requests AS (
    SELECT request_id, coalesce(query_text, '*:*') AS query, coalesce(threshold, 0.9) AS cutoff,
           out_path IS NOT NULL AND coalesce(vectorizer_name, 'simple') = 'simple'
               AND coalesce(measure_name, 'cosine') = 'cosine'
               AND coalesce(out_format, 'csv') IN ('csv', 'cluster') AS is_valid
    FROM run_requests),
selected AS MATERIALIZED (
    SELECT request_id, cutoff, id
    FROM requests, (SELECT id, host, {TOKENS} AS words FROM index_docs)
    WHERE is_valid AND CASE WHEN query = '*:*' THEN true
                            WHEN starts_with(query, 'host:') THEN host = query[6:]
                            ELSE list_contains(words, lower(query)) END),
vectorized AS (FROM selected WHERE id IN (SELECT id FROM {LENGTH_ENTRIES})),
matched AS (
    SELECT a.request_id
    FROM vectorized a JOIN vectorized b ON a.request_id = b.request_id AND a.id < b.id
    LEFT JOIN {LENGTH_PAIRS} ON id_a = a.id AND id_b = b.id
    WHERE round(coalesce(score, 0), 9) >= a.cutoff)
SELECT request_id, if(is_valid, 'done', 'rejected') AS status,
       if(is_valid, (SELECT count(*) FROM selected s WHERE s.request_id = r.request_id), NULL) AS n_docs,
       if(is_valid, (SELECT count(*) FROM matched m WHERE m.request_id = r.request_id), NULL) AS n_pairs
FROM requests r"""

_SCAN_ENTRIES = f"""(
    SELECT {{'scan': scan_id, 'name': id}} AS id, scan_id || ' ' || field_name AS dim,
           {total_length("field_values")}::DOUBLE AS weight
    FROM {latest_fields("scan_id, id")} WHERE {IS_LISTED_FIELD})"""

PAIRS_WITHIN_SCANS = f"""
SELECT id_a.scan AS scan_id, id_a.name AS id_a, id_b.name AS id_b, score
FROM {scored_pairs(_SCAN_ENTRIES)} WHERE score >= 0.9"""

PAIRS_WITHIN_HOSTS = f"""
SELECT a.host, id_a, id_b, score
FROM {SIMILAR_PAIRS} JOIN index_docs a ON a.id = id_a JOIN index_docs b ON b.id = id_b
WHERE a.host = b.host"""
