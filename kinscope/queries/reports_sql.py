"""DuckDB reference SQL for the report queries."""

from kinscope.queries.inputs_sql import (
    LENGTH_ENTRIES,
    LENGTH_PAIRS,
    RECORD_PAIRS,
    SIMILAR_PAIRS,
    TERM_COUNTS,
    symmetrize_pairs,
    dense_pairs,
    scored_pairs,
    utf16_length,
)
from kinscope.queries.pairs_sql import JUDGED_PAIR_SCORES

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT unnest([80, 85, 90, 95, 99]) AS threshold_pct),
degrees AS (
    SELECT threshold_pct, id, count(*) AS n FROM thresholds, {symmetrize_pairs(LENGTH_PAIRS)}
    WHERE round(score, 9) >= threshold_pct / 100 GROUP BY ALL)
SELECT threshold_pct, (coalesce(sum(n), 0) // 2)::BIGINT AS n_pairs, count(id) AS n_docs,
       coalesce(max(n), 0) AS max_neighbours
FROM thresholds LEFT JOIN degrees USING (threshold_pct) GROUP BY threshold_pct"""

THRESHOLD_QUALITY = f"""
WITH thresholds AS (SELECT range::INT AS threshold_pct FROM range(5, 100, 5)),
outcomes AS (
    SELECT threshold_pct, is_similar, coalesce(round(score, 9) >= threshold_pct / 100, false) AS predicted
    FROM thresholds, ({JUDGED_PAIR_SCORES}) JOIN pair_judgments USING (judgment_id) WHERE dot IS NOT NULL)
SELECT threshold_pct,
       count(*) FILTER (predicted AND is_similar) AS tp, count(*) FILTER (predicted AND NOT is_similar) AS fp,
       count(*) FILTER (NOT predicted AND is_similar) AS fn, count(*) FILTER (NOT predicted AND NOT is_similar) AS tn,
       tp / nullif(tp + fp, 0) AS match_precision, tp / nullif(tp + fn, 0) AS match_recall
FROM thresholds LEFT JOIN outcomes USING (threshold_pct) GROUP BY threshold_pct"""

SCORE_HISTOGRAM = f"""
SELECT range::INT AS bin, coalesce(n, 0) AS n_pairs
FROM range(100) LEFT JOIN (
    SELECT least(round(score * 1e9)::BIGINT // 10000000, 99) AS found, count(*) AS n FROM {RECORD_PAIRS} GROUP BY ALL)
    ON found = range"""


def _row_pairs(table: str, key_column: str, *other_columns: str) -> str:
    lengths = ", ".join(
        utf16_length(f"{name}::VARCHAR") for name in (key_column, *other_columns)
    )
    return dense_pairs(
        f"(SELECT {key_column} AS id, [{lengths}]::DOUBLE[] AS weights FROM {table})"
    )


_TEXT_PAIRS = _row_pairs("documents", "doc_id", "text", "lang", "source", "n_chars")
_CUSTOMER_PAIRS = _row_pairs(
    "customer", "c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"
)

DOCUMENT_PAIR_COUNT = (
    f"SELECT count(*) AS n_pairs FROM {_TEXT_PAIRS} WHERE score >= 0.9999"
)
CUSTOMER_PAIR_COUNT = (
    f"SELECT count(*) AS n_pairs FROM {_CUSTOMER_PAIRS} WHERE score >= 0.999"
)

MATCHES_PER_ROW = f"""
SELECT doc_id, count(id) AS n_similar
FROM documents LEFT JOIN (FROM {symmetrize_pairs(_TEXT_PAIRS)} WHERE round(score, 9) >= 0.9) ON id = doc_id
GROUP BY doc_id"""

VECTORIZER_AGREEMENT = f"""
WITH found AS (
    SELECT unnest([id_a, id_b]) AS id,
           CASE WHEN by_text.score IS NULL THEN 'length_only' WHEN by_length.score IS NULL THEN 'text_only'
                ELSE 'both' END AS found_by
    FROM (FROM {LENGTH_PAIRS} WHERE round(score, 9) >= 0.9) by_length
    FULL JOIN (FROM {scored_pairs(TERM_COUNTS)} WHERE round(score, 9) >= 0.9) by_text USING (id_a, id_b))
SELECT found_by, count(id) // 2 AS n_pairs, count(DISTINCT id) AS n_docs
FROM (SELECT unnest(['both', 'length_only', 'text_only']) AS found_by) LEFT JOIN found USING (found_by)
GROUP BY found_by"""

HOST_AFFINITY = f"""
SELECT least(a.host, b.host) AS host_a, greatest(a.host, b.host) AS host_b,
       count(*) // 2 AS n_pairs, avg(score) AS mean_score, count(DISTINCT a.id) AS n_docs
FROM {symmetrize_pairs(SIMILAR_PAIRS)} pair JOIN index_docs a ON a.id = pair.id JOIN index_docs b ON b.id = neighbour_id
WHERE a.host IS NOT NULL AND b.host IS NOT NULL GROUP BY ALL"""

UNMATCHED_DOCUMENTS = f"""
SELECT id, host, if(id IN (SELECT id FROM {LENGTH_ENTRIES}), 'no_match', 'zero_vector') AS reason
FROM index_docs WHERE id NOT IN (SELECT id FROM {symmetrize_pairs(SIMILAR_PAIRS)})"""
