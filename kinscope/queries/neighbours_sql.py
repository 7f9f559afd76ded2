"""DuckDB reference SQL for the nearest-neighbour queries."""

from kinscope.queries.inputs_sql import (
    EMBEDDING_PAIRS,
    HAS_KEYWORD,
    SIMILAR_PAIRS,
    TFIDF_ENTRIES,
    symmetrize_pairs,
    scored_pairs,
)


def _top_ten_neighbours_sql(pairs: str, condition: str = "true") -> str:
    return f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, neighbour_id))::INT AS rank,
       neighbour_id, score
FROM {symmetrize_pairs(pairs)} WHERE {condition} QUALIFY rank <= 10"""


CHILD_LISTS = f"""
SELECT id_a AS id, count(*) AS n_children, list(id_b ORDER BY round(score, 9) DESC, id_b)[:51] AS child_ids,
       max(score) AS best_score
FROM {SIMILAR_PAIRS} GROUP BY id_a"""

BEST_MATCHES = f"""
WITH kept AS MATERIALIZED ({_top_ten_neighbours_sql(SIMILAR_PAIRS)})
SELECT *, EXISTS (FROM kept back WHERE back.id = kept.neighbour_id AND back.neighbour_id = kept.id) AS is_mutual
FROM kept"""

NEAREST_TFIDF_NEIGHBOURS = _top_ten_neighbours_sql(
    scored_pairs(TFIDF_ENTRIES),
    f"id IN (SELECT id FROM index_docs WHERE {HAS_KEYWORD})",
)

NEAREST_EMBEDDINGS = _top_ten_neighbours_sql(EMBEDDING_PAIRS)
