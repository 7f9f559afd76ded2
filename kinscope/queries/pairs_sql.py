"""DuckDB reference SQL for the similarity join queries."""

from kinscope.queries.inputs_sql import (
    EMBEDDING_PAIRS,
    HAS_KEYWORD,
    IS_USABLE_EMBEDDING,
    LENGTH_ENTRIES,
    LENGTH_PAIRS,
    IS_LISTED_FIELD,
    SIMILAR_PAIRS,
    TERM_COUNTS,
    TFIDF_ENTRIES,
    TOKENS,
    VECTOR_STATUS,
    symmetrize_pairs,
    scored_pairs,
    stored_fields,
)


def _similar_pairs_sql(pairs: str) -> str:
    return f"SELECT id_a, id_b, score FROM {pairs} WHERE round(score, 9) >= 0.9"


PAIRS_BY_HASH = f"""
WITH units AS (
    SELECT id, flatten(list_transform(
        list_transform(range(1, length(id) + 1), lambda i: unicode(id[i])::BIGINT),
        lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + (c - 65536) % 1024]))) AS units
    FROM index_docs),
hashes AS (
    SELECT id, ((list_reduce([0::BIGINT] || units, lambda h, unit: (31 * h + unit) % 4294967296)
                 + 2147483648) % 4294967296 - 2147483648)::INT AS code
    FROM units)
SELECT a.id AS id_a, b.id AS id_b, a.code AS hash_a, b.code AS hash_b, score
FROM {symmetrize_pairs(SIMILAR_PAIRS)} pair JOIN hashes a ON a.id = pair.id JOIN hashes b ON b.id = neighbour_id
WHERE a.code < b.code"""

HITS_AGAINST_RECENT = f"""
SELECT id AS left_id, neighbour_id AS right_id, score FROM {symmetrize_pairs(SIMILAR_PAIRS)}
WHERE id IN (SELECT id FROM index_docs WHERE {HAS_KEYWORD})
    AND neighbour_id IN (SELECT id FROM index_docs WHERE indexed_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00')"""

TERM_COUNT_PAIRS = _similar_pairs_sql(scored_pairs(TERM_COUNTS))
TFIDF_PAIRS = _similar_pairs_sql(scored_pairs(TFIDF_ENTRIES))
SIMILAR_EMBEDDINGS = _similar_pairs_sql(EMBEDDING_PAIRS)

_FIELD_TOKENS = f"""(
    SELECT id, [field_name, token] AS dim, count(*) AS weight
    FROM (
        SELECT id, field_name, unnest({TOKENS}) AS token
        FROM (SELECT id, field_name, unnest(field_values) AS body FROM {stored_fields("index_docs")} WHERE {IS_LISTED_FIELD}))
    GROUP BY ALL)"""
FIELD_TOKEN_PAIRS = _similar_pairs_sql(scored_pairs(_FIELD_TOKENS))

FIELD_SET_PAIRS = f"""
WITH sets AS (SELECT id, dim, count(*) OVER (PARTITION BY id) AS size FROM {LENGTH_ENTRIES})
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS score
FROM sets a JOIN sets b ON a.dim = b.dim AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING 10 * count(*) >= 9 * (a.size + b.size - count(*))"""

SMALL_GAP_PAIRS = f"""
WITH entry AS MATERIALIZED (FROM {LENGTH_ENTRIES}),
peaks AS (SELECT id, max(weight) AS peak FROM entry GROUP BY id),
alike AS (
    SELECT a.id, b.id AS other_id, greatest(a.peak, b.peak) AS peak
    FROM peaks a JOIN peaks b ON a.id != b.id AND 10 * a.peak >= 9 * b.peak AND 10 * b.peak >= 9 * a.peak),
gaps AS (
    SELECT least(alike.id, other_id) AS id_a, greatest(alike.id, other_id) AS id_b, peak,
           max(own.weight - coalesce(other.weight, 0)) AS gap
    FROM alike JOIN entry own ON own.id = alike.id
    LEFT JOIN entry other ON other.id = other_id AND other.dim = own.dim GROUP BY ALL)
SELECT id_a, id_b, 1 - gap / peak AS score FROM gaps WHERE 10 * gap <= peak"""

CLOSE_PAIRS = f"""
WITH squares AS (SELECT id, sum(weight * weight) AS square FROM {LENGTH_ENTRIES} GROUP BY id)
SELECT a.id AS id_a, b.id AS id_b, sqrt(a.square + b.square - 2 * coalesce(dot, 0)) AS distance
FROM squares a JOIN squares b ON a.id < b.id
LEFT JOIN {LENGTH_PAIRS} pair ON pair.id_a = a.id AND pair.id_b = b.id
WHERE distance <= 15"""

OVERLAPPING_LENGTHS = f"""
WITH entry AS (SELECT *, sum(weight) OVER (PARTITION BY id) AS total FROM {LENGTH_ENTRIES})
SELECT a.id AS id_a, b.id AS id_b,
       sum(least(a.weight, b.weight)) / (a.total + b.total - sum(least(a.weight, b.weight))) AS score
FROM entry a JOIN entry b ON a.dim = b.dim AND a.id < b.id
GROUP BY a.id, b.id, a.total, b.total HAVING score >= 0.9"""

_GIVEN_ENTRIES = f"""(
    SELECT {{'name': id, 'number': number}} AS id, unnest(directions) AS dim, unnest(magnitudes) AS weight
    FROM (SELECT *, row_number() OVER () AS number FROM sparse_vectors WHERE {VECTOR_STATUS} = 'ok'))"""

GIVEN_VECTOR_PAIRS = f"""
SELECT pair.id_a.name AS id_a, pair.id_b.name AS id_b, dot, score FROM {scored_pairs(_GIVEN_ENTRIES)} pair
WHERE round(score, 9) >= 0.9 AND pair.id_a.name != pair.id_b.name"""

_POSITIONS = f"""(
    SELECT vec_id AS id, generate_subscripts(embedding, 1) AS dim, unnest(embedding)::DOUBLE AS weight
    FROM embeddings WHERE {IS_USABLE_EMBEDDING})"""

TOP_SCORING_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, id_a, id_b))::INT AS rank, id_a, id_b, score
FROM {scored_pairs(_POSITIONS)} QUALIFY rank <= 100"""

JUDGED_PAIR_SCORES = f"""
WITH entry AS MATERIALIZED (FROM {LENGTH_ENTRIES}),
norms AS (
    SELECT id, sqrt(coalesce(sum(weight * weight), 0)) AS norm FROM index_docs LEFT JOIN entry USING (id) GROUP BY id),
dots AS (
    SELECT judgment_id, sum(a.weight * b.weight) AS shared
    FROM pair_judgments JOIN entry a ON a.id = id_a JOIN entry b ON b.id = id_b AND b.dim = a.dim GROUP BY ALL)
SELECT judgment_id, a.norm AS norm_a, b.norm AS norm_b,
       if(a.id IS NULL OR b.id IS NULL, NULL, coalesce(shared, 0)) AS dot, dot / nullif(a.norm * b.norm, 0) AS score
FROM pair_judgments LEFT JOIN norms a ON a.id = id_a LEFT JOIN norms b ON b.id = id_b
LEFT JOIN dots USING (judgment_id)"""

EXPLAINED_PAIRS = f"""
WITH sides AS (
    SELECT least(id, neighbour_id) AS id_a, greatest(id, neighbour_id) AS id_b, score, dim,
           sum(if(id < neighbour_id, weight, 0)) AS a, sum(if(id > neighbour_id, weight, 0)) AS b
    FROM {symmetrize_pairs(SIMILAR_PAIRS)} JOIN {LENGTH_ENTRIES} USING (id) GROUP BY ALL)
SELECT id_a, id_b, score, (count(*) FILTER (a * b > 0))::INT AS n_shared,
       first(dim ORDER BY a * b DESC, dim) AS top_field, max(a * b) / sum(a * b) AS top_share,
       first(dim ORDER BY abs(a - b) DESC, dim) FILTER (a != b) AS gap_field
FROM sides GROUP BY ALL"""
