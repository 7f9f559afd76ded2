"""DuckDB reference SQL for the field and vector queries."""

from kinscope.queries.inputs_sql import (
    DICTIONARY,
    LENGTH_ENTRIES,
    RECORD_LENGTHS,
    RECORD_WEIGHTS,
    TFIDF_ENTRIES,
    VECTOR_STATUS,
    file_name,
    stored_fields,
    total_length,
)

FIELD_CATALOG = f"""
SELECT field_name, coalesce(n_shards, 0) AS n_shards, coalesce(n_docs, 0) AS n_docs,
       coalesce(n_values, 0)::BIGINT AS n_values, coalesce(total_length, 0)::BIGINT AS total_length
FROM (SELECT field_name, count(*) AS n_shards FROM index_fields GROUP BY field_name)
FULL JOIN (
    SELECT field_name, count(field_values) AS n_docs, sum(list_count(field_values)) AS n_values,
           sum({total_length("field_values")}) AS total_length
    FROM {stored_fields("index_docs")} GROUP BY field_name) USING (field_name)"""

FIELD_NUMBERS = f"SELECT * FROM {DICTIONARY}"

FILE_NAMES = f"SELECT id, {file_name('id')} AS file_name FROM index_docs"

NUMBERED_ENTRIES = f"""
SELECT id, dim, field_name, {total_length("field_values")}::DOUBLE AS magnitude
FROM {stored_fields("index_docs")} JOIN {DICTIONARY} USING (field_name) WHERE field_values IS NOT NULL"""

NUMBERED_VECTORS = f"""
SELECT id, coalesce(directions, []) AS directions, coalesce(magnitudes, []) AS magnitudes, coalesce(norm, 0) AS norm
FROM index_docs LEFT JOIN (
    SELECT id, list(dim ORDER BY dim) AS directions, list(magnitude ORDER BY dim) AS magnitudes,
           sqrt(sum(magnitude * magnitude)) AS norm
    FROM ({NUMBERED_ENTRIES}) GROUP BY id) USING (id)"""

_MAGNITUDE_TEXT = r"""if(
    magnitude < 1e7, magnitude::BIGINT || '.0',
    regexp_replace(magnitude::BIGINT::VARCHAR, '^(.)(.+?)0*$', '\1.\2E') || length(magnitude::BIGINT::VARCHAR) - 1)"""

VECTOR_TEXTS = f"""
SELECT id, '(' || id || '):{{' || coalesce(entries, '') || '}}' AS vector_text
FROM index_docs LEFT JOIN (
    SELECT id, string_agg(dim || ':' || {_MAGNITUDE_TEXT} || ' ', '' ORDER BY dim) AS entries
    FROM ({NUMBERED_ENTRIES}) GROUP BY id) USING (id)"""

RECORD_COLUMN_LENGTHS = f"""
SELECT id, {", ".join(f"({length})::BIGINT AS len_{name}" for name, length in RECORD_LENGTHS.items())},
       sqrt(list_dot_product({RECORD_WEIGHTS}, {RECORD_WEIGHTS})) AS norm
FROM file_records"""

TFIDF_WEIGHTS = f"""
SELECT id, dim AS token, tf, df, weight,
       weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY id)), 0) AS unit_weight
FROM {TFIDF_ENTRIES}"""

VECTOR_STATUSES = f"""
SELECT id, {VECTOR_STATUS} AS status,
       if(status = 'ok', sqrt(list_sum(list_transform(magnitudes, lambda m: m * m))), NULL) AS norm
FROM sparse_vectors"""

SIMILAR_FIELDS = f"""
WITH entry AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY dim)) AS norm FROM {LENGTH_ENTRIES})
SELECT a.dim AS field_a, b.dim AS field_b, sum(a.weight * b.weight) / (a.norm * b.norm) AS score, count(*) AS n_docs
FROM entry a JOIN entry b ON a.id = b.id AND a.dim < b.dim
GROUP BY a.dim, b.dim, a.norm, b.norm HAVING round(score, 9) >= 0.9"""

EQUAL_VECTORS = f"""
SELECT id, min(id) OVER same AS group_id, count(*) OVER same AS group_size
FROM (SELECT id, list((dim, weight) ORDER BY dim) AS vector FROM {LENGTH_ENTRIES} GROUP BY id)
WINDOW same AS (PARTITION BY vector) QUALIFY group_size > 1"""

HOST_OUTLIERS = f"""
WITH units AS (
    SELECT host, id, dim, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit,
           count(DISTINCT id) OVER (PARTITION BY host) AS n_docs
    FROM {LENGTH_ENTRIES} JOIN index_docs USING (id) WHERE host IS NOT NULL),
centroids AS (
    SELECT *, sqrt(sum(mean * mean) OVER (PARTITION BY host)) AS norm
    FROM (SELECT host, dim, sum(unit / n_docs) AS mean FROM units GROUP BY ALL)),
scored AS (
    SELECT host, id, n_docs, sum(unit * mean / norm) AS score FROM units JOIN centroids USING (host, dim) GROUP BY ALL)
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY round(score, 9), id))::INT AS rank, id, score, n_docs
FROM scored QUALIFY rank <= 3"""
