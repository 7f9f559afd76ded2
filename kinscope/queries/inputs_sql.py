"""Shared fragments of the DuckDB reference SQL. Pairs are compared by brute force, without pruning."""

TOKENS = r"regexp_extract_all(lower(body), '[\p{L}\p{N}]+')"
HAS_KEYWORD = f"coalesce(list_contains({TOKENS}, 'flash'), false)"
IS_LISTED_FIELD = "field_name IN (SELECT field_name FROM index_fields)"


def utf16_length(text: str) -> str:
    return rf"coalesce(length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')), 0)"


def total_length(values: str) -> str:
    return utf16_length(f"array_to_string({values}, '')")


def file_name(path: str) -> str:
    return f"string_split(rtrim({path}, '/'), '/')[-1]"


def stored_fields(table: str) -> str:
    """Return SQL that explodes ``doc_fields`` into rows of ``field_name`` and ``field_values``."""
    return f"""(
    SELECT * EXCLUDE (doc_fields),
           unnest(map_keys(doc_fields)) AS field_name, unnest(map_values(doc_fields)) AS field_values
    FROM {table})"""


def length_entries(table: str = "index_docs", key: str = "id") -> str:
    return f"""(
    SELECT {key} AS id, field_name AS dim, {total_length("field_values")}::DOUBLE AS weight
    FROM {stored_fields(table)} WHERE {IS_LISTED_FIELD} AND weight > 0)"""


def scored_pairs(entries: str) -> str:
    """Return SQL for the ``dot`` and cosine ``score`` of all pairs (``id_a`` < ``id_b``) sharing a dimension."""
    return f"""(
    WITH entry AS MATERIALIZED (FROM {entries} WHERE weight != 0),
    norms AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM entry GROUP BY id),
    dots AS (
        SELECT a.id AS id_a, b.id AS id_b, sum(a.weight * b.weight) AS dot
        FROM entry a JOIN entry b ON a.dim = b.dim AND a.id < b.id GROUP BY ALL)
    SELECT id_a, id_b, dot, dot / (a.norm * b.norm) AS score
    FROM dots JOIN norms a ON a.id = id_a JOIN norms b ON b.id = id_b)"""


def dense_pairs(vectors: str) -> str:
    """Return SQL for the cosine ``score`` of all pairs (``id_a`` < ``id_b``) of ``(id, weights)`` rows."""
    return f"""(
    WITH normed AS MATERIALIZED (SELECT *, sqrt(list_dot_product(weights, weights)) AS norm FROM {vectors})
    SELECT a.id AS id_a, b.id AS id_b, list_dot_product(a.weights, b.weights) / (a.norm * b.norm) AS score
    FROM normed a JOIN normed b ON a.id < b.id AND a.norm > 0 AND b.norm > 0)"""


def symmetrize_pairs(pairs: str) -> str:
    """Return SQL that emits each pair in both directions as ``id``, ``neighbour_id`` and ``score``."""
    return f"(SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS neighbour_id, score FROM {pairs})"


LENGTH_ENTRIES = length_entries()
LENGTH_PAIRS = scored_pairs(LENGTH_ENTRIES)
SIMILAR_PAIRS = f"(SELECT id_a, id_b, score FROM {LENGTH_PAIRS} WHERE score >= 0.9)"

TERM_COUNTS = f"""(
    SELECT id, dim, count(*) AS weight FROM (SELECT id, unnest({TOKENS}) AS dim FROM index_docs) GROUP BY ALL)"""

TFIDF_ENTRIES = f"""(
    SELECT id, dim, tf, df, tf * ln(n_docs / df) AS weight
    FROM (
        SELECT id, dim, weight AS tf, count(*) OVER (PARTITION BY dim) AS df, count(DISTINCT id) OVER () AS n_docs
        FROM {TERM_COUNTS}))"""

DICTIONARY = """(
    SELECT field_name, row_number() OVER (ORDER BY field_name) - 1 AS dim
    FROM (SELECT DISTINCT field_name FROM index_fields))"""

IS_USABLE_EMBEDDING = """
    len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x != 0)) > 0"""

EMBEDDING_PAIRS = dense_pairs(f"""(
    SELECT id, embedding::DOUBLE[] AS weights FROM doc_embeddings
    WHERE len(embedding) = 48 AND {IS_USABLE_EMBEDDING})""")

VECTOR_STATUS = """CASE
    WHEN directions IS NULL OR magnitudes IS NULL
        OR list_count(directions) < len(directions) OR list_count(magnitudes) < len(magnitudes) THEN 'missing'
    WHEN len(directions) != len(magnitudes) THEN 'length_mismatch'
    WHEN directions != list_sort(list_distinct(directions)) THEN 'unsorted'
    WHEN len(list_filter(magnitudes, lambda m: NOT isfinite(m))) > 0 THEN 'not_finite'
    WHEN len(list_filter(magnitudes, lambda m: m != 0)) = 0 THEN 'zero'
    ELSE 'ok' END"""

# Very small and very large durations use scientific notation: sign, decimal mantissa, "E" and exponent.
_DURATION_LENGTH = r"""CASE
    WHEN duration_s IS NULL THEN 0
    WHEN isnan(duration_s) THEN 3
    WHEN isinf(duration_s) THEN 8 + (duration_s < 0)::INT
    WHEN duration_s = 0 OR (abs(duration_s) >= 1e-3 AND abs(duration_s) < 1e7) THEN length(duration_s::VARCHAR)
    ELSE (duration_s < 0)::INT
        + greatest(2, length(trim(regexp_replace(abs(duration_s)::VARCHAR, 'e.*|\.', '', 'g'), '0'))) + 2
        + length(floor(log10(abs(duration_s)))::INT::VARCHAR) END"""

RECORD_LENGTHS = {
    "id": utf16_length("id"),
    "title": utf16_length("title"),
    "authors": total_length("authors"),
    "keywords": total_length("keywords"),
    "summary": utf16_length("summary"),
    "size_bytes": utf16_length("size_bytes::VARCHAR"),
    "page_count": utf16_length("page_count::VARCHAR"),
    "duration_s": _DURATION_LENGTH,
    "is_encrypted": utf16_length("is_encrypted::VARCHAR"),
    "modified_at": "if(modified_at IS NULL, 0, 28)",
}
RECORD_WEIGHTS = f"[{', '.join(RECORD_LENGTHS.values())}]::DOUBLE[]"
RECORD_PAIRS = dense_pairs(
    f"(SELECT id, {RECORD_WEIGHTS} AS weights FROM file_records)"
)

RESPONSES = """(
    SELECT * EXCLUDE (payload), coalesce(json_type(parsed, '$.response.docs') = 'ARRAY', false) AS is_good
    FROM (
        SELECT *, if(http_status = 200 AND json_valid(payload), payload, NULL) AS parsed
        FROM (SELECT DISTINCT * FROM result_pages)))"""

DELIVERED_DOCUMENTS = f"""(
    SELECT *, if(json_type(document, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), document ->> '$.id', NULL) AS id
    FROM (
        SELECT scan_id, response_id, unnest(docs) AS document, generate_subscripts(docs, 1) AS place
        FROM (SELECT *, json_extract(parsed, '$.response.docs[*]') AS docs FROM {RESPONSES} WHERE is_good)))"""


def latest_fields(key: str) -> str:
    """Return SQL for the non-null fields of the latest delivered document per key."""
    return f"""(
    SELECT scan_id, id, response_id, field.key AS field_name,
           if(field.type = 'ARRAY', field.value ->> '$[*]', [field.value ->> '$']) AS field_values
    FROM (
        FROM {DELIVERED_DOCUMENTS} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY response_id DESC, place DESC) = 1) latest,
        LATERAL (SELECT key, value, type FROM json_each(latest.document)) field
    WHERE field.type != 'NULL')"""
