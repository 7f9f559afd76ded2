"""DuckDB reference SQL for the reachability-based clustering queries."""

from kinscope.queries.inputs_sql import (
    LENGTH_ENTRIES,
    LENGTH_PAIRS,
    SIMILAR_PAIRS,
    symmetrize_pairs,
)

COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {symmetrize_pairs(SIMILAR_PAIRS)}),
reach(id, other) AS (
    SELECT id, id FROM index_docs
    UNION SELECT reach.id, neighbour_id FROM reach JOIN links ON links.id = other)
SELECT id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY id"""

CLUSTER_REPORT = f"""
WITH members AS MATERIALIZED (
    SELECT id, component_id AS cluster_id, component_size AS n_docs FROM ({COMPONENTS}) WHERE component_size > 1),
per_member AS (
    SELECT a.cluster_id, a.n_docs, a.id, min(coalesce(score, 0)) AS lowest, avg(coalesce(score, 0)) AS mean
    FROM members a JOIN members b ON a.cluster_id = b.cluster_id AND a.id != b.id
    LEFT JOIN {symmetrize_pairs(LENGTH_PAIRS)} pair ON pair.id = a.id AND neighbour_id = b.id GROUP BY ALL),
fields AS (
    SELECT cluster_id, list(dim ORDER BY total DESC, dim)[:3] AS top_fields
    FROM (SELECT cluster_id, dim, sum(weight) AS total FROM members JOIN {LENGTH_ENTRIES} USING (id) GROUP BY ALL)
    GROUP BY cluster_id)
SELECT cluster_id, n_docs, min(lowest) AS min_score, avg(mean) AS mean_score,
       first(id ORDER BY round(mean, 9) DESC, id) AS typical_id, top_fields
FROM per_member JOIN fields USING (cluster_id) GROUP BY ALL"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {symmetrize_pairs(SIMILAR_PAIRS)}),
cores AS (SELECT id FROM links GROUP BY id HAVING count(*) >= 4),
to_cores AS MATERIALIZED (FROM links WHERE neighbour_id IN (FROM cores)),
reach(id, other) AS (
    SELECT id, id FROM cores
    UNION SELECT reach.id, neighbour_id FROM reach JOIN to_cores ON to_cores.id = other),
clusters AS (SELECT id, min(other) AS own FROM reach GROUP BY id),
borders AS (
    SELECT links.id, min(own) AS nearby FROM links JOIN clusters ON clusters.id = neighbour_id GROUP BY ALL)
SELECT id, CASE WHEN own IS NOT NULL THEN 'core' WHEN nearby IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       coalesce(own, nearby) AS cluster_id
FROM index_docs LEFT JOIN clusters USING (id) LEFT JOIN borders USING (id)"""
