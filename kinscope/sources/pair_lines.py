"""Parse ``id,id,score`` lines. Ids are not quoted, so the split point is resolved against the known ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.operators.lookup import lookup_join, derive_lookup_table
from kinscope.storage.scratch import store

_TRAILING_SCORE_PATTERN = r",([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"


def parse_pair_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per distinct ``line``, with ``n_copies``, ``status``, ``id_a``, ``id_b`` and ``score``.

    The score follows the last comma. A valid parse splits the rest, at one comma, into two ids found in
    ``documents``; case, whitespace and quotes are significant. The status is the first that applies of
    ``bad_score`` (not a finite decimal number), ``unknown_id`` (no valid parse), ``ambiguous`` (several)
    and ``ok``. The ids and score are null unless the status is ``ok``.
    """
    known_ids = store(
        documents.select("id").distinct(),
        most_pieces="coalesce(max(size(split(id, ','))), 1)",
    )
    score = F.regexp_extract("line", _TRAILING_SCORE_PATTERN, 1).try_cast("double")
    # No id has more comma-separated parts, so a malformed line full of commas costs no more than a valid one.
    max_parts = known_ids.metrics["most_pieces"]
    splits_sql = f"filter(sequence(1, least({max_parts}, size(pieces))), cut -> size(pieces) - 1 - cut BETWEEN 1 AND {max_parts})"
    candidates = (
        lines.groupBy("line")
        .agg(F.expr("count(*) AS n_copies"))
        .withColumns(
            {
                "score": F.when(F.abs(score) < float("inf"), score),
                "pieces": F.split("line", ","),
            }
        )
        .selectExpr("*", f"explode_outer(if(score IS NULL, NULL, {splits_sql})) AS cut")
        .selectExpr(
            "line",
            "n_copies",
            "score",
            "array_join(slice(pieces, 1, cut), ',') AS id_a",
            "array_join(slice(pieces, cut + 1, size(pieces) - 1 - cut), ',') AS id_b",
        )
    )
    for side in "ab":
        ids = known_ids.frame.selectExpr(f"id AS id_{side}", f"true AS knows_{side}")
        candidates = lookup_join(
            candidates, derive_lookup_table(known_ids, ids), f"id_{side}", "left"
        )
    status_sql = """CASE WHEN score IS NULL THEN 'bad_score' WHEN n_readings = 0 THEN 'unknown_id'
        WHEN n_readings > 1 THEN 'ambiguous' ELSE 'ok' END"""
    return (
        candidates.groupBy("line", "n_copies")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("count_if(knows_a AND knows_b) AS n_readings"),
            F.expr(
                "min(struct(id_a, id_b, score)) FILTER (WHERE knows_a AND knows_b) AS reading"
            ),
        )
        .selectExpr(
            "line",
            "n_copies",
            f"{status_sql} AS status",
            "if(n_readings = 1, reading, NULL) AS reading",
        )
        .select("line", "n_copies", "status", "reading.*")
    )
