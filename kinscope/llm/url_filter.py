"""URL allowlist and blocklist filtering without joins or Python UDFs.

Each rule is keyed by its host and path prefix. A URL generates one candidate key per rule shape: the
trailing labels of its host followed by the leading characters of its path. Bloom filter cascades built
over all candidate keys in the corpus determine exactly which keys are rules, and which of those block.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.llm.batches import clean_text, with_struct_fields
from kinscope.llm.bloom_cascade import BloomCascade, build_cascade
from kinscope.llm.urls import lower_ascii, url_host, url_path
from kinscope.storage.scratch import scratch_table, store

ALLOW, BLOCK = "allow", "block"

# Cascades are embedded in the query plan. Rule sets that need more bits are applied in multiple passes.
MAX_CASCADE_BITS = 1 << 23


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (null if none matches) and the ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path; a null path is treated as empty and
    matches any path. The longest rule takes precedence. Ties go to block rules, then to the last rule
    in lexicographic order. Rules with no host, an unknown verdict, or a non-empty path without a
    leading slash are ignored.

    A null URL, or one without ``://``, has an empty host and path and gets the ``default`` verdict.
    All rows are preserved, including duplicates, and the four output columns are overwritten if they
    already exist. ``pages`` is read twice and must contain the same URLs both times.
    """
    rule_keys = store(
        _rule_keys(rules),
        scratch_table,
        shapes="to_json(sort_array(collect_set(shape)))",
    )
    shapes = F.from_json(
        F.lit(rule_keys.metrics["shapes"]),
        "array<struct<labels: int, characters: int>>",
    )
    candidate_keys = F.transform(
        shapes,
        lambda shape: F.concat(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape.labels
            ),
            F.left("path", shape.characters),
        ),
    )
    url = clean_text(url_column)
    null_str = F.lit(None).cast("string")
    result = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": null_str,
            "verdict": null_str,
        }
    )
    corpus_keys = result.select(F.explode(candidate_keys).alias("key"))
    for i, (num_partitions, partition_id, is_rule, blocks) in enumerate(
        _build_cascades(rule_keys.frame, corpus_keys)
    ):
        matching_keys = F.filter(
            candidate_keys,
            lambda key: _in_partition(key, num_partitions, partition_id)
            & is_rule.contains(key),
        )
        result = _with_best_rule(
            scratch_table(result) if i else result, matching_keys, blocks
        )
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Return the rows allowed by ``apply_url_rules``, including the columns it adds."""
    return apply_url_rules(pages, rules, url_column, default).where(
        F.col("verdict") == ALLOW
    )


def _rule_keys(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            "verdict",
            lower_ascii(F.col("host")).alias("host"),
            clean_text("path").alias("path"),
        )
        .where(
            F.col("verdict").isin(ALLOW, BLOCK)
            & F.expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
        )
        .selectExpr(
            "concat(host, path) AS key",
            "verdict",
            "struct(size(split(host, '[.]')) AS labels, length(path) AS characters) AS shape",
        )
    )


def _in_partition(key: Column, num_partitions: int, partition_id: int) -> Column:
    return (
        F.lit(True)
        if num_partitions == 1
        else F.pmod(F.xxhash64(key), F.lit(num_partitions)) == partition_id
    )


def _build_cascades(
    rule_keys: DataFrame,
    corpus_keys: DataFrame,
    num_partitions: int = 1,
    partition_id: int = 0,
) -> Iterator[tuple[int, int, BloomCascade, BloomCascade]]:
    """Yield a rule cascade and a block-rule cascade per key partition, splitting until both fit the size limit."""
    partition_filter = _in_partition(F.col("key"), num_partitions, partition_id)
    rules = rule_keys.where(partition_filter)
    is_rule = build_cascade(
        rules, corpus_keys.where(partition_filter), MAX_CASCADE_BITS
    )
    blocks = is_rule and build_cascade(
        rules.where(F.col("verdict") == BLOCK), rules, MAX_CASCADE_BITS
    )
    if blocks:
        yield num_partitions, partition_id, is_rule, blocks
    else:
        yield from _build_cascades(
            rule_keys, corpus_keys, 2 * num_partitions, partition_id
        )
        yield from _build_cascades(
            rule_keys, corpus_keys, 2 * num_partitions, partition_id + num_partitions
        )


def _with_best_rule(
    pages: DataFrame, matching_keys: Column, blocks: BloomCascade
) -> DataFrame:
    """Update ``rule`` and ``verdict`` where a rule in ``matching_keys`` takes precedence over the current one."""

    def sort_key(rule: Column, verdict: Column) -> Column:
        return F.struct(
            F.length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
        )

    matches = F.transform(
        matching_keys,
        lambda key: sort_key(key, F.when(blocks.contains(key), BLOCK).otherwise(ALLOW)),
    )
    best_match = F.array_max(
        F.array_append(matches, sort_key(F.col("rule"), F.col("verdict")))
    )
    return with_struct_fields(
        pages.withColumn("rule", best_match), F.col("rule").dropFields("length")
    )
