"""Read and write the cluster tree as one JSON document: a root, its groups, and their children."""

import json
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from kinscope.storage.files import SharedPath

_CHILD_SCHEMA = "struct<name: string, id: string, score: double>"
_TREE_SCHEMA = f"name string, children array<struct<name: string, id: string, children: array<{_CHILD_SCHEMA}>>>"


def write_tree(spark: SparkSession, children: Iterable[Row], path: str) -> None:
    """Write one ``build_cluster_tree`` result (a few thousand rows) to a JSON file, overwriting it."""
    sorted_rows = sorted(children, key=lambda row: (row.group_pos, row.child_pos))
    groups = [
        {
            "name": name,
            "id": group_id,
            "children": [
                {"name": row.child_name, "id": row.child_id, "score": row.score}
                for row in rows
            ],
        }
        for (name, group_id), rows in groupby(
            sorted_rows, lambda row: (row.group_name, row.group_id)
        )
    ]
    text = json.dumps(
        {"name": "root", "children": groups}, indent=2, ensure_ascii=False
    )
    SharedPath(spark, path).write_text(text + "\n")


def read_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON tree and flatten it to one row per child."""
    return (
        spark.read.schema(_TREE_SCHEMA)
        .json(path, multiLine=True, mode="FAILFAST")
        .selectExpr("posexplode(children) AS (group_index, parent)")
        .selectExpr("*", "posexplode(parent.children) AS (child_index, child)")
        .selectExpr(
            "group_index + 1 AS group_pos",
            "child_index + 1 AS child_pos",
            "parent.id AS group_id",
            "parent.name AS group_name",
            "child.id AS child_id",
            "child.name AS child_name",
            "child.score",
        )
    )
