"""Read and write JSON Lines document exports, for runs without a live source."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CORRUPT_RECORD_COLUMN = "_malformed"


class Export(NamedTuple):
    """An export's valid ``documents``, and its rejected lines in ``problems`` (``file``, ``reason``, ``line``)."""

    documents: DataFrame
    problems: DataFrame


def write_export(documents: DataFrame, output_dir: str) -> None:
    """Write one JSON object per row, omitting null fields and keeping timestamps at microsecond precision."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "ignoreNullFields": "true",
    }
    documents.write.options(**options).json(output_dir)


def read_export(
    spark: SparkSession, input_dir: str, schema: StructType | str, id_column: str = "id"
) -> Export:
    """Read JSON Lines with an explicit schema, quarantining records that are malformed or have no id."""
    base_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parse_schema = StructType(
        [*base_schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = {
        "timeZone": "UTC",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowSingleQuotes": "false",
    }
    # Unlike a projection, a generator (inline_outer) parses each line once regardless of downstream filters.
    lines = (
        spark.read.text(input_dir, lineSep="\n")
        .where(r"value RLIKE '\\S'")
        .selectExpr("_metadata.file_path AS _file", "value AS _line")
        .select(
            "*", F.inline_outer(F.array(F.from_json("_line", parse_schema, options)))
        )
        .selectExpr(
            "*",
            f"CASE WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'malformed' "
            f"WHEN `{id_column}` IS NULL THEN 'no_id' END AS _reason",
        )
    )
    return Export(
        documents=lines.where("_reason IS NULL").drop(
            "_file", "_line", "_reason", _CORRUPT_RECORD_COLUMN
        ),
        problems=lines.where("_reason IS NOT NULL")
        .select("_file", "_reason", "_line")
        .toDF("file", "reason", "line"),
    )
