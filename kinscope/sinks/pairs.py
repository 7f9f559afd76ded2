"""Text sinks for similar pairs: plain lines, or quoted CSV that is safe for any id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinscope.operators.partitioning import choose_task_count

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 2_000_000
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def format_pair_line() -> Column:
    """Format a pair as ``id_a,id_b,score``, rounding half up to six decimals. Ids are not quoted."""
    return F.expr(
        "concat(id_a, ',', id_b, ',', string(cast(score AS decimal(38, 6)))) AS line"
    )


def write_pair_lines(
    pairs: DataFrame, output_dir: str, apart_by: Sequence[str] = ()
) -> None:
    """Write one line per pair. Fails if the output directory already exists.

    ``apart_by`` lists the output partition columns. When set, materialize ``pairs`` first, as it is read repeatedly.
    """
    if apart_by:
        # Range partitioning writes a single file for most values and splits skewed values across tasks.
        num_partitions = choose_task_count(
            pairs.sparkSession, pairs.count() / _ROWS_PER_FILE
        )
        pairs = pairs.repartitionByRange(
            num_partitions, *apart_by, F.hash("id_a", "id_b")
        )
    pairs.select(*apart_by, format_pair_line()).write.partitionBy(list(apart_by)).text(
        output_dir
    )


def write_quoted_csv(pairs: DataFrame, output_dir: str) -> None:
    """Write quoted CSV with a header, so that any non-null text and score round-trips unchanged."""
    pairs.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(output_dir)


def read_quoted_csv(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_quoted_csv``, failing on any malformed record."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(input_dir).fillna("")
