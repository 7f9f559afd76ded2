"""Running array code on whole texts, a bounded number of bytes at a time."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kinscope.functions.values import quoted

BATCH_BYTES = 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def clean_text(column: str) -> Column:
    """A text column as the operators read it: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return F.expr(f"coalesce(make_valid_utf8(string({quoted(column)})), '')")


def in_sample(rate: float | Column, *keys: Column | str) -> Column:
    """True for about a share ``rate`` of all keys, whatever the partitioning."""
    return (
        F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(2**40)) < F.lit(rate) * 2**40
    )


def limit_batch_size(spark: SparkSession) -> None:
    """Have Spark cut Arrow batches by size, unless the session sets a size itself.

    Ten thousand long texts in one batch would be buffered several times on their way to Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in even runs of rows, each of about ``BATCH_BYTES``; an empty batch has none."""
    count = min(len(batch), max(1, round(batch.nbytes / BATCH_BYTES)))
    for start, end in pairwise(np.linspace(0, len(batch), count + 1, dtype=int)):
        yield batch[start:end]


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """``function``, which maps Arrow arrays to one value per row, as a function of columns."""
    limit_batch_size(spark)

    def in_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(number) for number in range(len(columns))]
        )
        return pa.concat_arrays(
            [pa.array([], result), *(function(*part.columns) for part in slices(batch))]
        )

    in_slices.__name__ = function.__name__
    # The function is deterministic, but Catalyst would then call it anew for every use of its result.
    return F.arrow_udf(in_slices, from_arrow_type(result)).asNondeterministic()


def struct_array(result: pa.StructType, *fields: object) -> pa.StructArray:
    """An array of type ``result`` from one sequence of values per field."""
    return pa.StructArray.from_arrays(
        [
            pa.array(values, field.type)
            for field, values in zip(result, fields, strict=True)
        ],
        fields=list(result),
    )


def temp_column_name() -> str:
    """A name for a working column that no input column has."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, in place of any columns that have their names."""
    name = temp_column_name()
    extended = rows.withColumn(name, struct)
    fields = {
        field: F.col(name)[field] for field in extended.schema[name].dataType.names
    }
    return extended.withColumns(fields).drop(name)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, and last where the final one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> np.ndarray:
    """The ``str`` or ``bytes`` objects of an array; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
