"""Size expressions for typed values: string length and estimated memory usage."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from kinscope.functions.text import total_length, utf16_length

# All dates and timestamps are measured as if formatted like "Tue Apr 01 00:00:00 UTC 2025".
TIMESTAMP_LENGTH = 28

_DATETIME_TYPES = (TimestampType, TimestampNTZType, DateType)
_MAX_DOUBLE_DIGITS = 17
_SLOT_BYTES = 8


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as 3.0, 1.0E-4 or 1.25E7.

    Before Java 19, casting produces extra digits for some values (2.0E23 becomes
    1.9999999999999998E23), so long strings in scientific notation are replaced with the shortest
    form that parses back to the same value.
    """
    cast_text = value.cast("string")
    patterns = F.expr(
        f"transform(sequence(1, {_MAX_DOUBLE_DIGITS}), n -> concat('%.', n, 'E'))"
    )
    candidates = F.transform(patterns, lambda pattern: F.printf(pattern, value))
    shortest = F.get(F.filter(candidates, lambda text: text.cast("double") == value), 0)
    normalized_text = F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return F.when(cast_text.rlike(r"\d{15}E"), normalized_text).otherwise(cast_text)


def has_text_form(data_type: DataType) -> bool:
    """Check whether ``value_length`` supports the type: non-binary scalars and arrays of them."""
    if isinstance(data_type, ArrayType):
        return has_text_form(data_type.elementType)
    return isinstance(data_type, AtomicType) and not isinstance(data_type, BinaryType)


def value_length(value: Column, data_type: DataType) -> Column:
    """Return the UTF-16 length of a value as a string, summed over array elements. Nulls count as 0."""
    zero = F.expr("0L")
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        if isinstance(element_type, StringType):
            return total_length(value)
        length = F.aggregate(
            value, zero, lambda acc, x: acc + value_length(x, element_type)
        )
    elif isinstance(data_type, StringType):
        length = utf16_length(value)
    elif isinstance(data_type, _DATETIME_TYPES):
        length = F.when(F.isnotnull(value), TIMESTAMP_LENGTH)
    elif isinstance(data_type, DoubleType):
        length = F.length(format_double(value))
    else:
        length = F.length(value.cast("string"))
    return F.coalesce(length, zero)


def row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates row size in bytes, or infinity for nested types too expensive to measure."""
    size_exprs = [f"{_SLOT_BYTES * len(schema)}D"]
    for field in schema:
        name = prefix + quoted(field.name)
        match field.dataType:
            case StringType() | BinaryType():
                size_exprs.append(f"zeroifnull(octet_length({name}))")
            case ArrayType(elementType=NumericType()):
                size_exprs.append(f"{_SLOT_BYTES}D * zeroifnull(array_size({name}))")
            case ArrayType(elementType=StringType()):
                size_exprs.append(
                    f"octet_length(concat_ws(space({_SLOT_BYTES}), {name}))"
                )
            case StructType():
                size_exprs.append(row_size_sql(field.dataType, f"{name}."))
            case ArrayType() | MapType() | VariantType() | UserDefinedType():
                return "double('inf')"
    return " + ".join(size_exprs)
