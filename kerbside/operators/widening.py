"""Schema merging and type widening for files with different schemas."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The decimal precision Spark uses when reading each integer type as a decimal.
_INTEGER_PRECISION = {
    ByteType(): 10,
    ShortType(): 10,
    IntegerType(): 10,
    LongType(): 20,
}
_MAX_DECIMAL_PRECISION = 38


class ColumnDiff(NamedTuple):
    """A column in a file that is new or whose type differs from the ``known`` type."""

    column: str
    known: DataType | None
    found: DataType

    @property
    def common(self) -> DataType | None:
        """The common widened type, or None if the types are incompatible."""
        return widen_type(self.known, self.found) if self.known else self.found

    def __str__(self) -> str:
        suffix = f"instead of {self.known.simpleString()}" if self.known else "and new"
        return f"{self.column} is {self.found.simpleString()} {suffix}"


def widen_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest common type, or None if widening would change the meaning of the values.

    Integer and floating-point types widen to double. Strings are incompatible with other types, and
    timestamps with a time zone are incompatible with those without one.
    """
    dtypes = {left, right} - {NullType()}
    if len(dtypes) < 2:
        return dtypes.pop() if dtypes else left
    if dtypes == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if not all(isinstance(dtype, NumericType) for dtype in dtypes):
        return None
    if dtypes <= set(_INTEGER_PRECISION):
        return max(dtypes, key=list(_INTEGER_PRECISION).index)
    if dtypes & {FloatType(), DoubleType()}:
        return DoubleType()
    decimal_types = [
        DecimalType(_INTEGER_PRECISION[dtype]) if dtype in _INTEGER_PRECISION else dtype
        for dtype in dtypes
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
    return (
        DecimalType(precision, scale) if precision <= _MAX_DECIMAL_PRECISION else None
    )


def diff_schemas(known: StructType, found: StructType) -> Iterator[ColumnDiff]:
    """Yield the columns of ``found`` that are new or retyped relative to ``known``, ignoring name case."""
    known_by_name = {field.name.lower(): field for field in known}
    for field in found:
        if (known_field := known_by_name.get(field.name.lower())) is None:
            yield ColumnDiff(field.name, None, field.dataType)
        elif known_field.dataType != field.dataType:
            yield ColumnDiff(known_field.name, known_field.dataType, field.dataType)


def widened(known: StructType, found: StructType) -> StructType:
    """Merge ``found`` into ``known``, widening types and adding new columns. Conflicts keep the ``known`` type."""
    column_types = {field.name: field.dataType for field in known}
    column_types |= {
        diff.column: diff.common for diff in diff_schemas(known, found) if diff.common
    }
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )
