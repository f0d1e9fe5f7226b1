"""Conform DataFrames to the column names, order and types of a target schema."""

from collections.abc import Iterator, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from kerbside.functions.sql import identifier, text
from kerbside.schemas import FACT_RENAMES, FACT_TRIPS

OnCastError = Literal["null", "fail"]

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def _safe_cast_sql(value: str, source: DataType, target: DataType) -> str:
    """Build SQL that casts ``value`` to the target type, yielding null on any data loss beyond rounding."""
    if isinstance(target, VarcharType):
        return f"CASE WHEN length({value}) <= {target.length} THEN CAST({value} AS STRING) END"
    cast_sql = f"try_cast({value} AS {target.simpleString()})"
    if isinstance(target, IntegralType) and isinstance(source, StringType):
        return f"CASE WHEN {value} RLIKE {text(_INTEGER_PATTERN)} THEN {cast_sql} END"
    if isinstance(target, IntegralType) and isinstance(source, FractionalType):
        return f"CASE WHEN {cast_sql} = {value} THEN {cast_sql} END"
    return cast_sql


def _convert_column_sql(
    source: StructField, target: StructField, on_misfit: OnCastError = "null"
) -> str:
    value = identifier(source.name)
    cast_sql = _safe_cast_sql(value, source.dataType, target.dataType)
    if on_misfit == "null":
        return cast_sql
    error_prefix = text(
        f"{source.name} does not fit {target.dataType.simpleString()}: "
    )
    raise_sql = f"raise_error({error_prefix} || CAST({value} AS STRING))"
    return f"CASE WHEN {value} IS NOT NULL THEN coalesce({cast_sql}, {raise_sql}) END"


def _is_cast_error_sql(source: StructField, target: StructField) -> str:
    value = identifier(source.name)
    precheck = f"{value} IS NOT NULL"
    if isinstance(target.dataType, DecimalType) and isinstance(
        source.dataType, FractionalType
    ):
        # Casting to decimal is slow, and only values near or beyond the type's limit can overflow.
        precheck = f"abs({value}) >= {10 ** (target.dataType.precision - target.dataType.scale) - 1}"
    return f"{precheck} AND {_convert_column_sql(source, target)} IS NULL"


def _match_source_columns(
    rows: DataFrame, schema: StructType, renames: Mapping[str, str]
) -> Iterator[tuple[StructField, list[StructField]]]:
    """Yield each target field with its source fields, matched case-insensitively."""
    renames = {old.lower(): new.lower() for old, new in renames.items()}
    renamed = [(renames.get(f.name.lower(), f.name.lower()), f) for f in rows.schema]
    for target in schema:
        yield target, [field for name, field in renamed if name == target.name.lower()]


def conform(
    rows: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    on_misfit: OnCastError = "null",
) -> DataFrame:
    """Rename, cast and reorder columns to match ``schema``, keeping every row.

    Missing columns become null and extra columns are dropped. If files with different schema
    versions were read together, a column's old and new names are coalesced. A value that cannot
    be cast becomes null, or fails the job with ``on_misfit="fail"``.
    """
    if on_misfit not in ("null", "fail"):
        raise ValueError(f"on_misfit must be 'null' or 'fail', not {on_misfit!r}")
    columns = []
    for target, sources in _match_source_columns(rows, schema, renames or {}):
        casts = [_convert_column_sql(source, target, on_misfit) for source in sources]
        casts = casts or [_safe_cast_sql("NULL", NullType(), target.dataType)]
        columns.append(f"coalesce({', '.join(casts)}) AS {identifier(target.name)}")
    return rows.selectExpr(*columns)


def has_cast_error(
    rows: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> Column:
    """Return whether a row has any cast error. Several times faster as a filter than ``cast_error_columns``."""
    conditions = [
        f"({_is_cast_error_sql(source, target)})"
        for target, sources in _match_source_columns(rows, schema, renames or {})
        for source in sources
    ]
    return F.expr(" OR ".join(conditions) or "false")


def cast_error_columns(
    rows: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> Column:
    """Return an array naming the input columns that ``conform`` cannot cast, or null if there are none."""
    name_exprs = [
        f"CASE WHEN {_is_cast_error_sql(source, target)} THEN {text(source.name)} END"
        for target, sources in _match_source_columns(rows, schema, renames or {})
        for source in sources
    ]
    # ``concat_ws`` and ``split`` drop the nulls within codegen, whereas ``array_compact`` would fall out of it.
    return F.expr(f"split(nullif(concat_ws(',', {', '.join(name_exprs)}), ''), ',')")


def to_facts(trips: DataFrame, on_misfit: OnCastError = "null") -> DataFrame:
    """Conform processed trips to the warehouse fact table schema that the reports expect."""
    return conform(trips, FACT_TRIPS, FACT_RENAMES, on_misfit)
