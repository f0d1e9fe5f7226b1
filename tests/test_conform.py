"""Tests for conforming column names and types to the warehouse schema."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, StructField, StructType, VarcharType

from kerbside.operators.conform import conform, cast_error_columns
from kerbside.schemas import MONEY
from tests.made_up import INF, NAN, frame


def conform_values(spark, values, source_type, target_type, **options):
    df = frame(spark, [{"value": value} for value in values], f"value {source_type}")
    schema = StructType([StructField("value", target_type)])
    return [row.value for row in conform(df, schema, **options).collect()]


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "double",
            MONEY,
            {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), NAN: None, INF: None},
        ),
        (
            "double",
            MONEY,
            {99_999_999.994: Decimal("99999999.99"), 99_999_999.995: None},
        ),
        ("double", IntegerType(), {2.0: 2, 1.5: None, NAN: None, 2.0**31: None}),
        ("long", IntegerType(), {2**31 - 1: 2**31 - 1, 2**31: None, None: None}),
        (
            "string",
            IntegerType(),
            {" 1": 1, "01": 1, "-1 ": -1, "1.0": None, "1\n": None, "": None},
        ),
        (
            "string",
            VarcharType(3),
            {"Ñ/É": "Ñ/É", "🚕🚕🚕": "🚕🚕🚕", "Y   ": None, "": ""},
        ),
    ],
)
def test_casts_valid_values_and_nulls_invalid_values(spark, source, target, cases):
    assert conform_values(spark, cases, source, target) == list(cases.values())


def test_cast_error_raises_in_fail_mode(spark):
    assert conform_values(spark, [1.0, None], "double", MONEY, on_misfit="fail") == [
        1,
        None,
    ]
    with pytest.raises(
        PySparkException, match=r"value does not fit decimal\(10,2\): 1.0E8"
    ):
        conform_values(spark, [1e8], "double", MONEY, on_misfit="fail")


def test_matches_columns_by_name_across_schemas(spark):
    df = frame(
        spark,
        [{"VendorID": 1, "note": "old"}, {"vendor_id": 2, "PULocationID": 2**40}],
        "note string, PULocationID long, vendor_id long, VendorID long",
    )
    schema = StructType.fromDDL(
        "vendor_id int, pu_location_id int, airport_fee decimal(10,2)"
    )
    renames = {"vendorid": "vendor_id", "pulocationid": "pu_location_id"}

    result_df = conform(df, schema, renames)

    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert [tuple(row) for row in result_df.collect()] == [
        (1, None, None),
        (2, None, None),
    ]
    cast_errors = df.select(cast_error_columns(df, schema, renames)).collect()
    assert [row[0] for row in cast_errors] == [None, ["PULocationID"]]
