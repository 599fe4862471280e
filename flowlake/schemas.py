"""Schemas and type constants shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact measures: unbounded NUMERIC in the source system, here 27 digits with 12 decimals.
MEASURE_TYPE = T.DecimalType(27, 12)
# Sums of measures keep the 12 decimals and gain ten integer digits.
TOTAL_TYPE = T.DecimalType(37, 12)
# Differences of two totals.
NET_TYPE = T.DecimalType(38, 12)

KEYS = ["date", "country_origin_id", "country_destination_id"]
MEASURES = ("migration", "remittance")

GRID = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("row_no", T.IntegerType(), False),
        T.StructField("cells", T.ArrayType(T.StringType(), False), False),
    ]
)

COUNTRY = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("country", T.StringType())]
)


def fact_schema(measure: str, id_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("country_origin_id", id_type),
            T.StructField("country_destination_id", id_type),
            T.StructField(measure, MEASURE_TYPE),
        ]
    )
