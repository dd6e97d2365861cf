"""Declared schemas of the landed tables and a reader that enforces them.

Days stay text on read: the logs mix valid ``yyyyMMdd`` days with ``null``,
the empty string and junk, so typing happens in one place
(:mod:`couponflow.functions.days`) where bad values can be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

OFFLINE_SCHEMA = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("merchant_id", LongType(), False),
        StructField("coupon_id", LongType(), True),
        StructField("discount_spec", StringType(), True),
        StructField("distance", IntegerType(), True),
        StructField("date_received", StringType(), True),
        StructField("date_used", StringType(), True),
    ]
)

ONLINE_SCHEMA = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("merchant_id", LongType(), False),
        StructField("action", IntegerType(), False),
        StructField("coupon_id", StringType(), True),
        StructField("discount_spec", StringType(), True),
        StructField("date_received", StringType(), True),
        StructField("date_used", StringType(), True),
    ]
)

SCORING_SCHEMA = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("merchant_id", LongType(), False),
        StructField("coupon_id", LongType(), False),
        StructField("discount_spec", StringType(), False),
        StructField("distance", IntegerType(), True),
        StructField("date_received", StringType(), False),
    ]
)

SUBMISSION_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), False),
        StructField("coupon_id", LongType(), False),
        StructField("date_received", IntegerType(), False),
        StructField("score", DoubleType(), True),
    ]
)

POINT_SCHEMA = StructType(
    [
        StructField("point_id", LongType(), False),
        StructField("set_name", StringType(), False),
        StructField("coords", ArrayType(DoubleType()), True),
    ]
)

SCHEMAS = {
    "offline_log": OFFLINE_SCHEMA,
    "online_log": ONLINE_SCHEMA,
    "scoring_log": SCORING_SCHEMA,
    "submissions": SUBMISSION_SCHEMA,
    "point_sets": POINT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns a file may carry are ignored; a missing column fails early.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table, conformed to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
