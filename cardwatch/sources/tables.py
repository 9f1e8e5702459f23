"""Reading stored Parquet tables by name, conformed to the package's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as stored; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Insert by column list: the schema's columns by name, cast to their types.

    A column the frame lacks takes its value from ``defaults`` (a literal or a Column),
    else NULL.
    """
    have = set(df.columns)
    defaults = defaults or {}

    def value(name: str):
        if name in have:
            return F.col(name)
        d = defaults.get(name)
        return d if isinstance(d, F.Column) else F.lit(d)

    return df.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


_DIMENSIONS = {
    "clients": schemas.CLIENTS,
    "accounts": schemas.ACCOUNTS,
    "cards": schemas.CARDS,
}


def read_dimension(spark: SparkSession, root: str, table: str, kind: str) -> DataFrame:
    """A dimension table (``kind`` = clients, accounts or cards) with its declared schema."""
    return conform(read_table(spark, root, table), _DIMENSIONS[kind])
