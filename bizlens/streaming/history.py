"""Tables that a streaming job both reads and extends, split by a hash of the customer.

A batch reads only the parts that hold its own customers, so a small batch
costs little however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from bizlens.session import path_exists
from bizlens.sources.sinks import append_table

PARTS = 64


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def append_history(rows: DataFrame, path: str, key: str) -> None:
    """Append rows, each part's in one file per task."""
    append_table(rows.withColumn("part", _part(key)).repartition("part", F.pmod(F.hash(*rows.columns), F.lit(4))),
                 path, partition_by=["part"])


def read_history(batch: DataFrame, path: str, key: str, schema: StructType | str) -> DataFrame:
    """All rows of the customers in a batch; none if nothing was written yet."""
    spark = batch.sparkSession
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    keys = batch.select(key).distinct()
    parts = [row[0] for row in keys.select(_part(key)).distinct().collect()]  # at most PARTS numbers
    history = spark.read.schema(StructType([*empty.schema, StructField("part", IntegerType())])).parquet(path)
    return history.filter(F.col("part").isin(parts)).join(keys, key, "left_semi").select(*empty.columns)
