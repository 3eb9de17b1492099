"""Writers.  Every job writes into a folder of its own run, never over an existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df as Parquet (failing if the path exists) and return the table read back.

    Reading back cuts the lineage: later steps start from the written files,
    so a lost executor never recomputes the whole upstream plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df, path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a written table with the writer's schema and column order."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
