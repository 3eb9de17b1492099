"""Streaming inputs: appended Parquet files of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.schemas import SCHEMAS


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session for one job whose state lies in RocksDB on disk, not in the executors' memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A folder (where new files land) is used as it is; a single file becomes a
    glob that matches only that file, since the source lists a folder or glob.
    """
    if _is_dir(spark, path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
