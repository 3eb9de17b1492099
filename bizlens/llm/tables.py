"""Readers, writers and task helpers that the text jobs share."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import os
import shutil
import string
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.session import new_run_dir
from bizlens.sources.sinks import write_table
from bizlens.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@functools.lru_cache(maxsize=1)
def package_archive() -> str:
    """This package as a zip file in a new temporary folder of the driver."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    return shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="bizlens-code-"), "bizlens"), "zip",
                               os.path.dirname(package), os.path.basename(package))


@functools.lru_cache(maxsize=None)
def send_package(application: str, context: SparkContext) -> None:
    """Let Spark hand this package to the executors, once per application."""
    context.addPyFile(package_archive())


#: Functions that empty the caches of this process, and the kind of task that filled them.
clear_caches: list[Callable] = []
_last_kind: list[str | None] = [None]


def release_memory() -> None:
    """Give free memory back to the system: the process of a task waits for later stages."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only the GNU library has this call
        ctypes.CDLL(None).malloc_trim(0)


def begin_task(kind: str) -> None:
    """Forget what tasks of another kind have kept for their successors."""
    if _last_kind[0] != kind:
        _last_kind[0] = kind
        for clear in clear_caches:
            clear()
        release_memory()


def tidy(function: Callable) -> Callable:
    """A task that starts and ends without memory it doesn't need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task(function.__module__)
        yield from function(batches)
        release_memory()

    return run


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """`mapInArrow` for functions of this package, which executors need not have installed."""
    context = df.sparkSession.sparkContext
    send_package(context.applicationId, context)
    return df.mapInArrow(tidy(function), schema)


def group_arrow(df: DataFrame, key: str, function: Callable, schema: str) -> DataFrame:
    """`applyInArrow` on the groups of one column, for functions of this package."""
    context = df.sparkSession.sparkContext
    send_package(context.applicationId, context)

    def run(table: pa.Table) -> pa.Table:
        begin_task(function.__module__)
        result = function(table)
        pa.default_memory_pool().release_unused()
        return result

    return df.groupBy(key).applyInArrow(run, schema)


def save(df: DataFrame, label: str) -> DataFrame:
    """Write df under the shared work folder and return it read back, which cuts its lineage."""
    return write_table(df, new_run_dir(df.sparkSession, label))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_by_key(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose `key` may be in `wanted`, and those whose key surely isn't, without a shuffle of rows.

    `wanted` becomes a bitmap of 2**26 hashed places, at most 8 MB whatever its
    size, so it can go to every task.  Some rows of the first part only share a
    place with a wanted key; an exact join has to follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 26))
    bitmap = (wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, position % 8).bitwiseAND(F.lit(1)) == 1
    marked = (rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "_part", "left")
              .withColumn("_likely", F.coalesce(is_set, F.lit(False))))
    return tuple(marked.where(test).select(*[f"`{c}`" for c in rows.columns]) for test in ("_likely", "NOT _likely"))
