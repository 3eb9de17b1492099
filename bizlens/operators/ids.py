"""Consecutive record ids in a global sort order, without a single-task sort.

A plain `row_number()` over the whole table sorts every row in one task, and
numbering within ranges of a leading key still puts every row of a hot key
in one task.  Here each row first gets a unique tie-breaker, so the full
sort key (order columns, then tie-breaker) is distinct on every row and
Spark's range partitioning can split any key, however many rows it holds,
over several tasks.  Each range is sorted locally and written once to the
shared checkpoint folder; its rows are counted, the counts are prefix-summed
into offsets (one row per range, a proven bound, so it is broadcast), and
every row's id is its range's offset plus its position in the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import ensure_work_dir


def with_record_id(df: DataFrame, order_by: Sequence[Column], name: str = "record_id",
                   partitions: int | None = None) -> DataFrame:
    """Add ids 1..N following `order_by`; rows tied on every key still get distinct ids.

    `partitions` (default: the session's shuffle partitions) is the number of
    sorted ranges.  Ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.col("_tie")
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *order_by, tie)
                .sortWithinPartitions(*order_by, tie)
                # Ids of one partition grow by one per row in the order rows leave the sort.
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .drop("_tie"))
    # Materialize the sorted ranges once in the shared checkpoint folder: the
    # counts and the ids below both read these files, and a lost executor
    # re-reads them instead of re-sorting.
    ensure_work_dir(spark)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_first") + 1)
                              .cast("long"))
                  .drop("_part", "_pos", "_first", "_off"))
