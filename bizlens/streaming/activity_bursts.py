"""Bursts of account activity, kept current from the transaction stream.

A burst is a longest run of a customer's transactions without a gap of more
than some days.  Each micro-batch is summed per customer and day and merged
with the bursts its customers had: a late row may start a burst, extend one or
join two.  The merged bursts are appended as the customers' new version.

A batch only builds on versions of earlier batches.  One that runs twice after
a failure therefore appends the same rows again, which readers take once.  A
new checkpoint would number its batches anew, so it is refused for a table
that has rows already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.timeseries import daily_totals, signed_amount
from bizlens.session import new_run_dir, path_exists
from bizlens.sources.tables import table_path
from bizlens.streaming.history import append_history, read_history
from bizlens.streaming.sources import table_stream

K = "customer_id"
MAX_GAP_DAYS = 3
BURST_SCHEMA = "customer_id long, start_date date, end_date date, txn_count long, net_amount long"
VERSION_SCHEMA = BURST_SCHEMA + ", batch long"


def merge_bursts(spans: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Join spans of a customer that overlap or lie at most `max_gap_days` apart.

    Spans hold days, not single transactions, so a very active account has one a day at most.
    """
    order = Window.partitionBy(K).orderBy("start_date", "end_date")
    before = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.datediff("start_date", before) > max_gap_days, F.lit(True))
    numbered = spans.withColumn("_new", starts.cast("int")).withColumn("_burst", F.sum("_new").over(order))
    return numbered.groupBy(K, "_burst").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum("txn_count").alias("txn_count"), F.sum("net_amount").alias("net_amount")).drop("_burst")


def current_bursts(versions: DataFrame) -> DataFrame:
    """The bursts of each customer's latest version."""
    latest = versions.groupBy(K).agg(F.max("batch").alias("batch"))
    columns = [name for name in versions.columns if name not in ("batch", "part")]
    return versions.join(latest, [K, "batch"], "left_semi").select(columns).distinct()


def start(spark: SparkSession, source: str, table_dir: str, checkpoint: str, max_gap_days: int = MAX_GAP_DAYS,
          max_files_per_trigger: int | None = None):
    """Start (or resume) the job; it stops once the files now present are processed."""
    if path_exists(spark, table_dir) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{table_dir} was filled with another checkpoint; resume with that one or fill a new table")

    def step(batch: DataFrame, batch_id: int) -> None:
        days = daily_totals(batch, K, "txn_date", signed_amount(F.col("txn_type"), F.col("txn_amount")))
        spans = days.select(K, F.col("txn_date").alias("start_date"), F.col("txn_date").alias("end_date"),
                            F.col("n").alias("txn_count"), F.col("amt").alias("net_amount"))
        earlier = read_history(batch, table_dir, K, VERSION_SCHEMA).filter(F.col("batch") < batch_id)
        merged = merge_bursts(spans.unionByName(current_bursts(earlier)), max_gap_days)
        append_history(merged.withColumn("batch", F.lit(batch_id).cast("long")), table_dir, K)

    txns = table_stream(spark, source, "customer_transactions", max_files_per_trigger)
    return (txns.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def read_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every customer's current bursts."""
    return current_bursts(spark.read.schema(VERSION_SCHEMA).parquet(table_dir))


def run_activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole transaction table through the job and return the bursts."""
    folder = new_run_dir(spark, "bank-bursts")
    start(spark, table_path(base_dir, "customer_transactions"), f"{folder}/bursts",
          f"{folder}/checkpoint").awaitTermination()
    return read_bursts(spark, f"{folder}/bursts")
