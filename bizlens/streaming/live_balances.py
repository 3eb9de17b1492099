"""Live account balances maintained from the transaction stream.

A streaming aggregate keeps one total per customer and day, so a very active
account costs one row of state a day.  Its state lies in RocksDB on disk with
changelogs in the checkpoint folder; no watermark drops late rows.  Each
micro-batch appends the totals it changed to a plain Parquet table.

A total only ever grows in its number of rows, so of several versions of a day
the one with most rows is current.  That makes every kind of replay harmless:
a repeated batch appends versions that are there already, and a new checkpoint
on an existing table counts the source again up to the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.timeseries import daily_totals, signed_amount, with_running_balance
from bizlens.session import new_run_dir
from bizlens.sources.tables import table_path
from bizlens.streaming.sources import stateful_session, table_stream

DAY_SCHEMA = "customer_id long, txn_date date, amt long, n long"


def summarize(days: DataFrame) -> DataFrame:
    """Customer summaries from complete per-day totals."""
    running = with_running_balance(days, "customer_id", "txn_date")
    return running.groupBy("customer_id").agg(
        F.sum("amt").cast("long").alias("balance"), F.sum("n").cast("long").alias("txn_count"),
        F.max("txn_date").alias("last_txn_date"), F.max("balance").cast("long").alias("peak_balance"))


def start(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Start (or resume) the job; it stops once the files now present are processed."""
    txns = table_stream(stateful_session(spark), source, "customer_transactions", max_files_per_trigger)
    days = daily_totals(txns, "customer_id", "txn_date",
                        signed_amount(F.col("txn_type"), F.col("txn_amount")))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table_dir)

    return (days.writeStream.outputMode("update").foreachBatch(append)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_balances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current balance of every customer."""
    versions = spark.read.schema(DAY_SCHEMA).parquet(table_dir)
    days = versions.groupBy("customer_id", "txn_date").agg(F.max_by("amt", "n").alias("amt"), F.max("n").alias("n"))
    return summarize(days)


def run_live_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole transaction table through the job and return the balances."""
    folder = new_run_dir(spark, "bank-live")
    start(spark, table_path(base_dir, "customer_transactions"), f"{folder}/days",
          f"{folder}/checkpoint").awaitTermination()
    return read_balances(spark, f"{folder}/days")


LIVE_BALANCES_SQL = """
WITH day AS (SELECT customer_id, txn_date, COUNT(*) AS n,
                    SUM(CASE txn_type WHEN 'deposit' THEN coalesce(txn_amount, 0)
                                      WHEN 'purchase' THEN -coalesce(txn_amount, 0)
                                      WHEN 'withdrawal' THEN -coalesce(txn_amount, 0) ELSE 0 END) AS amt
             FROM customer_transactions GROUP BY ALL),
run AS (SELECT *, SUM(amt) OVER (PARTITION BY customer_id ORDER BY txn_date) AS close FROM day)
SELECT customer_id, SUM(amt)::BIGINT AS balance, SUM(n)::BIGINT AS txn_count,
       MAX(txn_date) AS last_txn_date, MAX(close)::BIGINT AS peak_balance
FROM run GROUP BY customer_id
"""
