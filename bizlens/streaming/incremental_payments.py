"""Keep the payment ledger current as plan changes arrive.

A streaming aggregate keeps each customer's distinct plan changes.  Its state
lies in RocksDB on disk, so a micro-batch costs as much as the customers it
touches, however long the log before it is.  Their ledgers are worked out anew
and appended with the number of changes they rest on.  Of a customer's
versions the one that rests on most changes is current.

Repeated plan changes mean nothing to a ledger, and the oldest files are read
first.  A batch that runs twice, or a new checkpoint on an existing ledger,
therefore only appends what is there or soon outdated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.subs import PAYMENT_COLUMNS, payments
from bizlens.session import new_run_dir
from bizlens.sources.tables import table_path
from bizlens.streaming.sources import stateful_session, table_stream

K = "customer_id"
LEDGER_SCHEMA = ("customer_id long, plan_id int, plan_name string, payment_date date, "
                 "amount decimal(18,2), payment_order int, changes long")


def append_ledgers(logs: DataFrame, ledger_dir: str) -> None:
    """Append the ledgers of customers, given as customer_id and `log`, an array of all their plan changes."""
    logs = logs.persist()  # read twice below, and costly to take from the state again
    versions = logs.select(K, F.size("log").cast("long").alias("changes"))
    # A customer without payments gets one row without a payment, which outdates earlier ones.
    (versions.join(payments(logs.select(K, F.inline("log"))), K, "left").select(*PAYMENT_COLUMNS, "changes")
     .write.mode("append").parquet(ledger_dir))
    logs.unpersist()


def start(spark: SparkSession, source: str, ledger_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None):
    """Start (or resume) the job; it stops once the files now present are processed."""
    changes = table_stream(stateful_session(spark), source, "subscriptions", max_files_per_trigger)
    logs = changes.groupBy(K).agg(F.collect_set(F.struct("plan_id", "start_date")).alias("log"))
    return (logs.writeStream.outputMode("update").foreachBatch(lambda batch, _: append_ledgers(batch, ledger_dir))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every customer's current payments."""
    versions = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    current = versions.groupBy(K).agg(F.max("changes").alias("changes"))
    return (versions.join(current, [K, "changes"], "left_semi").where("payment_order IS NOT NULL")
            .select(*PAYMENT_COLUMNS).distinct())


def run_payments_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole subscription log through the job and return the ledger table."""
    folder = new_run_dir(spark, "subs-ledger")
    start(spark, table_path(base_dir, "subscriptions"), f"{folder}/ledger",
          f"{folder}/checkpoint").awaitTermination()
    return read_ledger(spark, f"{folder}/ledger")
