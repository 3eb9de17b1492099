"""Load newly arriving weekly sales feeds into the clean table.

Two native streaming queries read the same feed folder: one appends the
cleaned rows to the clean table (partitioned by calendar_year), the other
sets aside rows whose week date does not parse, with a reason.  Spark's
file sink commits each micro-batch once through its metadata log, so a
restart from the checkpoints loads every input row exactly once.  That log
would make a new checkpoint skip its first batches, so one is refused for a
table that has rows already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.mart import (CLEAN_COLUMNS, CLEAN_SALES_SQL, DATE_FORMAT, clean_sales,
                                parse_week_date)
from bizlens.session import new_run_dir, path_exists
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import table_path
from bizlens.streaming.sources import table_stream


def start(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
          checkpoint: str, date_format: str = DATE_FORMAT, max_files_per_trigger: int | None = None):
    """Start (or resume) both queries; they stop once the files now present are loaded."""
    for folder, name in ((table_dir, "clean"), (quarantine_dir, "quarantine")):
        if path_exists(spark, f"{folder}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/{name}/offsets"):
            raise ValueError(f"{folder} was loaded with another checkpoint; resume with that one or load a new table")
    raw = table_stream(spark, source, "weekly_sales", max_files_per_trigger)
    parsed = parse_week_date(F.col("week_date"), date_format).isNotNull()
    clean = clean_sales(raw.filter(parsed), date_format)
    bad = raw.filter(~parsed).withColumn("reason", F.lit(f"week_date is not {date_format}"))
    q1 = (clean.writeStream.format("parquet").partitionBy("calendar_year")
               .option("checkpointLocation", f"{checkpoint}/clean")
               .trigger(availableNow=True).start(table_dir))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
             .trigger(availableNow=True).start(quarantine_dir))
    return q1, q2


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = clean_sales(spark.createDataFrame([], SCHEMAS["weekly_sales"])).schema
    return spark.read.schema(schema).parquet(table_dir).select(*CLEAN_COLUMNS)


def run_weekly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole weekly_sales table into a fresh clean table and return it."""
    folder = new_run_dir(spark, "mart-load")
    for q in start(spark, table_path(base_dir, "weekly_sales"), f"{folder}/clean",
                   f"{folder}/quarantine", f"{folder}/checkpoint"):
        q.awaitTermination()
    return read_clean(spark, f"{folder}/clean")


# The loaded table equals the clean rows of every parseable input row.
WEEKLY_LOAD_SQL = f"SELECT * FROM ({CLEAN_SALES_SQL}) WHERE week_date IS NOT NULL"
