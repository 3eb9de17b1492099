"""Streaming jobs: whole-table runs and stop/restart runs against the batch SQL."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from bizlens.sources.schemas import SCHEMAS
from bizlens.streaming import activity_bursts, incremental_payments, live_balances, weekly_load
from tests.compare import compare

BATCH_JOBS = [
    (live_balances.run_live_balances, live_balances.LIVE_BALANCES_SQL),
    (weekly_load.run_weekly_load, weekly_load.WEEKLY_LOAD_SQL),
]


def rows_in(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=[j[0].__name__ for j in BATCH_JOBS])
def test_whole_table(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    compare(job(spark, base), base, sql)


def _split_into_files(spark, base, table, parts, landing):
    """Write the table as `parts` files, in arrival order, into separate staging folders."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    staged = []
    for i in range(parts):
        part = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)
        out = f"{landing}-stage/{i}"
        part.coalesce(1).write.parquet(out)
        staged.append(out)
    return staged


def _arrive(spark, staged_folder, landing, index):
    spark.read.parquet(staged_folder).coalesce(1).write.mode("append").parquet(landing)


def test_live_balances_resume(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="live-")
    landing = f"{work}/landing"
    staged = _split_into_files(spark, base, "customer_transactions", 3, landing)
    for i, folder in enumerate(staged):
        _arrive(spark, folder, landing, i)
        # Each run stops after the files present; the next run resumes from the checkpoint.
        live_balances.start(spark, landing, f"{work}/table", f"{work}/ck",
                            max_files_per_trigger=1).awaitTermination()
    compare(live_balances.read_balances(spark, f"{work}/table"), base,
            live_balances.LIVE_BALANCES_SQL)
    # A new checkpoint on the same table counts everything again and changes nothing.
    live_balances.start(spark, landing, f"{work}/table", f"{work}/ck2").awaitTermination()
    compare(live_balances.read_balances(spark, f"{work}/table"), base,
            live_balances.LIVE_BALANCES_SQL)


def test_ledger_batch_writes_only_its_customers(spark):
    work = tempfile.mkdtemp(prefix="ledger-")
    day = lambda m, d: dt.date(2020, m, d)
    arrivals = [[(1, 0, day(11, 1)), (1, 1, day(11, 8)), (2, 1, day(12, 1))],
                [(2, 4, day(12, 1)), (2, 4, day(12, 1))],   # cancelled on the first day: nothing to pay
                [(2, 2, day(12, 20))]]
    versions = []
    for rows in arrivals:
        (spark.createDataFrame(rows, SCHEMAS["subscriptions"]).coalesce(1)
         .write.mode("append").parquet(f"{work}/landing"))
        incremental_payments.start(spark, f"{work}/landing", f"{work}/ledger", f"{work}/ck").awaitTermination()
        written = spark.read.parquet(f"{work}/ledger").groupBy("customer_id").agg(F.max("changes"))
        versions.append(dict(rows_in(written)))
    assert versions == [{1: 2, 2: 1}, {1: 2, 2: 2}, {1: 2, 2: 3}]
    assert spark.read.parquet(f"{work}/ledger").where("customer_id = 1").count() == 2  # written once, by the first batch
    paid = [(r[0], r[1], r[3]) for r in rows_in(incremental_payments.read_ledger(spark, f"{work}/ledger"))]
    assert paid == [(1, 1, day(11, 8)), (1, 1, day(12, 8)), (2, 2, day(12, 20))]


def test_weekly_load_quarantine_and_resume(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="load-")
    landing = f"{work}/landing"
    staged = _split_into_files(spark, base, "weekly_sales", 2, landing)
    # Made-up feed rows with week dates that do not parse, for the quarantine.
    bad = spark.createDataFrame(
        [("2020-06-15", "OCEANIA", "Retail", "C1", "New", 5, 50),
         ("31/31/20", "OCEANIA", "Retail", "C1", "New", 5, 50)],
        "week_date string, region string, platform string, segment string, "
        "customer_type string, transactions bigint, sales bigint")
    bad.coalesce(1).write.parquet(f"{work}/bad")
    for i, folder in enumerate(staged + [f"{work}/bad"]):
        _arrive(spark, folder, landing, i)
        for q in weekly_load.start(spark, landing, f"{work}/clean", f"{work}/quarantine",
                                   f"{work}/ck", max_files_per_trigger=1):
            q.awaitTermination()
    compare(weekly_load.read_clean(spark, f"{work}/clean"), base, weekly_load.WEEKLY_LOAD_SQL)
    assert spark.read.parquet(f"{work}/quarantine").count() == 2
    with pytest.raises(ValueError):
        weekly_load.start(spark, landing, f"{work}/clean", f"{work}/quarantine", f"{work}/ck2")
    assert os.path.isdir(f"{work}/clean/_spark_metadata")


def test_bursts_with_late_rows_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="bursts-")
    run = lambda: activity_bursts.start(spark, f"{work}/landing", f"{work}/bursts", f"{work}/checkpoint").awaitTermination()
    day = lambda d: dt.date(2020, 1, d)
    arrivals = [[(1, day(1), "deposit", 5), (1, day(8), "purchase", 2), (2, day(8), "refund", 9)],
                [(1, day(12), "deposit", 1), (1, day(12), "deposit", 1)],
                [(1, day(5), "deposit", 7), (1, day(4), None, None)]]  # late rows that join two bursts
    seen = []
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMAS["customer_transactions"]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        run()
        run()  # nothing new: nothing changes
        seen.append([r[1:] for r in rows_in(activity_bursts.read_bursts(spark, f"{work}/bursts")) if r[0] == 1])
    assert seen == [[(day(1), day(1), 1, 5), (day(8), day(8), 1, -2)],
                    [(day(1), day(1), 1, 5), (day(8), day(8), 1, -2), (day(12), day(12), 2, 2)],
                    [(day(1), day(8), 4, 10), (day(12), day(12), 2, 2)]]
    with pytest.raises(ValueError):
        activity_bursts.start(spark, f"{work}/landing", f"{work}/bursts", f"{work}/other-checkpoint")
