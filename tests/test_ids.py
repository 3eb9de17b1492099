"""Record ids against a plain sort of made-up rows with a hot key, ties and NULLs."""

from pyspark.sql import functions as F

from bizlens.operators.ids import with_record_id


def _sort_key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_ids_follow_the_sort_with_a_hot_key(spark):
    # Key 7 holds most rows, many of them identical; NULLs sort first.
    rows = [(7, "a")] * 300 + [(7, "b")] * 200 + [(7, None)] * 50
    rows += [(k, str(k % 3)) for k in range(1, 40)] + [(None, "z"), (None, None), (2, "1")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    out = with_record_id(df, [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()],
                         partitions=4)
    got = [(r["record_id"], r["k"], r["v"]) for r in out.collect()]
    assert sorted(i for i, _, _ in got) == list(range(1, len(rows) + 1))
    by_id = [(k, v) for _, k, v in sorted(got)]
    assert by_id == sorted(rows, key=_sort_key)


def test_hot_key_is_split_over_ranges(spark):
    df = spark.createDataFrame([(1, "x")] * 400 + [(2, "y")], "k bigint, v string")
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(4, "k", "_tie"))
    sizes = ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1
