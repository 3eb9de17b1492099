"""Exact deduplication of documents by a tree merge of digest runs.

Every input partition is one run of (digest, best row, count).  In each round
the runs whose numbers share all but their lowest digits merge into one: the
rows of a digest meet in sorted order, the row to keep wins and the counts add up.  A text
that fills a third of the corpus therefore reaches the last round as at most
`fan_in` rows, however many copies there are.  Runs stay spread over the
cluster by digest at every level; texts are read once and never shuffled.

A digest is the SHA-256 of the normalised text together with its byte length.

Defined results: a null text counts as empty, and all empty texts are equal.
Among equal texts the largest (or smallest) identifier stays; a null
identifier loses to any other.  Of rows that repeat both identifier and text,
exactly one stays.  An empty table gives an empty result.  Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.tables import ascii_lower, read_corpus, save, split_by_key

FAN_IN = 4  # runs that merge into one in a round
RUN_BITS = 33  # monotonically_increasing_id() holds the partition number above these bits


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"))


def merge_runs(digests: DataFrame, n_runs: int, keep: str = "largest",
               fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: the row to keep and the number of copies.

    `n_runs` runs are merged `fan_in` at a time until one is left.
    """
    pick, ranked = ((F.max, F.col("doc_id").isNotNull()) if keep == "largest"
                    else (F.min, F.col("doc_id").isNull()))
    runs = digests.select(
        "text_sha256", "n_bytes", F.shiftright("row", RUN_BITS).alias("run"),
        F.struct(ranked.alias("ranked"), "doc_id", "row").alias("best"),
        F.lit(1).cast("long").alias("copies"))
    left = max(n_runs, 1)
    while True:
        left = -(-left // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                    .groupBy("run", "text_sha256", "n_bytes")
                    .agg(pick("best").alias("best"), F.sum("copies").alias("copies")))
        if left == 1:
            return runs.select("text_sha256", "n_bytes", F.col("best.doc_id").alias("keep_id"),
                               F.col("best.row").alias("keep_row"), "copies")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "largest") -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = save(_digests(docs, id_col, text_col), "digests")
    last = digests.agg(F.max(F.shiftright("row", RUN_BITS))).first()[0]
    n_runs = 1 + (last or 0)
    copied = save(merge_runs(digests, n_runs, keep).where("copies > 1"), "digest-groups")
    # Both sides are written tables, so Spark can split the rows of a hot digest.
    return digests.join(copied, ["text_sha256", "n_bytes"], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "largest") -> DataFrame:
    """The documents that stay, with all their columns."""
    verdicts = save(find_exact_duplicates(docs, id_col, text_col, keep), "duplicates")
    # A row goes if none of its (identifier, text) pair stays; pairs that repeat
    # as a whole stay once.  Documents without such a pair are not shuffled.
    pairs = (verdicts.where("group_size > 1").groupBy("doc_id", "text_sha256")
             .agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
             .where("NOT stays OR rows > 1"))
    pairs = save(pairs, "duplicate-pairs").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), "stays")
    docs, untouched = split_by_key(docs, id_col, pairs.select(F.col("_id").alias(id_col)))
    names = docs.columns
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"),
                        F.col(id_col).alias("_doc_id"),
                        F.sha2(F.encode(text, "UTF-8"), 256).alias("_doc_sha"))
    same = F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_doc_sha") == F.col("_sha"))
    single = keyed.join(pairs, same, "left_anti")
    repeated = (keyed.join(pairs.where("stays"), same, "left_semi")
                     .dropDuplicates(["_doc_id", "_doc_sha"]))
    return untouched.unionByName(single.unionByName(repeated).select("_doc.*"))


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark every document of the corpus as kept or as a copy of the one that stays."""
    return find_exact_duplicates(read_corpus(spark, base_dir, "documents"))
