"""Phrases whose words occur together more often than their parts, per language.

The phrases of two to four words that occur at least `min_count` times are
found in shards, and then counted in all documents:

1. Mine.  Tasks are dealt into `SHARDS` shards.  A phrase with `min_count`
   occurrences has at least `min_count / SHARDS` of them, rounded up, in some
   shard.  So each shard is mined completely at that lower limit, and only
   phrases that some shard reports stay.  Those whose counts cannot add up to
   `min_count`, however often the other shards hold them, go as well.  Phrases
   are hashes here; two that share one can add a candidate but never lose one.
   Longer phrases are mined last, and only where all their pairs are candidates.
2. Count.  All documents are read again and every candidate is counted
   exactly, by its words.

Counts add up inside the tasks first, so a phrase that fills a third of the
corpus is a few rows.  Candidates reach the tasks as a bitmap of fixed size:
where it fills up, more phrases are counted, but none is lost.

Defined results: null and empty texts have no words; a null language is `und`.
Repeated rows count again.  Equal scores are ordered by count, then phrase.  An
empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.bpe import text_blocks
from bizlens.llm.shingles import BASE, mix
from bizlens.llm.tables import map_arrow, read_corpus, save

MIN_COUNT, MAX_WORDS, TOP = 30, 4, 2000
#: A phrase gives way to a longer one around it that is at least this often as frequent (in percent).
COVERED_PERCENT = 80
SHARDS = 6
BLOCK_CHARS = 8_000_000
#: Places of the candidates' bitmap, as a power of two, and of one row of it.
PLACE_BITS, ROW_BITS = 27, 15
#: A-Z to lower case, marks and line ends to a byte that UTF-8 never uses, tabs to spaces.
BREAK = b"\xff"
LETTERS = bytes.maketrans(bytes(range(0x41, 0x5B)) + b".,;:!?\n\v\f\r\t", bytes(range(0x61, 0x7B)) + BREAK * 10 + b" ")


def _word_codes(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and all texts' words in a row as places in that list; 0 stands between pieces and texts."""
    codes: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    codes[BREAK]
    parts = [np.zeros(1, np.int64)]
    for text in texts:
        words = (text or "").encode().translate(LETTERS).replace(BREAK, b" \xff ").split()
        words.append(BREAK)
        parts.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
    return list(codes), np.concatenate(parts)


def _phrases(lang: str, names: list[bytes], words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1 to `MAX_WORDS`: where such phrases start, and their hashes."""
    seed = lang.encode()
    own = np.frombuffer(b"".join(blake2b(n, digest_size=8, salt=blake2b(seed, digest_size=16).digest()).digest()
                                 for n in names), np.uint64)[words]
    at = np.flatnonzero(words)
    keys = own[at]
    yield 1, at, keys
    for size in range(2, MAX_WORDS + 1):
        fits = words[at + size - 1] > 0  # the last place always is a break
        at, keys = at[fits], mix(keys[fits] * np.uint64(BASE) + own[at[fits] + size - 1])
        yield size, at, keys
        # Texts are closed by a break, so a phrase can always look one word further.


def _languages(block: pa.RecordBatch) -> Iterator[tuple[str, list[str | None]]]:
    """The texts of a block by language."""
    for lang in pc.unique(block.column(0)).to_pylist():
        yield lang, block.column(1).filter(pc.equal(block.column(0), lang)).to_pylist()


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - PLACE_BITS)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _candidate_bitmap(candidates: DataFrame) -> np.ndarray:
    """Bitmap of the candidates' hashes: 2 ** PLACE_BITS places, 16 MB, whatever their number."""
    place = F.shiftrightunsigned("key", 64 - PLACE_BITS)
    rows = candidates.groupBy(F.shiftright(place, ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg((place % (1 << ROW_BITS)).cast("long")).alias("bits"))
    bitmap = np.zeros((1 << PLACE_BITS - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
    for row in rows.collect():
        bitmap[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def mine_phrases(texts: DataFrame, sizes: tuple[int, ...], min_count: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Hashes (`key`) of the phrases of these sizes that may occur `min_count` times.

    `texts` has lang and text.  With `pairs`, a bitmap, only phrases count whose pairs of words are all in it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, pairs = TaskContext.get().partitionId() % SHARDS, shared.value
        for block in text_blocks(batches, 1, BLOCK_CHARS):
            for lang, own in _languages(block):
                names, words = _word_codes(own)
                for size, at, keys in _phrases(lang, names, words):
                    if size == 2 and pairs is not None:
                        fits = np.zeros(len(words), bool)
                        fits[at] = _has(pairs, keys)
                    if size not in sizes:
                        continue
                    if pairs is not None:
                        keys = keys[np.all([fits[at + k] for k in range(size - 1)], axis=0)]
                    keys, counts = np.unique(keys, return_counts=True)
                    yield pa.record_batch([pa.array(np.full(len(keys), shard, np.int32)),
                                           pa.array(keys.view(np.int64)), pa.array(counts)], ["shard", "key", "n"])

    lowest = -(-min_count // SHARDS)
    local = map_arrow(texts, count, "shard int, key long, n long").groupBy("shard", "key").agg(F.sum("n").alias("n"))
    elsewhere = (SHARDS - F.count("*")) * (lowest - 1)
    return local.where(F.col("n") >= lowest).groupBy("key").agg((F.sum("n") + elsewhere).alias("most")).where(
        F.col("most") >= min_count).select("key")


def count_phrases(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """lang, words (their number), phrase and n: exact counts of all words and of the phrases in a bitmap."""
    shared = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = shared.value
        for block in text_blocks(batches, 1, BLOCK_CHARS):
            for lang, own in _languages(block):
                names, words = _word_codes(own)
                for size, at, keys in _phrases(lang, names, words):
                    if size > 1:
                        at = at[_has(candidates, keys)]
                    # Equal phrases have equal words, whatever their hashes.
                    columns = [words[at + k] for k in range(size)]
                    packed = [a << 32 | b for a, b in itertools.zip_longest(columns[::2], columns[1::2], fillvalue=0)]
                    order = np.lexsort(packed)
                    packed = [p[order] for p in packed]
                    new = np.flatnonzero(np.any([np.diff(p, prepend=-1) != 0 for p in packed], axis=0))
                    first = at[order[new]]
                    named = zip(*([names[c] for c in words[first + k].tolist()] for k in range(size)))
                    yield pa.record_batch(
                        [pa.array([lang] * len(new), pa.string()), pa.array(np.full(len(new), size, np.int32)),
                         pa.array([b" ".join(p) for p in named], pa.binary()).cast(pa.string()),
                         pa.array(np.diff(np.append(new, len(at))))], ["lang", "words", "phrase", "n"])

    counted = map_arrow(texts, count, "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _part(first: Column | int, size: Column | int) -> Column:
    """`size` words of the phrase, from word `first` (1 is the first)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def score_phrases(counted: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, a, l, r and score of all phrases that no longer phrase covers.

    A phrase is cut after each of its words but the last.  The parts of the cut with the lowest score
    2,000,000 a / (l + r), rounded down, count; of equal ones the earliest.
    """
    frequent = counted.where(F.col("n") >= min_count)
    phrases = frequent.where("words > 1").withColumnRenamed("n", "a")
    parts = frequent.where(F.col("words") < MAX_WORDS).select("lang", "phrase", "n")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    side = lambda name, n: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    score = F.expr("(CAST(a AS DECIMAL(30, 0)) * 2000000) div (CAST(l AS DECIMAL(30, 0)) + r)")
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"CAST(longer AS DECIMAL(30, 0)) * 100 >= CAST(a AS DECIMAL(30, 0)) * {COVERED_PERCENT}")
    return lowest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                      top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    pairs = save(mine_phrases(texts, (2,), min_count), "phrase-pairs")
    longer = mine_phrases(texts, tuple(range(3, MAX_WORDS + 1)), min_count, _candidate_bitmap(pairs))
    candidates = _candidate_bitmap(pairs.unionByName(save(longer, "phrase-longer")))
    counted = save(count_phrases(texts, candidates).where(f"words = 1 OR n >= {int(min_count)}"), "phrase-counts")
    total = counted.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(counted, min_count).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in every language of the corpus."""
    return find_collocations(read_corpus(spark, base_dir, "documents"))
