"""Quality classifier: pooled random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector.  A token's word vector is
its own index vector plus the mean of its neighbours' index vectors, gathered
over the training texts: for each of the most frequent tokens by itself, for
all others together.  A document is the mean of its tokens' vectors; a
two-layer network turns that into a probability, and one temperature, fitted
on labelled texts that the network did not see, calibrates it.

The classifier is trained on at most `max_rows` labelled documents, picked by
a hash of their identifiers; it is small and of fixed size, so it is sent to
the tasks that score the corpus.  Only the text is an input of a score.

Defined results: null and empty texts are scored as a text without tokens.
Without labels every document scores 0.5.  A document with contradicting
labels takes the majority, good on a tie.  Repeated rows get the same score.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bizlens.llm.shingles import mix
from bizlens.llm.tables import map_arrow, read_corpus, save

#: Labelled documents to train on, tokens with word vectors, their dimensions and hidden units.
MAX_ROWS, VOCABULARY, DIMENSIONS, HIDDEN = 20_000, 4096, 64, 32
#: Tokens on either side that count as neighbours.
WINDOW = 2
TOKEN = re.compile(r"[^\W_]+|[\W_]+")
#: Stand for any token without a vector of its own, and for a word said again at once.
OTHER, AGAIN = "<other>", "<again>"
BLOCK_WORDS, KEPT_WORDS = 150_000, 200_000


def index_vectors(tokens: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """For each token eight entries of +1 or -1, at places that follow from the token alone."""
    codes = np.fromiter((zlib.crc32(t.encode()) for t in tokens), np.uint64, len(tokens))
    draws = mix(codes[:, None] * np.uint64(8) + np.arange(8, dtype=np.uint64))
    vectors = np.zeros((len(tokens), dimensions), np.float32)
    signs = np.where(draws >> np.uint64(63), np.float32(1), np.float32(-1))
    np.add.at(vectors, (np.arange(len(tokens))[:, None], draws % np.uint64(dimensions)), signs)
    return vectors


class Pooler:
    """Turns texts into means of word vectors."""

    def __init__(self, tokens: list[str], vectors: np.ndarray):
        self.row = {t: k for k, t in enumerate(tokens)}
        self.vectors = vectors
        # Tokens too rare to have learned their neighbours share what such tokens usually stand next to.
        self.rare = vectors[self.row[OTHER]] - index_vectors([OTHER])[0]
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.totals, self.counts = np.zeros((0, self.vectors.shape[1]), np.float32), np.zeros(0)

    def token_vectors(self, tokens: list[str]) -> np.ndarray:
        rows = np.fromiter((self.row.get(t, -1) for t in tokens), np.int64, len(tokens))
        vectors = self.vectors[rows]
        rare = np.flatnonzero(rows < 0)
        vectors[rare] = self.rare + index_vectors([tokens[k] for k in rare])
        return vectors

    def learn(self, words: list[str]) -> None:
        tokens = [TOKEN.findall(w) for w in words]
        sizes = np.array([len(t) for t in tokens])
        flat = self.token_vectors(list(itertools.chain.from_iterable(tokens)))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.totals = np.concatenate((self.totals, np.add.reduceat(flat, np.cumsum(sizes) - sizes)))
        self.counts = np.append(self.counts, sizes)

    def pool_block(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.words) > KEPT_WORDS:
            self.forget()
        if new := list(set().union(*texts).difference(self.words)):
            self.learn(new)
        sizes = np.array([len(t) for t in texts])
        doc = np.repeat(np.arange(len(texts)), sizes)
        codes = np.fromiter((self.words[w] for t in texts for w in t), np.int64, len(doc))
        pooled, full = np.zeros((len(texts), self.vectors.shape[1])), sizes > 0
        if len(codes):
            pooled[full] = np.add.reduceat(self.totals[codes], (np.cumsum(sizes) - sizes)[full])
        again = np.flatnonzero((codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])) + 1
        repeats = np.bincount(doc[again], minlength=len(texts))
        pooled += repeats[:, None] * self.vectors[self.row[AGAIN]]
        n = np.bincount(doc, self.counts[codes], len(texts)) + repeats
        return pooled / np.maximum(n, 1)[:, None]

    def pool(self, texts: list[str | None]) -> np.ndarray:
        blocks, block, size = [], [], 0
        for text in texts:
            block.append((text or "").split())
            size += len(block[-1])
            if size > BLOCK_WORDS:
                blocks.append(self.pool_block(block))
                block, size = [], 0
        if block:
            blocks.append(self.pool_block(block))
        return np.concatenate(blocks) if blocks else np.zeros((0, self.vectors.shape[1]))


class Network:
    """Two layers, trained by Adam, with a temperature on the output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = HIDDEN, epochs: int = 60):
        random = np.random.default_rng(0)
        apart = random.random(len(y)) < 0.2  # for the temperature
        if apart.all() or not len(set(y[apart])) > 1:
            apart[:] = False
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.spread
        self.layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                       random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        rows, step = np.flatnonzero(~apart), 0
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 128)):
                step += 1
                for p, (m, v), g in zip(self.layers, moments, self.gradient(x[batch], y[batch])):
                    g = g + 1e-4 * p
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.temperature = 1.0
        if apart.any():
            logits, sign = self.logits(x[apart]), 2 * y[apart] - 1
            losses = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 61)}
            self.temperature = min(losses, key=losses.get)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, u, c = self.layers
        return np.maximum(x @ w + b, 0) @ u + c

    def gradient(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w, b, u, c = self.layers
        h = np.maximum(x @ w + b, 0)
        error = (sigmoid(h @ u + c) - y) / len(y)
        back = np.outer(error, u) * (h > 0)
        return [x.T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits((x - self.mean) / self.spread) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def tokens_of(text: str) -> list[str]:
    words = text.split()
    return [t for k, w in enumerate(words)
            for t in (TOKEN.findall(w) + [AGAIN] * (k > 0 and w == words[k - 1]))]


def word_vectors(texts: DataFrame, vocabulary: int = VOCABULARY) -> tuple[list[str], np.ndarray]:
    """The most frequent tokens of the training texts and their vectors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens_of(text.as_py() or ""))
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                              ["token", "n"])

    frequent = (map_arrow(texts, count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "token").limit(vocabulary).collect())
    tokens = [OTHER, AGAIN, *(r.token for r in frequent if r.token != AGAIN)]
    own = index_vectors(tokens)
    row = {t: k for k, t in enumerate(tokens)}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros_like(own), np.zeros(len(own))
        for batch in batches:
            for text in batch.column(0):
                ids = np.array([row.get(t, 0) for t in tokens_of(text.as_py() or "")], np.int64)
                for gap in range(1, min(WINDOW, len(ids) - 1) + 1):
                    for at, near in ((ids[gap:], ids[:-gap]), (ids[:-gap], ids[gap:])):
                        np.add.at(total, at, own[near])
                        seen += np.bincount(at, minlength=len(own))
        yield pa.record_batch([pa.array([total.tobytes()]), pa.array([seen.tobytes()])], ["total", "seen"])

    # One matrix of fixed size from each of the few tasks that hold the sample.
    parts = map_arrow(texts.coalesce(16), gather, "total binary, seen binary").collect()
    total = sum((np.frombuffer(p.total, np.float32).reshape(own.shape) for p in parts), np.zeros_like(own))
    seen = sum((np.frombuffer(p.seen) for p in parts), np.zeros(len(own)))
    return tokens, (own + total / np.maximum(seen, 1)[:, None]).astype(np.float32)


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[Pooler, Network | None]:
    """Fit on labels (doc_id, quality) outside the held-out third, at most about `max_rows` of them."""
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .where(~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("good")))
    share = min(1.0, max_rows / max(marks.count(), 1))
    sample = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's size is bounded, so its identifiers can go to every task.
    sample = save(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good"),
                  "quality-sample")
    tokens, vectors = word_vectors(sample.select("text"))
    pooler = Pooler(tokens, vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pooler.pool(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array([v.tobytes() for v in pooled], pa.binary()), batch.column(1)],
                                  ["pooled", "good"])

    rows = map_arrow(sample, pool, "pooled binary, good int").collect()
    if not rows:
        return pooler, None
    rows.sort(key=lambda r: r.pooled)  # the same network whatever the order of tasks
    x = np.stack([np.frombuffer(r.pooled) for r in rows])
    return pooler, Network(x, np.array([r.good for r in rows], float))


def with_scores(docs: DataFrame, text: str, pooler: Pooler, network: Network | None) -> DataFrame:
    """Replace the column `text` by `score`, its text's probability of being good."""
    shared = docs.sparkSession.sparkContext.broadcast((pooler, network))
    others = [c for c in docs.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler, network = shared.value
        for batch in batches:
            pooled = pooler.pool(batch.column(len(others)).to_pylist())
            scores = network.score(pooled) if network else np.full(len(pooled), 0.5)
            yield pa.record_batch([*batch.columns[:len(others)], pa.array(scores)], [*others, "score"])
        pooler.forget()

    rows = docs.select(*others, text)
    schema = StructType([rows.schema[c] for c in others] + [StructField("score", DoubleType())])
    return map_arrow(rows, score, schema)


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted."""
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return (with_scores(rows, "text", *train(docs, labels, max_rows))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The documents whose text is likelier good than poor, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(train(docs, labels, max_rows)), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler, network = shared.value
        for batch in batches:
            if network:
                batch = batch.filter(pa.array(network.score(pooler.pool(batch.column(at).to_pylist())) >= 0.5))
            yield batch
        pooler.forget()

    return map_arrow(docs, keep, docs.schema)


def run_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
