"""Approximate nearest neighbours by a hierarchical k-means tree, best bin first.

A tree of cluster centres is built on a bounded sample; every vector belongs
to the leaf its own descent reaches.  A query walks the tree through a
priority queue of branches, nearest centre first, and collects leaves.  How
many leaves it visits is calibrated: held-out sample vectors are searched in
the sample by brute force, and visits widen until the wanted share of their
true neighbours is found.

Queries travel to the vectors.  Neighbouring leaves share a block of bounded
size, and a leaf with many vectors, such as one that holds thousands of copies
of one vector, fills several.  A query goes once to each block that holds
leaves it visits, scans those leaves only, and the best of all blocks are merged.
Where many queries meet at a block, it is copied and each copy takes some of them.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components take no part, neither do those of another length than most.  A
query never finds its own row.  Rows that repeat an identifier count as one, with
the smallest of their vectors.  Ties go to the smaller identifier.  With fewer
than k candidates all are returned.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.shingles import mix
from bizlens.llm.tables import group_arrow, map_arrow, read_corpus, save, split_by_key

#: Vectors that the tree is built on, its branches per node and vectors per leaf in the sample.
SAMPLE, BRANCHES, LEAF = 50_000, 8, 64
#: Share of true neighbours to find, and vectors per block.
RECALL, BLOCK = 0.96, 16_384


NAMES = ["vec_id", "vector", "leaf", "block", "visited"]


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)


class Tree:
    """Inner nodes hold their branches' centres and numbers; leaves are numbered from 0."""

    def __init__(self, x: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF):
        self.random = np.random.default_rng(0)
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves, self.branches, self.leaf = 0, branches, leaf
        self.root = self.grow(x)

    def grow(self, x: np.ndarray) -> int:
        """Number of the new node; leaf k is written as -k - 1."""
        places = np.unique(x, axis=0) if len(x) > self.leaf else x
        if len(x) <= self.leaf or len(places) < 2:
            self.leaves += 1
            return -self.leaves
        centres = self.random.permutation(places)[:self.branches]
        for _ in range(12):
            owner = nearest_centre(x, centres)
            centres = np.stack([x[owner == k].mean(0) if (owner == k).any() else centres[k]
                                for k in range(len(centres))])
        owner = nearest_centre(x, centres)
        used = np.unique(owner)
        if len(used) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append((centres[used], []))
        self.nodes[number][1].extend(self.grow(x[owner == k]) for k in used)
        return number

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.full(len(x), self.root)
        while (inner := np.flatnonzero(at >= 0)).size:
            for node in np.unique(at[inner]):
                rows = inner[at[inner] == node]
                centres, below = self.nodes[node]
                at[rows] = np.array(below)[nearest_centre(x[rows], centres)]
        return -at - 1

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The first leaves met when always the branch with the nearest centre is opened."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            centres, below = self.nodes[node]
            for distance, branch in zip(((centres - query) ** 2).sum(1).tolist(), below):
                heapq.heappush(queue, (distance, branch))
        return found

    def calibrate(self, x: np.ndarray, k: int, recall: float = RECALL, queries: int = 400) -> int:
        """Leaves to visit so that this share of the k nearest is found in x."""
        if len(x) < 2:
            return self.leaves
        leaf, ranks = self.assign(x), []
        for row in self.random.choice(len(x), min(queries, len(x)), replace=False):
            distance = ((x - x[row]) ** 2).sum(1)
            distance[row] = np.inf
            near = np.argpartition(distance, min(k, len(x) - 1) - 1)[:min(k, len(x) - 1)]
            rank = {found: place for place, found in enumerate(self.search(x[row], self.leaves))}
            ranks += [rank[leaf[j]] for j in near]
        return int(np.quantile(ranks, recall, method="higher")) + 1


def clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda v: v != 0)
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def one_per_id(rows: DataFrame) -> DataFrame:
    """Of rows that repeat an identifier, the smallest vector; rows of other identifiers aren't shuffled."""
    repeated = save(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated-vectors")
    likely, others = split_by_key(rows, "vec_id", repeated)
    return others.unionByName(likely.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scan(k: int):
    """The k nearest vectors of one block, within the leaves it visits, for each query."""

    def scan(table: pa.Table) -> pa.Table:
        visited = table["visited"].to_pylist()
        queries = np.array([v is not None for v in visited])
        ids, x, leaf = table["vec_id"].to_numpy(), as_matrix(table["vector"]), table["leaf"].to_numpy()
        rows = np.flatnonzero(~queries)
        rows = rows[np.argsort(ids[rows], kind="stable")]  # ties go to the smaller identifier
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for q in np.flatnonzero(queries):
            near = rows[np.isin(leaf[rows], visited[q]) & (ids[rows] != ids[q])]
            distance = np.sqrt(((x[near] - x[q]) ** 2).sum(1))
            if len(near) > k:
                close = distance <= np.partition(distance, k - 1)[k - 1]
                near, distance = near[close], distance[close]
            best = np.argsort(distance, kind="stable")[:k]
            found.append((np.full(len(best), ids[q]), ids[near[best]], distance[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return scan


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = RECALL,
                       sample: int = SAMPLE, id_col: str = "vec_id", vector_col: str = "embedding",
                       queries_per_task: int = BLOCK) -> DataFrame:
    """Search all vectors for the k nearest of each `every`-th: query_id, rank, vec_id, score."""
    rows = one_per_id(clean_vectors(vectors, id_col, vector_col))
    share = min(1.0, sample / max(rows.count(), 1))
    picked = (rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .select("vector").toArrow())
    x = as_matrix(picked["vector"]) if len(picked) else np.zeros((0, 1))
    x = x[np.lexsort(x.T)]  # the same tree whatever the order of tasks
    tree = Tree(x)
    visits = tree.calibrate(x, k, recall)
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = shared.value.assign(as_matrix(batch.column(1)))
                yield pa.record_batch([*batch.columns, pa.array(leaves, pa.int32())], ["vec_id", "vector", "leaf"])

    stored = save(map_arrow(rows, assign, "vec_id long, vector array<double>, leaf int"), "vector-leaves")
    # One number per leaf of a tree of bounded size: the blocks that hold its vectors.
    sizes = np.zeros(tree.leaves, np.int64)
    for row in stored.groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]
    ends = np.cumsum(sizes)
    # Each block is copied for so many slices of the queries that every slice is small.
    slices = 1 + stored.where(F.col("vec_id") % every == 0).count() // queries_per_task
    blocks = context.broadcast(((ends - sizes) // BLOCK, np.maximum(ends - 1, ends - sizes) // BLOCK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector with its block; every query once more for each block to visit."""
        first, last = blocks.value
        for batch in batches:
            ids, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            block = first[leaf] + mix(ids.view(np.uint64)).view(np.int64) % (last - first + 1)[leaf]
            for part in range(slices):
                yield pa.record_batch([*batch.columns, pa.array(block * slices + part),
                                       pa.nulls(len(batch), pa.list_(pa.int32()))], NAMES)
            parts = mix(mix(ids.view(np.uint64))) % np.uint64(slices)
            for k in np.flatnonzero(ids % every == 0):
                leaves = np.sort(shared.value.search(as_matrix(batch.column(1).slice(k, 1))[0], visits))
                visited = [(b, leaves[(first[leaves] <= b) & (b <= last[leaves])])
                           for b in np.unique(np.concatenate([np.arange(first[n], last[n] + 1) for n in leaves]))]
                one = batch.take(pa.array([k] * len(visited)))
                yield pa.record_batch([*one.columns, pa.array([b * slices + int(parts[k]) for b, _ in visited], pa.int64()),
                                       pa.array([n for _, n in visited], pa.list_(pa.int32()))], NAMES)

    placed = map_arrow(stored, place, "vec_id long, vector array<double>, leaf int, block long, visited array<int>")
    found = group_arrow(placed, "block", _scan(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read_corpus(spark, base_dir, "embeddings"))
