"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

Two sets can only be similar enough when each finds `threshold` of its
shingles in the other.  Three steps use that, and none loses a link:

1. Shingles are counted over the whole corpus.  They travel packed, a few
   bytes each, and once per block of texts however often they occur there.  A
   document too many of whose shingles occur nowhere else has no partner.
2. The remaining distinct sets order their shingles from rare to frequent.
   Similar sets share at least one shingle of their prefix, the first
   `n - threshold * n + 1`.  The smallest set that has a shingle in its prefix
   is the hub of all others that have it, so both sides of any link meet
   around at least one hub.
3. Around a hub each set lengthens its prefix by its estimated number of
   candidates.  Two sets with prefixes longer by l and m must share
   min(l, m) + 1 of those shingles before their whole sets are compared.
   In a large circle all sets are first compared with the hub.  Those similar to
   it are one group already; only the others are compared with every set of the
   circle, in tiles of bounded size.  A tile returns one link per set and not
   every similar pair.

Equal sets are one node throughout, so exact copies cost nothing here.

Defined results: null and empty texts have no shingles and link with nothing,
a text of fewer words than a shingle is one shingle.  Repeated rows share a
component.  An empty table gives an empty result.  Columns besides identifier
and text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.llm.bpe import gather, text_blocks
from bizlens.llm.components import connected_components
from bizlens.llm.shingles import mix, shingle_sets
from bizlens.llm.tables import group_arrow, map_arrow, read_corpus, save, split_by_key

WIDTH, PERCENT = 5, 80
#: Sets of one circle that a task compares with as many others at once, and the most shingles of them.
TILE, TILE_SHINGLES = 2048, 2_000_000
#: Text whose shingles meet in one group when they are counted.
BUCKET_BYTES = 64 << 20
#: How many shingles of a block only one text has, by the text's number.
SINGLE = np.dtype([("owner", np.uint16), ("n", np.uint32)])
#: Owner of a shingle that several texts of a block have.
MANY = 0xFFFF


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set, whatever the order of its shingles."""
    total = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _scatter(width: int, buckets: int):
    """Rows (bucket, block, shingles, owners, about) of the texts' shingles."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for rows in text_blocks(batches, 1):
            for block in (rows.slice(k, MANY - 1) for k in range(0, len(rows), MANY - 1)):
                shingles, sizes = shingle_sets(block.column(1).to_pylist(), width)
                ids = block.column(0)
                about = np.stack([np.asarray(ids.fill_null(0)), np.asarray(ids.is_valid()).astype(np.int64),
                                  sizes, set_keys(shingles, sizes)])
                order = np.argsort(shingles)
                owners = np.repeat(np.arange(len(block), dtype=np.uint16), sizes)[order]
                shingles = shingles[order]
                new = np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)]
                single = new & np.append(new[1:], True)[:len(new)]
                owners = np.where(single, owners, MANY).astype(np.uint16)[new]
                shingles = shingles[new]
                bucket = (shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                short, home = shingles.astype(np.uint32), number % buckets
                used = np.union1d(np.flatnonzero(np.diff(cuts)), home).tolist()
                yield pa.record_batch([
                    pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int64()),
                    pa.array([short[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary()),
                    pa.array([owners[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary()),
                    pa.array([about.tobytes() if k == home else None for k in used], pa.binary()),
                ], ["bucket", "block", "shingles", "owners", "about"])
                number += 1

    return scatter


def _find_single(table: pa.Table) -> pa.Table:
    """For each block, how many shingles of this bucket only one of its texts has."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    shingles, owners = join("shingles", np.uint32), join("owners", np.uint16)
    sizes = np.array([len(x) for x in table["owners"].to_pylist()]) // 2
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    single = np.zeros(len(ordered), bool)
    single[order] = new & np.append(new[1:], True)[:len(new)]
    single &= owners != MANY
    counts = []
    for end, size in zip(np.cumsum(sizes), sizes):
        per_text = np.bincount(owners[end - size:end][single[end - size:end]])
        texts = np.flatnonzero(per_text)
        counts.append(np.rec.fromarrays([texts, per_text[texts]], SINGLE).tobytes())
    return pa.table({"block": table["block"], "counts": pa.array(counts, pa.binary()), "about": table["about"]})


def _add_up(table: pa.Table) -> pa.Table:
    """The documents of a block with the number of shingles that only they have."""
    about = next(x for x in table["about"].to_pylist() if x is not None)
    ids, valid, sizes, keys = np.frombuffer(about, np.int64).reshape(4, -1)
    single = np.zeros(len(ids), np.int64)
    for counts in table["counts"].to_pylist():
        part = np.frombuffer(counts, SINGLE)
        single[part["owner"]] += part["n"]
    return pa.table({"doc_id": pa.array(ids, mask=valid == 0), "n_shingles": sizes, "node": keys, "single": single})


def describe_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles, node (key of its set), single (shingles found nowhere else)."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    parts = map_arrow(docs, _scatter(width, buckets),
                      "bucket int, block long, shingles binary, owners binary, about binary")
    counts = group_arrow(parts, "bucket", _find_single, "block long, counts binary, about binary")
    return group_arrow(counts, "block", _add_up, "doc_id long, n_shingles long, node long, single long")


def _read_sets(width: int):
    """Rows (node, n, shingles) of the texts whose set is the wanted node."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1):
            shingles, sizes = shingle_sets(block.column(1).to_pylist(), width)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            rows = pa.record_batch([block.column(0), pa.array(sizes, pa.int64()),
                                    pa.ListArray.from_arrays(ends, shingles.view(np.int64))],
                                   ["node", "n", "shingles"])
            yield rows.filter(pa.array(set_keys(shingles, sizes) == np.asarray(block.column(0))))

    return read


def order_sets(sets: DataFrame) -> DataFrame:
    """Add each set's shared shingles, rare ones first, and how many are in its prefix."""
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (each.join(shared, "shingle").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked")))
    return (ordered.join(sets.select("node", "n"), "node")
            .select("node", "n", F.col("ranked.shingle").alias("shingles")))


def _compare(percent: int):
    """Links (a, b) that connect all similar sets of each tile; those near the hub are connected already."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("near", "descending")])
        n_near = pc.sum(table["near"]).as_py()
        node, n = table["node"].to_numpy(), table["n"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        # Mixing in the tile keeps shingles of different tiles apart.
        tile = mix(table["tile"].to_numpy().view(np.uint64))
        flat = mix(lists.flatten().to_numpy().view(np.uint64) ^ np.repeat(tile, sizes))
        _, flat = np.unique(flat, return_inverse=True)
        need = -(-percent * n // 100)
        short = np.clip(n - need + 1 - (n - sizes), 0, sizes)  # the prefix without unique shingles
        occurs = np.bincount(gather(flat, starts, short), minlength=flat.max() + 1 if len(flat) else 0)
        cost = np.bincount(np.repeat(np.arange(len(n)), short), occurs[gather(flat, starts, short)], len(n))
        extra = np.minimum(np.log2(1 + cost / n).astype(np.int64), need - 1)
        prefix = np.clip(short + extra, 0, sizes)
        owner = np.repeat(np.arange(len(n)), prefix)
        listed = gather(flat, starts, prefix)
        order = np.argsort(listed, kind="stable")
        lengths = np.bincount(listed, minlength=len(occurs))
        begin = np.cumsum(lengths) - lengths
        owner = owner[order]
        group = np.arange(len(n))  # the smallest row linked so far
        group[:n_near] = 0
        mark = np.zeros(len(occurs), bool)
        for k in range(n_near, len(n)):
            mine = flat[starts[k]:starts[k] + sizes[k]]
            head = mine[:prefix[k]]
            met = np.bincount(gather(owner, begin[head], lengths[head]), minlength=k + 1)[:k]
            others = np.flatnonzero((met > np.minimum(extra[:k], extra[k])) & (met > 0))
            others = others[(group[others] != group[k])
                            & (100 * np.minimum(n[others], n[k]) >= percent * np.maximum(n[others], n[k]))]
            if not len(others):
                continue
            mark[mine] = True
            hits = mark[gather(flat, starts[others], sizes[others])]
            mark[mine] = False
            both = np.bincount(np.repeat(np.arange(len(others)), sizes[others]), hits, len(others))
            linked = others[100 * both >= percent * (n[others] + n[k] - both)]
            if len(linked):
                joined = np.append(group[linked], group[k])
                group[np.isin(group, joined)] = joined.min()
        far = group != np.arange(len(n))
        return pa.table({"a": node[far], "b": node[group[far]]})

    return compare


def link_sets(ordered: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect all sets with a Jaccard similarity of `percent` or more."""
    need = F.ceil(F.col("n") * percent / 100)
    prefix = F.greatest(F.size("shingles") - need + 1, F.lit(0)).cast("int")
    entries = ordered.select("node", F.size("shingles").alias("size"),
                             F.explode(F.slice("shingles", F.lit(1), prefix)).alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.min("node").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    circles = save(entries.join(hubs, "shingle").select("hub", "node", "size").distinct(), "circles")
    large = save(circles.groupBy("hub").agg(_tiles().alias("parts")).where("parts > 1"), "large-circles")
    near = save(_near_hubs(circles.join(large, "hub"), ordered, percent), "hub-links")
    # Small circles share groups of about TILE sets; each tile of a large one is a group of its own.
    total = circles.agg(_tiles()).first()[0] or 1
    small = circles.join(large, "hub", "left_anti").select(
        "node", F.lit(0).alias("near"), F.xxhash64("hub").alias("tile"), F.pmod(F.xxhash64("hub"), F.lit(total)).alias("task"))
    rows = small.unionByName(_tile_circles(near)).join(ordered, "node")
    links = group_arrow(rows, "task", _compare(percent), "a long, b long")
    return links.unionByName(near.where("near = 1 AND node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _tiles(which: str = "true") -> Column:
    """Number of tiles that the rows of a group fill, of those that meet a condition."""
    size = F.when(F.expr(which), F.col("size"))
    return F.greatest(F.ceil(F.count(size) / TILE), F.ceil(F.sum(size) / TILE_SHINGLES)).cast("int")


def _near_hubs(circles: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """circles: hub, node, size, parts.  Replace parts by near: 1 if the node is similar to its hub, else 0.

    The hub's set is copied for each part of its circle, so no task holds a whole circle.
    """
    hubs = circles.select("hub", "parts").distinct().select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        ordered.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles")), "hub")
    sets = circles.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).join(ordered, "node")
    both = F.size(F.array_intersect("shingles", "hub_shingles"))
    near = (F.col("hub") == F.col("node")) | (100 * both >= percent * (F.col("n") + F.col("hub_n") - both))
    return sets.join(hubs, ["hub", "part"]).select("hub", "node", "size", near.cast("int").alias("near"))


def _tile_circles(circles: DataFrame) -> DataFrame:
    """circles: hub, node, size, near.  Rows (node, near, tile, task) in which each set that is not
    near its hub meets every other set of the circle."""
    parts = circles.groupBy("hub").agg(_tiles("near = 0").alias("far_parts"), _tiles("near = 1").alias("near_parts"))
    own = F.when(F.col("near") == 1, F.col("near_parts")).otherwise(F.col("far_parts"))
    rows = circles.join(parts.where("far_parts > 0"), "hub").withColumn("part", F.pmod(F.xxhash64("node"), own).cast("int"))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    among = F.transform(upto("far_parts"), lambda k: F.xxhash64("hub", F.lit(0), F.least("part", k), F.greatest("part", k)))
    across = F.transform(upto("near_parts"), lambda k: F.xxhash64("hub", F.lit(1), F.col("part"), k))
    met = F.transform(upto("far_parts"), lambda k: F.xxhash64("hub", F.lit(1), k, F.col("part")))
    met = F.when(F.col("near") == 1, met).otherwise(F.concat(among, across))
    return rows.select("node", "near", F.explode(met).alias("tile")).withColumn("task", F.col("tile"))


def find_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest identifier reachable by links)."""
    return _named_sets(docs, width, percent, id_col, text_col).drop("node")


def _named_sets(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and node, the key of its set."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = save(describe_sets(docs, width), "shingle-sets")
    nodes = save(sets.where(f"n_shingles > 0 AND 100 * (n_shingles - single) >= {percent} * n_shingles")
                 .groupBy("node").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("doc_id"),
                                      F.count("*").alias("copies")), "shingle-nodes")
    likely, _ = split_by_key(docs, "doc_id", nodes)
    wanted = likely.join(nodes.select("doc_id", "node"), "doc_id").select("node", "text")
    found = map_arrow(wanted, _read_sets(width), "node long, n long, shingles array<long>")
    ordered = save(order_sets(save(found.dropDuplicates(["node"]), "node-sets")), "ordered-sets")
    components = save(connected_components(link_sets(ordered, percent)), "components")
    own = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = own.groupBy("component").agg(F.min("least").alias("component_id"))
    named = save(own.join(least, "component").select("node", "component_id"), "named-components")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
        .alias("component_id"), "node")


def _add_key(text: int, width: int):
    """The rows with the key of the set of their text, which is column number `text`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            keys = set_keys(*shingle_sets(block.column(text).to_pylist(), width))
            yield pa.record_batch([*block.columns, pa.array(keys)], [*block.schema.names, "_set"])

    return add


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each component, with all their columns.

    The one with the smallest identifier stays; rows without one stay as well.
    Rows that repeat an identifier are told apart by their sets of shingles.
    """
    found = _named_sets(docs, width, percent, id_col, text_col)
    gone = save(found.where("doc_id != component_id")
                .select(F.col("doc_id").alias(id_col), F.col("node").alias("_set")).distinct(), "near-copies")
    likely, others = split_by_key(docs, id_col, gone)
    schema = StructType([*likely.schema.fields, StructField("_set", LongType())])
    keyed = map_arrow(likely, _add_key(docs.columns.index(text_col), width), schema)
    return others.unionByName(keyed.join(gone, [id_col, "_set"], "left_anti").select(*others.columns))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the documents of the corpus that share at least 80 % of their five-word shingles."""
    return find_near_duplicates(read_corpus(spark, base_dir, "documents"))
