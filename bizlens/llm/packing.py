"""Packing of documents into training sequences of a fixed length.

Every task packs its documents as they come and keeps only a fixed number of
open sequences.  A document goes where it fits best.  When it fits nowhere and
no further sequence may be opened, its first tokens fill up the fullest open
sequence, which is then done, and the rest is placed as before.  Each task
thus leaves at most one sequence with room.  These leftovers, at most one
sequence of tokens per task, are packed again by ever fewer tasks until one
sequence is left; only that one needs padding.

Defined results: a null or empty text is its end token alone.  Documents are
cut only where a sequence ends or where they are longer than one.  Repeated
rows are packed each for itself.  An empty table gives no sequences.  Columns
besides identifier and text are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.bpe import encode_blocks, read_vocabulary
from bizlens.llm.tables import map_arrow, read_corpus, save

SEQUENCE, OPEN_SEQUENCES, END_TOKEN = 2048, 64, 1
#: Characters of text encoded at once.
BLOCK_CHARS = 6_000_000
#: Leftover sequences that one task packs in the next round.
LEFTOVERS_PER_TASK = 1024
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")
NAMES = [field.split()[0] for field in PIECES.split(", ")]


class Packer:
    """Packs pieces (doc_id, start, token bytes, doc_tokens) into sequences.

    `done` receives the rows of finished sequences; `first_id` numbers them.
    """

    def __init__(self, size: int, n_open: int, first_id: int):
        self.size, self.n_open, self.next_id = size, n_open, first_id
        self.open: list[tuple[int, int]] = []  # (free tokens, sequence id), least room first
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def put(self, sequence: int, free: int, piece: tuple) -> None:
        """Append a piece to a sequence that is not listed as open at this moment."""
        self.pieces.setdefault(sequence, []).append((*piece, self.size - free))
        free -= len(piece[2]) // 4
        if free:
            insort(self.open, (free, sequence))
        else:
            self.close(sequence)

    def close(self, sequence: int, keep_ids: bool = False) -> None:
        for doc, start, ids, total, offset in self.pieces.pop(sequence):
            self.done.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset,
                              ids if keep_ids else None))

    def add(self, doc: int | None, start: int, ids: bytes, total: int) -> None:
        while ids:
            tokens = len(ids) // 4
            best = bisect_left(self.open, (tokens, -1))
            if tokens < self.size and best < len(self.open):
                free, sequence = self.open.pop(best)
                self.put(sequence, free, (doc, start, ids, total))
                return
            if tokens >= self.size or len(self.open) < self.n_open:
                free, sequence = self.size, self.next_id
                self.next_id += 1
            else:
                free, sequence = self.open.pop(0)
            head = ids[:4 * free]
            self.put(sequence, free, (doc, start, head, total))
            start, ids = start + len(head) // 4, ids[len(head):]

    def finish(self) -> None:
        """Pour the open sequences together; the last one may keep room and its identifiers."""
        left = [piece for _, sequence in self.open for piece in self.pieces.pop(sequence)]
        self.open, self.n_open = [], 1
        for doc, start, ids, total, _ in left:
            self.add(doc, start, ids, total)
        for _, sequence in self.open:
            self.close(sequence, keep_ids=True)

    def rows(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = zip(*rows) if rows else [[]] * len(NAMES)
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


def pack_documents(docs: DataFrame, spec: str, size: int = SEQUENCE, n_open: int = OPEN_SEQUENCES,
                   end_token: int = END_TOKEN, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    spec: the content of a byte-level BPE vocabulary file.  Every document ends
    with `end_token`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_token], "<u4").tobytes()

    def first_id(level: int) -> int:
        """Sequence numbers of a task: 7 bits of round, 23 of partition, 33 of sequence."""
        return level << 56 | TaskContext.get().partitionId() << 33

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, n_open, first_id(0))
        for block, ids, sizes in encode_blocks(batches, shared.value, 1, BLOCK_CHARS):
            tokens, at = memoryview(ids.astype("<u4").tobytes()), 0
            for doc, n in zip(block.column(0).to_pylist(), sizes.tolist()):
                packer.add(doc, 0, bytes(tokens[at:at + 4 * n]) + end, n + 1)
                at += 4 * n
            yield packer.rows()
        packer.finish()
        yield packer.rows()

    def repack(level: int):
        def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(size, n_open, first_id(level))
            for batch in batches:
                doc, start, _, _, total, _, _, ids = (c.to_pylist() for c in batch.columns)
                for piece in zip(doc, start, ids, total):
                    packer.add(*piece)
                yield packer.rows()
            packer.finish()
            yield packer.rows()
        return pack_again

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tasks, level = rows.rdd.getNumPartitions(), 0
    packed = save(map_arrow(rows, pack, PIECES), "packed")
    finished = packed.where("ids IS NULL")
    while tasks > 1:
        tasks, level = -(-tasks // LEFTOVERS_PER_TASK), level + 1
        packed = save(map_arrow(packed.where("ids IS NOT NULL").coalesce(tasks), repack(level), PIECES),
                      "packed-leftovers")
        finished = finished.unionByName(packed.where("ids IS NULL"))
    return finished.unionByName(packed.where("ids IS NOT NULL")).drop("ids")


def run_packing(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Pack the whole corpus; `folder` holds the vocabulary (default: TOKENIZER_DIR)."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), read_vocabulary(folder))
