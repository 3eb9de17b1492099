"""Token counts of documents under a sentence-piece BPE model, without identifiers.

A count needs no identifiers: it is the number of starting symbols less the
number of merges.  The symbols of a word form a linked list, a heap holds its
adjacent pairs by rank, and the pair with the lowest rank merges until no pair
is left.  No piece of the model spans the end of a word, so every distinct
word is merged once per partition and the counts of a text's words add up.

Defined results: a null or empty text has no bytes and no tokens.  A character
that the model lacks counts as one token per byte.  Names of control symbols
written out in a text are ordinary text.  Repeated rows are counted alike.
Columns besides identifier and text are ignored, whatever their names.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from bizlens.llm.tables import map_arrow, read_corpus

MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose counts a task keeps.
KEPT_WORDS = 1_000_000
RUNS = re.compile(r" +[^ ]*")


def piece_ranks(model: bytes) -> dict[str, int]:
    """The mergeable pieces of a model by rank; equal scores share a rank."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    form = spec.normalizer_spec
    if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
            or form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix):
        raise ValueError("the model must be BPE with byte fallback, a leading space and unchanged text")
    pieces = {p.piece.replace("▁", " "): p.score for p in spec.pieces if p.type == p.NORMAL}
    ranks = {score: k for k, score in enumerate(sorted(set(pieces.values()), reverse=True))}
    return {piece: ranks[score] for piece, score in pieces.items()}


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Tokens of one word with its leading spaces."""
    rank_of = ranks.get
    symbols = list(word)
    n = merges = len(symbols)
    heap = [rank * n + k for k in range(n - 1)
            if (rank := rank_of(symbols[k] + symbols[k + 1])) is not None]
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        rank, k = divmod(heappop(heap), n)
        right = after[k]
        # An earlier merge may have used up either side of the pair.
        if right == n or not symbols[k] or rank_of(joined := symbols[k] + symbols[right]) != rank:
            continue
        symbols[k], symbols[right] = joined, ""
        merges -= 1
        right = after[k] = after[right]
        if right < n:
            before[right] = k
            if (rank := rank_of(joined + symbols[right])) is not None:
                heappush(heap, rank * n + k)
        left = before[k]
        if left >= 0 and (rank := rank_of(symbols[left] + joined)) is not None:
            heappush(heap, rank * n + left)
    return merges + sum(len(s.encode()) - 1 for s in symbols if s and s not in ranks)


def count_text(text: str, ranks: dict[str, int], known: dict[str, int]) -> int:
    """Tokens of a text; `known` keeps the counts of words seen before."""
    if not text:
        return 0
    text = " " + text.replace("▁", " ")
    # A word owns the one space before it; longer runs of spaces stay with their word.
    words = text.split(" ")[1:] if "  " not in text else RUNS.findall(text)
    try:
        return sum(map(known.__getitem__, words))
    except KeyError:
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = count_word(word if word[:1] == " " else " " + word, ranks)
        return sum(map(known.__getitem__, words))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens)."""
    ranks = docs.sparkSession.sparkContext.broadcast(piece_ranks(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = [count_text(t, ranks.value, known) for t in texts]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"),
                                   pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return (map_arrow(rows, count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Count every document's tokens; `folder` holds the model (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    return count_tokens(read_corpus(spark, base_dir, "documents"), model)
