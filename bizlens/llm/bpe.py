"""Byte-level BPE encoding and decoding of whole documents.

Merge rules apply in the order of their rank, and a rule can only use symbols
that earlier rules made.  So all distinct words of a partition can be encoded
together: an index maps each rule to every position where its pair of symbols
stands, the active rules are taken in ascending order, each merges all its
positions at once, and the pairs that this creates join the lists of later
rules.  Every word is merged once, however often it occurs.

The vocabulary is read on the driver and sent to the tasks (a file of fixed
size), so executors need no copy of it.

Defined results: null and empty texts give no tokens and decode to an empty
text.  Special tokens written out in a text become their own identifiers.
Repeated rows are encoded alike.  Columns besides identifier and text are
ignored, whatever their names.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.tables import clear_caches, map_arrow, read_corpus

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies cut text into words; no merge crosses a cut.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that may belong to a longer run of white space.
IN_RUN = re.compile(r" (?:\s|\Z)")
#: Characters of text encoded at once, and distinct words kept between such blocks.
BLOCK_CHARS, KEPT_WORDS = 5_000_000, 300_000
#: Marks that often end a word; a run of them is a word of its own.
MARKS = ".,;:!?$%&*#|"


def _byte_letters() -> dict[str, int]:
    """Letters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of `flat` with these starts and sizes, in a row."""
    at = np.repeat(starts - (np.cumsum(sizes, dtype=np.int64) - sizes), sizes)
    at += np.arange(len(at))
    return flat[at]


class Vocabulary:
    """Merge rules and tokens of one vocabulary file, and the words encoded so far."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        ids, letters = data["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        written = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                   if token not in self.special}
        written |= {i: token.encode() for token, i in self.special.items()}
        tokens = [written.get(i, b"") for i in range(max(written) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int32)
        self.token_starts = np.cumsum(self.token_sizes, dtype=np.int64) - self.token_sizes
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        rules = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left, right, made = (np.array(x, np.int32) for x in zip(
            *((ids[a], ids[b], ids[a + b]) for a, b in rules)))
        self.left, self.right, self.made = left, right, made
        keys = left.astype(np.int64) << 32 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)
        self.order = np.append(self.order, 0)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str | bytes, int] = {}
        self.met = np.zeros(0, np.int64)
        # The first place stands for special tokens, which are written over it.
        self.flat, self.starts, self.sizes = np.zeros(1, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def forget_rare(self) -> None:
        """Keep the words that were met again; nothing if those are too many as well."""
        words = [word for word, often in zip(self.codes, (self.met > 1).tolist()) if often]
        kept = np.flatnonzero(self.met > 1)
        if len(kept) > KEPT_WORDS // 2:
            self.forget()
            return
        sizes = self.sizes[kept]
        self.flat = np.append(self.flat[:1], gather(self.flat, self.starts[kept], sizes))
        self.starts, self.sizes = 1 + np.cumsum(sizes, dtype=np.int64) - sizes, sizes
        self.codes, self.met = dict(zip(words, range(len(words)))), np.ones(len(words), np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of symbols, -1 if there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of tokens of each."""
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # One empty slot (-1) before every word keeps words apart.
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        symbols = np.full(len(text) + len(words) + 1, -1, np.int32)
        place = np.arange(1, len(text) + 1, dtype=np.int32) + word
        symbols[place] = self.byte_ids[text]
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Index the pairs that start at these places."""
            ranks = self.ranks(symbols[places], symbols[after[places]])
            fits = ranks >= 0
            ranks, places = ranks[fits], places[fits]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            firsts = [0, *cuts.tolist(), len(ranks)]
            for k, rank in enumerate(ranks[firsts[:-1]].tolist()):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[firsts[k]:firsts[k + 1]])

        note(place)
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            a, b = self.left[rank], self.right[rank]
            # Earlier merges may have used up one side of a listed pair.
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b or len(found) > 1:
                at = np.unique(at)
            if a == b:  # in a run of equal symbols every second pair merges, from the left
                linked = np.zeros(len(at), bool)
                linked[1:] = after[at[:-1]] == at[1:]
                first = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            symbols[at], symbols[gone] = self.made[rank], -2
            after[at], before[follow] = follow, at
            previous = before[at]
            note(np.concatenate((previous[symbols[previous] >= 0], at)))
        kept = symbols[place]
        left = kept >= 0
        return kept[left], np.bincount(word[left], minlength=len(words))

    def learn(self, chunks: list[str | bytes]) -> None:
        """Encode chunks of text that are not known yet (written as in `chunks_of`)."""
        parts, sizes = [], []
        for chunk in chunks:
            if isinstance(chunk, bytes):
                found = WORD.findall(chunk.decode())
            elif chunk.isalpha():
                found = (" " + chunk,)
            elif (word := chunk.rstrip(MARKS)).isalpha():
                found = (" " + word, chunk[len(word):])
            else:
                found = WORD.findall(" " + chunk)
            parts += found
            sizes.append(len(found))
        words = dict(zip(dict.fromkeys(parts), range(len(parts))))  # each distinct word merges once
        ids, of_word = self.merge([w.encode() for w in words])
        codes = np.fromiter(map(words.__getitem__, parts), np.int32, len(parts))
        ids = gather(ids, np.cumsum(of_word)[codes] - of_word[codes], of_word[codes])
        owner = np.repeat(np.arange(len(chunks)), sizes)
        sizes = np.bincount(owner, of_word[codes], len(chunks)).astype(np.int32)
        base = len(self.codes)
        self.codes.update(zip(chunks, range(base, base + len(chunks))))
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.flat = np.append(self.flat, ids)

    @staticmethod
    def chunks_of(text: str) -> list[str | bytes]:
        """Chunks that no word crosses: str if a space comes before it, bytes if none does."""
        if IN_RUN.search(text):
            return [w.encode() for w in WORD.findall(text)]
        # White space stands alone here, so every space starts a word.
        chunks = text.split(" ")
        chunks[0] = chunks[0].encode()
        return chunks

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each."""
        chunks, sizes, specials = [], [], {}
        for text in texts:
            n = len(chunks)
            for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
                if k % 2:
                    specials[len(chunks)] = self.special[part]
                    chunks.append(b"")
                else:
                    chunks += self.chunks_of(part)
            sizes.append(len(chunks) - n)
        if len(self.codes) > KEPT_WORDS:
            self.forget_rare()
        self.learn(list(set(chunks).difference(self.codes)))
        codes = np.fromiter(map(self.codes.__getitem__, chunks), np.int32, len(chunks))
        met = np.bincount(codes, minlength=len(self.codes))
        met[:len(self.met)] += self.met
        self.met = met
        lengths = self.sizes[codes]
        lengths[list(specials)] = 1
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = self.starts[codes]
        starts[list(specials)] = 0
        ids = gather(self.flat, starts, lengths)
        ids[ends[list(specials)] - 1] = list(specials.values())
        marks = np.append(0, ends)[np.append(0, np.cumsum(np.array(sizes, np.int64)))]
        return ids, np.diff(marks)

    def decode(self, ids: np.ndarray) -> str:
        text = gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids])
        return text.tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


clear_caches.append(vocabulary.cache_clear)


def text_blocks(batches: Iterator[pa.RecordBatch], text: int, chars: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of rows with a bounded amount of text (one row at least)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // chars
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode_blocks(batches: Iterator[pa.RecordBatch], spec: str, text: int, chars: int = BLOCK_CHARS) -> Iterator[
        tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each block of rows with its token ids in a row and every row's number of tokens."""
    words = vocabulary(spec)
    for block in text_blocks(batches, text, chars):
        yield block, *words.encode([t or "" for t in block.column(text).to_pylist()])
    words.forget_rare()  # the next task of this process finds the common words


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: doc_id, token_ids."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, sizes in encode_blocks(batches, shared.value, 1):
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.record_batch([block.column(0), pa.ListArray.from_arrays(ends, ids)],
                                  ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """Add each document's decoded text to doc_id and token_ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            texts = [words.decode(row.values.to_numpy()) for row in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                  ["doc_id", "token_ids", "decoded"])

    return map_arrow(encoded, decode, "doc_id long, token_ids array<int>, decoded string")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The vocabulary file in `folder` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_encoding(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and hashes of identifiers and decoded text."""
    spec = read_vocabulary(folder)
    encoded = encode_documents(read_corpus(spark, base_dir, "documents"), spec)
    return decode_documents(encoded, spec).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join("token_ids", ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
