"""Stretches of words that repeat with a period, found by recompression.

A run is a stretch of at least `MIN_POWER` periods (and `MIN_WORDS` words) that
no neighbouring word extends.  Every run of period q covers two periods from
some multiple of 2q on, so a grid of such places names all candidates: about
n log(n) / 2 for n words, most of which fail a first look at four words.

Texts with candidates left are written as a run-length grammar: blocks of one
symbol and then pairs of symbols become new symbols, in turns, until each text
is one symbol.  Equal stretches get equal symbols, so how far two places agree
follows from climbing and descending the levels of the grammar, for all
candidates of many texts at once.  Two such extensions, one in each direction,
give a run its exact ends.

Texts are processed whole, in blocks of many texts, and never shuffled.

Defined results: words are runs of characters other than space and U+0009 to
U+000D.  Null, empty and blank texts have no words and no runs.  Repeated rows
get equal results, whatever their identifiers.  An empty table gives an empty
result.  Columns besides identifier and text are ignored, whatever their names.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.bpe import text_blocks
from bizlens.llm.tables import map_arrow

#: Shortest run in periods and in words.
MIN_POWER, MIN_WORDS = 4, 6
#: Text whose words are compared together, and candidates looked at together.
BLOCK_CHARS, BLOCK_CANDIDATES = 8_000_000, 1_000_000


class Grammar:
    """Run-length grammar of a sequence of symbols, and common extensions of its places.

    Negative symbols must be unique; they stay as they are and end every extension.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = [symbols]
        self.first: list[np.ndarray] = []  # of each symbol one level up, its first place
        self.above: list[np.ndarray] = []  # of each place, the symbol one level up that covers it
        for turn in itertools.count():
            symbols = self.levels[-1]
            inner = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
            if not inner.any():
                break
            joined = self._blocks(symbols, inner) if turn % 2 == 0 else self._pairs(symbols, inner, turn)
            starts = np.flatnonzero(~np.append(False, joined))
            self.first.append(starts)
            self.above.append(np.cumsum(~np.append(False, joined)) - 1)
            self.levels.append(self._names(symbols, starts))

    @staticmethod
    def _blocks(symbols: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Which places join the one before them: those that repeat its symbol."""
        return inner & (symbols[1:] == symbols[:-1])

    @staticmethod
    def _pairs(symbols: np.ndarray, inner: np.ndarray, turn: int) -> np.ndarray:
        """Deal the symbols into left and right ones; a right one joins a left one before it."""
        side = np.random.default_rng(turn).integers(0, 2, symbols.max() + 1).astype(bool)[np.maximum(symbols, 0)]
        ways = [inner & side[1:] & ~side[:-1], inner & ~side[1:] & side[:-1]]
        return max(ways, key=np.count_nonzero)

    @staticmethod
    def _names(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """New symbols: equal ones for equal first symbol, last symbol and length."""
        ends = np.append(starts[1:], len(symbols))
        head, tail, size = symbols[starts], symbols[ends - 1], ends - starts
        order = np.lexsort((size, tail, head))
        changed = np.append(True, np.any([np.diff(x[order]) != 0 for x in (head, tail, size)], axis=0))
        names = np.empty(len(starts), np.int64)
        names[order] = np.cumsum(changed)
        return np.where(head < 0, head, names)

    def _agree(self, level: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols agree from x and y on, within the symbol above them; and whether both then end one."""
        starts, above, symbols = self.first[level], self.above[level], self.levels[level]
        ends = np.append(starts[1:], len(symbols))
        left_x, left_y = ends[above[x]] - x, ends[above[y]] - y
        same = symbols[x] == symbols[y]
        blocks = level % 2 == 0
        steps = np.where(same, np.minimum(left_x, left_y) if blocks else 1, 0)
        return steps, same & (left_x == left_y) if blocks else same

    def extend(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places x and y on (x differs from y everywhere)."""
        begin, x, y = x, x.copy(), y.copy()
        stop = np.full(len(x), len(self.first))  # level where the places were found to differ
        going = np.arange(len(x))
        for level, (starts, above) in enumerate(zip(self.first, self.above)):
            gx, gy = x[going], y[going]
            whole = (starts[above[gx]] == gx) & (starts[above[gy]] == gy)
            part = ~whole
            steps, equal = self._agree(level, gx[part], gy[part])
            gx[part] += steps
            gy[part] += steps
            whole[part] = equal
            x[going], y[going] = gx, gy
            stop[going[~whole]] = level
            going = going[whole]
            x[going], y[going] = above[x[going]], above[y[going]]
        for level in range(len(self.first) - 1, -1, -1):
            down = np.flatnonzero(stop > level)
            gx, gy = self.first[level][x[down]], self.first[level][y[down]]
            steps, _ = self._agree(level, gx, gy)
            x[down], y[down] = gx + steps, gy + steps
        return x - begin


def _candidates(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places g and periods q on the grid where the words from g to g + 2q may repeat with period q."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    for q in range(1, int(sizes.max(initial=0)) // MIN_POWER + 1):
        fits = sizes >= max(MIN_WORDS, MIN_POWER * q)
        starts, sizes = starts[fits], sizes[fits]
        counts = sizes // (2 * q)
        texts = np.flatnonzero(counts)
        for part in np.split(texts, np.flatnonzero(np.diff(np.cumsum(counts[texts]) // BLOCK_CANDIDATES)) + 1):
            n = counts[part]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(starts[part], n) + 2 * q * at
            for look in sorted({0, q // 3, q // 2, q - 1}):
                at = at[words[at + look] == words[at + look + q]]
            if len(at):
                yield at, np.full(len(at), q)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start, then period.

    `words` are the codes (0 or more) of all texts' words in a row, `sizes` their numbers per text.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *_candidates(words, sizes)]
    at, period = (np.concatenate(x) for x in zip(*found))
    if not len(at):
        return at, at, at
    # Only texts with candidates enter the grammar, each closed by a symbol of its own.
    text = np.searchsorted(np.cumsum(sizes), at, side="right")
    texts = np.unique(text)
    starts, lengths = (np.cumsum(sizes) - sizes)[texts], sizes[texts]
    moved = np.cumsum(lengths + 1) - lengths - 1  # where these texts start in the grammar's sequence
    sequence = np.concatenate([np.append(words[a:a + n], -1 - k) for k, (a, n) in enumerate(zip(starts, lengths))])
    sequence = np.append(-1 - len(texts), sequence).astype(np.int64)
    shift = (1 + moved - starts)[np.searchsorted(texts, text)]
    x = at + shift
    after = Grammar(sequence).extend(x, x + period)
    backward = Grammar(sequence[::-1])
    last = len(sequence) - 1
    before = backward.extend(last - (x + period - 1), last - (x - 1))
    start, length = at - before, before + after + period
    long = length >= np.maximum(MIN_WORDS, MIN_POWER * period)
    start, length, period = start[long], length[long], period[long]
    # A stretch found with several periods repeats with the smallest; the others are its multiples.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, its runs by start and period, and `collapsed`, the text that keeps one period of each run.

    A word goes if any run holds it after that run's first period; the others are joined by single spaces.
    """

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1, BLOCK_CHARS):
            codes: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
            texts = [(t or "").encode().split() for t in block.column(1).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter(map(codes.__getitem__, itertools.chain.from_iterable(texts)), np.int64, sizes.sum())
            start, length, period = find_runs(words, sizes)
            edges = np.append(0, np.cumsum(sizes))
            cuts = np.searchsorted(start, edges)
            # +1 where a run's second period starts and -1 where the run ends: dropped words have a positive sum.
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(
                start + length, minlength=len(words) + 1)
            kept = np.cumsum(change) == 0
            collapsed = [b" ".join(itertools.compress(t, kept[a:a + len(t)].tolist()) if m > n else t)
                         for t, a, n, m in zip(texts, edges.tolist(), cuts.tolist(), cuts[1:].tolist())]
            own = start - np.repeat(edges[:-1], np.diff(cuts))
            runs = pa.StructArray.from_arrays([own, length, period], ["start", "length", "period"])
            yield pa.record_batch([block.column(0), pa.ListArray.from_arrays(cuts.astype(np.int32), runs),
                                   pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, process, SCHEMA)


def describe_runs(found: DataFrame) -> DataFrame:
    """Per row of `collapse_runs`: number of runs, the run with most periods, and hashes of all runs and of the collapsed text.

    Of runs with equally many periods the one with the smallest start, then period, counts.
    """
    better = lambda a, b: a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    text = lambda run: F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period")))
    lines = F.transform("runs", lambda run: F.concat(text(run), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, lambda a, b: F.when(better(a, b), b).otherwise(a))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
