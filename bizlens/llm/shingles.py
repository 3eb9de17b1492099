"""Word shingles of texts as 64-bit hashes, a whole block of texts at a time.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z
lower-cased.  A text's set holds its distinct runs of `width` words; a text
with fewer words has all of them as its one shingle, an empty one has none.
"""

from __future__ import annotations

import functools

import numpy as np

#: Odd base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Text hashed at once, so that all arrays stay small.
PART_BYTES = 500_000
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: One random value for each byte.
BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(n - 1, 1).bit_length())[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles in a row, ascending within a text, and their number per text."""
    parts, part, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], [], 0
    for text in texts:
        part.append((text or "").encode().lower())
        size += len(part[-1])
        if size > PART_BYTES:
            parts.append(_sets_of_part(part, width))
            part, size = [], 0
    if part:
        parts.append(_sets_of_part(part, width))
    return tuple(map(np.concatenate, zip(*parts)))


def _sets_of_part(raw: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    letter = ~SPACE[data]
    edge = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    first, last = edge[::2], edge[1::2]
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(raw), np.int64)
    total = np.append(np.uint64(0), np.cumsum(BYTE[data] * powers(BASE, len(data))))
    word = mix((total[last] - total[first]) * powers(INVERSE, len(data))[first])
    doc = np.searchsorted(ends, first, side="right")
    n_words = np.bincount(doc, minlength=len(raw))
    left = np.cumsum(n_words)[doc] - np.arange(len(word))  # words from here to the text's end
    shingle = np.zeros(len(word), np.uint64)
    for k in range(width):
        part = np.where(left > k, np.roll(word, -k), np.uint64(k + 1))
        shingle = (shingle + part) * np.uint64(BASE)
    starts = (left >= width) | ((n_words < width)[doc] & (left == n_words[doc]))
    doc, shingle = doc[starts], mix(shingle[starts])
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1]))
    return shingle[new], np.bincount(doc[new], minlength=len(raw))
