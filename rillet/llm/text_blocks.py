"""Vectorised passes over the UTF-8 bytes of an Arrow text column.

A column is cut into blocks of whole texts of about one megabyte, so memory
does not depend on how many rows Spark puts into an Arrow batch. A text longer
than that is a block of its own. Nulls read as empty texts. Words and byte
strings are named by 64-bit polynomial hashes; a running sum of the hash terms
gives the hash of any stretch of a block with two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: One random term for each byte value, the same in every process.
BYTE_TERMS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same, with A-Z read as a-z.
FOLDED_TERMS = BYTE_TERMS.copy()
FOLDED_TERMS[65:91] = BYTE_TERMS[97:123]

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts of a column: ``data`` joined, text i at ``offsets[i]:offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self, terms: np.ndarray = BYTE_TERMS) -> np.ndarray:
        """Sums whose differences give stretch hashes, see ``stretch_hash``."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(terms[self.data] * powers(len(self.data))[0], out=sums[1:])
        return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches ``starts:ends``; equal bytes have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column`` in order, in blocks of at most ``block_bytes`` or a single text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


#: Bytes of words that end only at a space, tab, line feed, vertical tab, form feed or carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of letters and digits, and all of non-ASCII characters.
LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true bytes that stay inside one text."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(member) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], member[:-1]])
    after = np.concatenate([member[1:], [False]])
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    return starts, ends


def word_hashes(block: Block, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and where each text's words begin among them."""
    starts, ends = runs(letters[block.data], block.offsets)
    return stretch_hash(block.running_hash(FOLDED_TERMS), starts, ends), np.searchsorted(starts, block.offsets)


_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def ngrams(words: np.ndarray, gaps: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words at ``i + gap`` for each gap and every i that has them all, in order."""
    n = len(words) - gaps[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, len(gaps), np.uint64)
    for gap in gaps:
        total = total * _WORD_STEP + words[gap : gap + n]
    return mix(total)


def within(offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``span`` words over all words of a block: their text, and whether they stay in it."""
    n = max(0, int(offsets[-1]) - span + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    return text, np.arange(n) + span <= offsets[text + 1]
