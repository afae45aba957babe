"""Splitting and hashing the words of many texts at once with numpy.

Texts are handled as UTF-8 bytes in blocks of bounded size. A running sum of
random byte values, weighted by the powers of an odd number modulo 2^64, gives
the hash of any byte range in two look-ups, so no word becomes a Python object.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"
SPACE = re.compile(rb"[ \t-\r]")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[list(SPACES)] = 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[32] = 977


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Words of some texts: text number, and byte range in ``data``, which is lower-case with spaces between words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges: equal bytes, equal hash."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def words(self) -> np.ndarray:
        return mixed(self.hashes(self.start, self.end))


def _pieces(texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        while len(data) > BLOCK_BYTES and (cut := SPACE.search(data, BLOCK_BYTES)):
            yield i, data[: cut.start()]
            data = data[cut.end() :]
        yield i, data


def blocks(texts: Iterable[str]) -> Iterator[Block]:
    """The words of ``texts`` in order. A long text may continue in the next block."""
    held, size = [], 0
    for piece in _pieces(texts):
        if held and size + len(piece[1]) > BLOCK_BYTES:
            yield _block(held)
            held, size = [], 0
        held.append(piece)
        size += len(piece[1]) + 1
    if held:
        yield _block(held)


def _block(pieces: list[tuple[int, bytes]]) -> Block:
    data = LOWER[np.frombuffer(b" " + b" ".join(p for _, p in pieces) + b" ", np.uint8)]
    power, inverse = _powers(max(BLOCK_BYTES + 1024, 1 << len(data).bit_length() if len(data) > BLOCK_BYTES + 1024 else 0))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    edge = np.flatnonzero(np.diff((data != 32).view(np.int8))) + 1
    start, end = edge[::2], edge[1::2]
    begins = np.cumsum([1] + [len(p) + 1 for _, p in pieces[:-1]])
    number = np.array([i for i, _ in pieces])
    return Block(number[np.searchsorted(begins, start, "right") - 1], start, end, data, sums, inverse)


def text_words(texts: Iterable[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of ``n`` texts one after the other, and where each text begins (``n`` + 1 offsets)."""
    parts = [(b.text, b.words()) for b in blocks(texts)]
    number = np.concatenate([t for t, _ in parts]) if parts else np.zeros(0, int)
    words = np.concatenate([w for _, w in parts]) if parts else np.zeros(0, np.uint64)
    return words, np.concatenate([[0], np.cumsum(np.bincount(number, minlength=n))]).astype(int)


def small_batches(batches: Iterator[pd.DataFrame], chars: int, text: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, cut so that a batch has about ``chars`` characters of text at most."""
    for b in batches:
        part = b[text].str.len().cumsum() // chars
        for _, rows in b.groupby(part.to_numpy(), sort=False):
            yield rows.reset_index(drop=True)
    return_memory()


def return_memory() -> None:
    """Hand freed memory back to the system, since idle Python workers stay and would keep it."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
