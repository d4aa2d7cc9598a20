"""Texts as flat UTF-8 bytes in numpy: blocks of documents, word spans and polynomial hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
# Longer words are hashed by blake2b: modulo 2^64, crafted words of 1,024 letters and more can share a polynomial hash.
LONG_WORD = 128


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64; kept in steps of powers of two."""
    return _powers(base, max(1 << 16, 1 << (n - 1).bit_length()))[:n]


def inverse_powers(n: int) -> np.ndarray:
    return powers(pow(BASE, -1, 2**64), n)


def blocks(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents as (first row, bytes, offsets): of ``max_bytes`` at most, or one longer document.

    Null texts are empty.  The bytes are a view of the Arrow buffer.
    """
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    at = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run ends with its document."""
    edge = np.zeros(len(letters) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], letters))
    after = np.concatenate((letters, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums of ``(byte + 1) * BASE ** position`` before each position, modulo 2^64."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, whatever its place."""
    return (prefix[ends] - prefix[starts]) * inverse_powers(len(prefix))[starts]


def word_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = span_hash(prefix_hash(data), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by a plain sort (``np.unique`` would hash them, which takes longer)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def bucket_spans(keys: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Where each of ``n`` equal ranges of 64-bit keys lies in the sorted ``keys``."""
    starts = np.array([(i << 64) // n for i in range(n)], dtype=np.uint64)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return list(zip(cuts[:-1], cuts[1:]))
