"""Word shingles of whole texts as 64-bit hashes, and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quadmill.llm.byte_text import blocks, word_hash, word_spans

BLOCK_BYTES = 1_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words are what ASCII white space separates.
LETTER = np.ones(256, dtype=bool)
LETTER[[9, 10, 11, 12, 13, 32]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int):
    """Per block of documents: first row, set hashes side by side, and where each document's set begins and ends.

    A set holds the distinct runs of ``size`` lower-cased words; a text with
    fewer words, but not none, is one shingle.  Each set is sorted.
    """
    for first, data, offsets in blocks(texts, BLOCK_BYTES):
        lower = LOWER[data]
        starts, ends = word_spans(LETTER[lower], offsets)
        words = mixed(word_hash(lower, starts, ends))
        bounds = np.searchsorted(starts, offsets)
        counts = np.diff(bounds)
        shingles = np.zeros(len(words), dtype=np.uint64)
        padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
        left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words up to the document's end
        for k in range(size):
            shingles = np.where(left > k, mixed(shingles + padded[k : k + len(words)] + np.uint64(k + 1)), shingles)
        keep = (left >= size) | (np.arange(len(words)) == np.repeat(bounds[:-1], counts))
        doc = np.repeat(np.arange(len(counts)), counts)[keep]
        shingles = shingles[keep]
        order = np.lexsort((shingles, doc))
        doc, shingles = doc[order], shingles[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
        doc, shingles = doc[new], shingles[new]
        yield first, shingles, np.searchsorted(doc, np.arange(len(counts) + 1))


def minhash(shingles: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` minimum hashes (32 bits) per set; empty sets get zeros."""
    out = np.zeros((len(bounds) - 1, n), dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        odd = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        for k in range(n):
            out[full, k] = np.minimum.reduceat((shingles * odd[k] >> np.uint64(32)).astype(np.uint32), bounds[full])
    return out
