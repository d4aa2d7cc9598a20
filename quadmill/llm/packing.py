"""Sequence packing: fill fixed token windows with whole document ends, with little padding.

Documents are tokenized and cut into full windows and one remainder each.  The
remainders of a block are packed by their length histogram: all combinations of
up to three length classes that fill a window are enumerated, non-negative
least squares says how often to repeat each, the counts are rounded down to
what is there, and the rest is packed greedily.

Blocks hold a bounded number of tokens, and a task packs its blocks one after
the other while it reads.  So nothing is shuffled, memory does not grow with the
data, and a lost task is redone alone with the same result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmill.llm.text import read_table

WINDOW = 2048
END_ID = 1
UNIT = 16
BLOCK_TOKENS = 4_000_000
VOCABULARY = "byte_bpe_50k"
# How the vocabulary splits text before merging byte pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = {"<|endoftext|>": 50256}
# The fast encoder backtracks over white space and gives up on very long runs of it.
LONG_SPACE = re.compile(r"\s{10000}")


@cache
def encoder(folder: str) -> Callable[[str], list[int]]:
    """The byte-level BPE of ``byte_bpe_50k``, with the end-of-text mark as one token.

    Two programs read the same vocabulary: a fast one, and its reference for texts
    with long runs of white space.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    reference = cache(lambda: Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json")))

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return reference().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


@cache
def combinations(units: int) -> np.ndarray:
    """Rows of up to three length classes (0: none) that add up to ``units``."""
    rows = [(a, b, units - a - b) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    return np.array(rows, dtype=np.int64)


@cache
def shares(units: int) -> np.ndarray:
    """Matrix of length class by combination: how often the combination uses the class."""
    combos = combinations(units)
    matrix = np.zeros((units + 1, len(combos)))
    for slot in combos.T:
        np.add.at(matrix, (slot, np.arange(len(combos))), 1)
    return matrix[1:]


def solve_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least squares of ``a @ x = b`` with ``x >= 0``, by active sets (Lawson and Hanson)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max()))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= tolerance)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += min(1.0, step) * (trial - x)
            active &= x > tolerance
            x[~active] = 0
        x = trial
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, unit: int = UNIT) -> list[list[int]]:
    """Sequences, as lists of indexes into ``lengths``, that each fit the window.

    Every index lies in exactly one sequence.  Lengths must be from 1 to ``window``.
    """
    units = window // unit
    classes = -(-lengths // unit)
    order = np.argsort(classes, kind="stable")
    stock = np.split(order, np.searchsorted(classes[order], np.arange(1, units + 1)))[1:]
    piles = [[], *(list(pile) for pile in stock)]
    repeats = solve_nonnegative(shares(units), np.array([len(p) for p in piles[1:]], dtype=float))
    packed = []
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        parts = [c for c in combinations(units)[at] if c]
        for _ in range(round(repeats[at])):
            if any(len(piles[c]) < parts.count(c) for c in parts):
                break
            packed.append([piles[c].pop() for c in parts])
    # The rest, longest first, each into the fullest open sequence that still has room.
    room: list[list[list[int]]] = [[] for _ in range(window + 1)]
    fullest = np.zeros(window + 1, dtype=bool)
    for i in sorted((i for pile in piles for i in pile), key=lambda i: -lengths[i]):
        need = int(lengths[i])
        left = need + int(fullest[need:].argmax())
        if fullest[left]:
            sequence = room[left].pop()
            fullest[left] = bool(room[left])
        else:
            sequence, left = [], window
            packed.append(sequence)
        sequence.append(int(i))
        if left > need:
            room[left - need].append(sequence)
            fullest[left - need] = True
    return packed


def piece_type(key: T.DataType) -> T.StructType:
    long = T.LongType()
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    fields = [T.StructField("key", key), *[T.StructField(n, long) for n in names]]
    return T.StructType([*fields, T.StructField("ids", T.BinaryType())])


def pack(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizers: str | None = None, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence, and its token ids.

    A document's ids are those of its text and then ``END_ID``; null and empty
    texts have only that one.  Pieces of a sequence lie side by side from offset
    0; what is left of the 2,048 tokens is padding.  ``ids`` holds little-endian
    unsigned 32-bit integers, or null without ``with_ids``.  ``tokenizers`` is the
    folder of vocabulary files on every executor (default: ``TOKENIZER_DIR``).
    Repeated rows and null keys are packed like any others; other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizers or os.environ["TOKENIZER_DIR"])
        next_id = TaskContext.get().partitionId() << 36
        schema = None
        full: list[tuple] = []
        rest: list[tuple] = []
        held = 0

        def piece(doc, start: int, ids: np.ndarray, total: int) -> tuple:
            raw = ids.tobytes()
            return doc, start, len(ids), zlib.crc32(raw), total, raw if with_ids else None

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            sequences = [[p] for p in full]
            if rest:
                lengths = np.array([p[2] for p in rest])
                sequences += [[rest[i] for i in s] for s in pack_lengths(lengths)]
            rows = []
            for number, sequence in enumerate(sequences, next_id):
                offset = 0
                for doc, start, length, crc, total, raw in sequence:
                    rows.append((doc, start, length, crc, total, number, offset, raw))
                    offset += length
            next_id += len(sequences)
            columns = zip(*rows)
            return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema(
                [("key", batch.schema.field(0).type)]
                + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                + [("ids", pa.binary())]
            )
            for doc, words in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(words.as_py() or ""), END_ID], dtype="<u4")
                cut = len(ids) - len(ids) % WINDOW
                doc = doc.as_py()
                full += [piece(doc, i, ids[i : i + WINDOW], len(ids)) for i in range(0, cut, WINDOW)]
                if cut < len(ids):
                    rest.append(piece(doc, cut, ids[cut:], len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield packed()
                    full, rest, held = [], [], 0
        if full or rest:
            yield packed()

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, piece_type(docs.schema[key].dataType)).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack(read_table(spark, folder, "documents"), with_ids=False).drop("ids")
