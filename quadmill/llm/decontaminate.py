"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents, block by block, into a suffix array of words and
binary-searches every benchmark suffix in it.  Only suffixes whose next words
all occur in the benchmark can match, so only those are sorted.  Neighbouring
hits are joined into the longest verbatim matches, with their places on both
sides; affected documents can then be dropped.

The benchmark is the query set: it is read in blocks of bounded size, each held
against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmill.llm.byte_text import blocks, word_hash, word_spans
from quadmill.llm.text import read_table

WINDOW = 10
QUERY_BYTES = 16_000_000
BLOCK_BYTES = 2_000_000

# Words are runs of 0-9, a-z (A-Z lower-cased) and everything beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

NUMBERS = ("item", "item_start", "doc_start", "length")


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash per word, and the number of words before each document (and in all)."""
    lower = LOWER[data]
    starts, ends = word_spans(LETTER[lower], offsets)
    return word_hash(lower, starts, ends), np.searchsorted(starts, offsets)


def keys(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each position as fixed-width bytes that sort like the words."""
    return np.ascontiguousarray(words[at[:, None] + np.arange(size)].astype(">u4")).view(f"S{4 * size}").ravel()


class Queries:
    """The distinct windows of a block of benchmark items, sorted, and where each occurs."""

    def __init__(self, texts: list[str | None], window: int = WINDOW):
        column = pa.array(texts, type=pa.large_string())
        words, bounds = [np.zeros(0, dtype=np.uint64)], [0]
        for _, data, offsets in blocks(column, BLOCK_BYTES):
            hashes, ends = hashed_words(data, offsets)
            bounds += list(ends[1:] + bounds[-1])
            words.append(hashes)
        flat = np.concatenate(words)
        self.window = window
        self.vocabulary = np.unique(flat)
        # Word 0 stands for the end of a text and for words outside the benchmark.
        ids = np.concatenate((np.searchsorted(self.vocabulary, flat) + 1, np.zeros(window, dtype=np.int64)))
        bounds = np.array(bounds)
        sizes = np.diff(bounds)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(sizes)), counts)
        self.start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.size = np.minimum(sizes, window)[self.item]
        table = ids[(bounds[self.item] + self.start)[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.size[:, None]
        self.low = np.where(beyond, 0, table).astype(">u4").view(f"S{4 * window}").ravel()
        self.high = np.where(beyond, 2**32 - 1, table).astype(">u4").view(f"S{4 * window}").ravel()
        self.shortest = int(self.size.min()) if len(self.size) else 0
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.vocabulary & np.uint64(len(self.known) - 1)] = True

    def ids(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words) + self.window, dtype=np.int64)
        maybe = np.flatnonzero(self.known[words & np.uint64(len(self.known) - 1)])
        at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == words[maybe]
        out[maybe[same]] = at[same] + 1
        return out

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest matches as rows of NUMBERS, and the document of each; sorted by document."""
        none = np.zeros((0, 4), dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not self.shortest or not len(words):
            return none
        ids = self.ids(words)
        misses = np.concatenate(([0], np.cumsum(ids == 0)))
        at = np.flatnonzero(misses[self.shortest : len(words) + self.shortest] == misses[: len(words)])
        doc = np.searchsorted(bounds, at, side="right") - 1
        within = at + self.shortest <= bounds[doc + 1]
        at, doc = at[within], doc[within]
        if not len(at):
            return none
        # The suffix array: suffixes as far as the longest window, ended by their document.
        table = ids[at[:, None] + np.arange(self.window)]
        table[at[:, None] + np.arange(self.window) >= bounds[doc + 1][:, None]] = 0
        suffixes = table.astype(">u4").view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        first = np.searchsorted(suffixes, self.low, side="left", sorter=order)
        count = np.searchsorted(suffixes, self.high, side="right", sorter=order) - first
        query = np.repeat(np.arange(len(count)), count)
        hit = order[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        doc, at = doc[hit], at[hit] - bounds[doc[hit]]
        item, start, size = self.item[query], self.start[query], self.size[query]
        # Hits next to each other on both sides are one longer match.
        order = np.lexsort((start, at - start, item, doc))
        doc, at, item, start, size = (x[order] for x in (doc, at, item, start, size))
        follows = np.zeros(len(doc), dtype=bool)
        follows[1:] = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(at) == 1) & (np.diff(start) == 1)
        heads = np.flatnonzero(~follows)
        lengths = np.diff(np.append(heads, len(doc))) - 1 + size[heads]
        return np.stack((item[heads], start[heads], at[heads], lengths), axis=1), doc[heads]


def query_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col(item).alias("i"), F.col(text).alias("t")).toLocalIterator():
        ids.append(row.i)
        texts.append(row.t)
        held += len(row.t or "") + 50
        if held >= QUERY_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
    yield ids, texts


def find_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: the longest verbatim matches of ten words or more.

    A match names the item, its first word in the item and in the document, and
    its length in words; an item of under ten words matches as a whole.  Null and
    empty texts have no words and no matches, on either side; repeated items and
    documents each get their own.  Existing columns named ``n_words`` or
    ``matches`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "matches")]
    id_type = benchmark.schema[item].dataType
    match = T.StructType([T.StructField("item", id_type), *[T.StructField(n, T.LongType()) for n in NUMBERS[1:]]])
    found = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(T.ArrayType(match)).alias("matches"))
    schema = found.schema

    for ids, texts in query_blocks(benchmark, item, item_text):
        queries = Queries(texts)

        def run(batches: Iterator[pa.RecordBatch], queries=queries, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch.schema.names
                number, old, column = (names.index(n) for n in ("n_words", "matches", text))
                kind = batch.schema.field(old).type.value_type
                counts, rows, docs_of = [], [np.zeros((0, 4), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
                for first, data, offsets in blocks(batch.column(column), BLOCK_BYTES):
                    words, bounds = hashed_words(data, offsets)
                    counts.append(np.diff(bounds))
                    numbers, of = queries.matches(words, bounds)
                    rows.append(numbers)
                    docs_of.append(of + first)
                numbers = np.concatenate(rows)
                per_doc = np.bincount(np.concatenate(docs_of), minlength=batch.num_rows)
                values = [pa.array(ids, type=kind.field(0).type).take(pa.array(numbers[:, 0]))]
                values += [pa.array(numbers[:, i]) for i in (1, 2, 3)]
                entries = pa.StructArray.from_arrays(values, fields=list(kind))
                ends = np.concatenate(([0], np.cumsum(per_doc))).astype(np.int32)
                new = pa.ListArray.from_arrays(pa.array(ends), entries)
                total = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
                columns = list(batch.columns)
                if len(batch.column(old).flatten()):
                    both = [a + b for a, b in zip(batch.column(old).to_pylist(), new.to_pylist())]
                    new = pa.array(both, type=batch.schema.field(old).type)
                columns[number], columns[old] = pa.array(total), new
                yield pa.RecordBatch.from_arrays(columns, names=names)

        found = found.mapInArrow(run, schema)
    return found


def n_covered(matches: Column) -> Column:
    """How many document words lie in at least one match."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m["doc_start"], m["doc_start"] + m["length"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(total: Column, span: Column) -> Column:
        end = F.greatest(total["end"], span["col2"])
        return F.struct((total["n"] + end - F.greatest(total["end"], span["doc_start"])).alias("n"), end.alias("end"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that share a window of text with the benchmark."""
    return find_matches(docs, benchmark).where(F.size("matches") == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark items, and which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_matches(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform(F.array_distinct("matches.item"), lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_covered(F.col("matches")).alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
