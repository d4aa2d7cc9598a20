"""Filter interaction audit: what each filter removes, whatever the order of the filters.

The documents of a part are sorted by id and cut into ranges.  In each range,
every filter has a sorted posting list of the documents that fail it.  Unions of
lists and the differences between a list and a union are merged by search, and
only their sizes leave the range; sums over the ranges are exact for the part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.text import let, read_table, words_of
from quadmill.session import materialize, run_folder

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "#$%&*|"

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def lacking(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that a second sorted list lacks.

    Both are ascending, so each search goes on from the place where the last one ended.
    """
    if not len(others):
        return ids
    at = np.searchsorted(others, ids)
    return ids[others[np.minimum(at, len(others) - 1)] != ids]


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The union of two sorted lists: runs of the longer one are copied whole between the new ids of the shorter."""
    short, long = sorted((ids, others), key=len)
    new = lacking(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def range_sizes(fails: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """All measures of one range: a row per filter and set of earlier filters, in the order of ``steps``."""
    n_filters, n = fails.shape
    postings = [np.flatnonzero(f) for f in fails]
    unions = [np.zeros(0, dtype=np.int64)]
    for earlier in range(1, 1 << n_filters):
        newest = earlier.bit_length() - 1
        unions.append(merged(unions[earlier ^ 1 << newest], postings[newest]))
    rows = []
    for f, ids in enumerate(postings):
        others = [s for s in range(1 << n_filters) if not s >> f & 1]
        removed = [lacking(ids, unions[s]) for s in others]
        # So many orders place exactly these filters before this one.
        orders = [factorial(s.bit_count()) * factorial(n_filters - 1 - s.bit_count()) for s in others]
        shapley = sum(k * len(r) for k, r in zip(orders, removed))
        for s, r in zip(others, removed):
            kept = n - len(unions[s | 1 << f])
            rows.append((kept, len(r), len(ids) - len(r), len(removed[-1]), good[r].sum(), toxic[r].sum(), shapley))
    return np.array(rows, dtype=np.int64)


def steps(n_filters: int) -> list[tuple[int, int]]:
    """Every filter with every set of others (as bits) that may come before it."""
    return [(f, s) for f in range(n_filters) for s in range(1 << n_filters) if not s >> f & 1]


def posting_sizes(n_filters: int):
    """Spark function from documents sorted by part and id to measures per part, range and step."""
    keys = np.array(steps(n_filters), dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part").dictionary_encode()
            code = part.indices.to_numpy()
            bits = batch.column("fails").to_numpy()
            fails = np.array([bits >> f & 1 for f in range(n_filters)], dtype=bool)
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            cuts = [0, *(np.flatnonzero(np.diff(code)) + 1), len(code)]
            sizes = [range_sizes(fails[:, a:b], good[a:b], toxic[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            table = np.concatenate(sizes)
            names = pa.array(np.repeat(code[cuts[:-1]], len(keys)))
            columns = [part.dictionary.take(names), *np.tile(keys, (len(sizes), 1)).T, *table.T]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(np.ascontiguousarray(c)) for c in columns],
                names=["part", "filter", "earlier", *MEASURES],
            )

    return run


def audit(docs: DataFrame, filters: Sequence[str], part: str = "source", key: str = "doc_id",
          good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step: how many documents are kept, removed and lost there.

    ``filters`` names boolean columns that are true where a document fails; in
    ``filter_order`` each stands by its name.  Null flags are false.  Rows
    without a part form the part ''.  Every row is a document of its own, also
    if ids repeat or are null.  An empty table has no parts.
    """
    spark = docs.sparkSession
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    fails = sum((F.when(flag(c), 1 << i).otherwise(0) for i, c in enumerate(filters)), F.lit(0))
    flat = docs.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(key).alias("id"), fails.cast("int").alias("fails"),
        flag(good).alias("good"), flag(toxic).alias("toxic"),
    )
    flat = materialize(flat, run_folder(spark, "filter-fails"))
    ranges = flat.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    schema = "part string, filter int, earlier int, " + ", ".join(f"{m} long" for m in MEASURES)
    sizes = ranges.mapInArrow(posting_sizes(len(filters)), schema)
    sums = sizes.groupBy("part", "filter", "earlier").agg(*[F.sum(m).alias(m) for m in MEASURES])
    orders = [
        ("".join(filters[f] for f in order), step + 1, f, sum(1 << e for e in order[:step]))
        for order in permutations(range(len(filters))) for step, f in enumerate(order)
    ]
    # As many rows as the filters have orders and steps, so its size does not depend on the documents.
    table = spark.createDataFrame(orders, "filter_order string, step int, filter int, earlier int")
    return sums.join(F.broadcast(table), ["filter", "earlier"]).select("part", "filter_order", "step", *MEASURES)


def text_failures(text: Column) -> Column:
    """Struct of the failures that a text shows by itself: few words, repeated words, capitals, symbols."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    symbols = F.length(F.translate(text, SYMBOLS, "")) < F.length(text)
    return let(
        words_of(text),
        lambda w: F.struct(
            (F.size(w) < MIN_WORDS).alias("A"),
            (100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * F.size(w)).alias("B"),
            (100 * capitals > MAX_CAPITAL_PERCENT * F.length(text)).alias("C"),
            symbols.alias("D"),
        ),
    )


def with_failures(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """``(key, part)`` of every document with its failures A to E; E marks a copy of a text under a smaller key.

    Null texts are empty.  The first holder of each text is found by one
    aggregate and joined by its own key, so a text with many copies never meets
    in one task.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    seen = docs.select(F.col(key).alias("key"), F.col(part).alias("part"), text_failures(whole).alias("own"),
                       F.unhex(F.sha2(whole, 256)).alias("digest"))
    seen = materialize(seen, run_folder(docs.sparkSession, "text-failures"))
    firsts = seen.groupBy("digest").agg(F.min("key").alias("first")).withColumnRenamed("digest", "of")
    holds = (F.col("digest") == F.col("of")) & F.col("key").eqNullSafe(F.col("first"))
    return seen.join(firsts, holds, "left").select(
        F.col("key").alias(key), F.col("part").alias(part), "own.*", F.col("of").isNull().alias("E"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five text filters over all documents, in every order, with the labelled documents they lose."""
    failing = with_failures(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return audit(failing.join(labels, "doc_id", "left"), "ABCDE")
