"""Near-duplicate documents through an LSH forest over MinHash signatures.

Each tree sorts the documents by another order of their signature values.
Documents under one prefix form a region.  A small region pairs its members; a
large one is split by a longer prefix, again and again, so each document meets
those with which it shares the longest prefix.  The members of large regions are
first paired with the region's hubs, the documents that stand in the largest
regions over all trees: in a crowd of near copies those lie closest to the text
that all copies come from.  Documents that hubs have joined form a team, and from
then on only documents of different teams are paired.  So the pairs grow with the
documents, whatever the size of a group.

Splitting a region can part two documents that belong together.  So where a large
region still holds several components, its documents are compared completely,
by a join on their rarest shingles that leaves out pairs of one component.

Documents with equal shingle sets are one node from the start.  Links are
confirmed on full sets, and linked nodes joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.shingles import minhash, mixed, shingle_sets
from quadmill.llm.text import read_table
from quadmill.operators.components import component_roots
from quadmill.session import materialize, run_folder

TREES = 24
DEPTHS = (4, 6, 8, 11, 16)
VALUES = TREES * DEPTHS[0]
SMALL_REGION = 32
HUBS = 4
# A shingle in more documents than this is common; its rows are spread over so many salts.
COMMON = 32
SALTS = 16
# A true pair at the threshold agrees in this share of signature values or more, but for one in a million.
SURE = 0.2


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: set size, two sums over its shingles (equal sets have equal sums), and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                total = lambda x: np.diff(np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(x, dtype=np.uint64)))[bounds])
                values = minhash(hashes, bounds, VALUES).view(np.int32)
                ends = np.arange(len(values) + 1, dtype=np.int32) * VALUES
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(values)),
                        pa.array(np.diff(bounds)),
                        pa.array(total(hashes).view(np.int64)),
                        pa.array(total(mixed(hashes + np.uint64(1))).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())),
                    ],
                    names=["doc", "n", "sum1", "sum2", "signature"],
                )

    source = docs.select(F.col(key).alias("doc"), F.col(text).cast("string"))
    kind = docs.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"doc {kind}, n long, sum1 long, sum2 long, signature array<int>")


def region_key(tree: int, depth: int) -> Column:
    """Hash of a tree's order of the signature up to a depth; trees share no keys."""
    start = tree * DEPTHS[0] + 1
    turned = F.concat("signature", "signature") if start + depth > VALUES + 1 else F.col("signature")
    return F.xxhash64(F.lit(tree), F.slice(turned, start, depth))


def forest(nodes: DataFrame, folder: str) -> DataFrame:
    """Nodes that share a region with others, once per tree: ``keys`` by depth, and ``central``, the sizes of their regions."""
    kept = nodes.select("doc", F.explode(F.array(*[region_key(t, DEPTHS[0]) for t in range(TREES)])).alias("at"))
    crowds = materialize(kept.groupBy("at").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/crowds")
    central = materialize(kept.join(crowds, "at").groupBy("doc").agg(F.sum("n").alias("central")), f"{folder}/central")
    keys = F.array(*[F.array(*[region_key(t, d) for d in DEPTHS]) for t in range(TREES)])
    rows = nodes.join(central, "doc").select("doc", "central", F.explode(keys).alias("keys"))
    return materialize(rows, f"{folder}/forest")


def regions(rows: DataFrame, depth: int, path: str) -> DataFrame:
    """``rows`` (doc, team, central, keys) with their region at ``depth``, its size ``n`` and its ``hubs``; lone rows are left out."""
    rows = rows.withColumn("at", F.col("keys")[depth])
    hub = lambda j: F.max_by(F.struct("doc", "team"), F.struct("central", F.xxhash64("doc", F.lit(j))))
    held = rows.groupBy("at").agg(F.count("*").alias("n"), F.array_distinct(F.array(*[hub(j) for j in range(HUBS)])).alias("hubs"))
    return rows.join(materialize(held.where("n > 1"), path), "at")


def hub_pairs(large: DataFrame) -> DataFrame:
    """Each document with the hubs of its region that are not of its team yet."""
    met = large.select("doc", F.explode(F.filter("hubs", lambda h: h["team"] != F.col("team"))).alias("hub"))
    return met.select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b"))


def team_pairs(rows: DataFrame, folder: str) -> DataFrame:
    """Pairs (a, b) of documents of different teams that meet in the forest."""
    pairs = []
    for depth in range(len(DEPTHS)):
        sized = regions(rows, depth, f"{folder}/regions{depth}")
        small = sized.where(F.col("n") <= SMALL_REGION).groupBy("at").agg(F.sort_array(F.collect_list(F.struct("doc", "team"))).alias("all"))
        first = small.select("all", F.posexplode("all").alias("i", "a"))
        others = F.filter(F.slice("all", F.col("i") + 2, SMALL_REGION), lambda b: b["team"] != F.col("a.team"))
        pairs.append(first.select("a.doc", F.explode(others).alias("b")).select(F.col("doc").alias("a"), F.col("b.doc").alias("b")))
        large = sized.where(F.col("n") > SMALL_REGION)
        if depth:
            pairs.append(hub_pairs(large))
        rows = large.select("doc", "team", "central", "keys")
        if depth + 1 < len(DEPTHS):
            rows = materialize(rows, f"{folder}/depth{depth + 1}")
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return found.distinct()


def unsettled(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents (doc, team) of large regions that hold more than one component; ``team`` is the document's own."""
    teams = crowded.join(roots.toDF("doc", "root"), "doc", "left").select("doc", "at", F.coalesce("root", "doc").alias("team"))
    mixed_regions = teams.groupBy("at").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low <> high")
    return teams.join(mixed_regions, "at", "left_semi").select("doc", "team").distinct()


def pairs_between(members: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int, folder: str) -> DataFrame:
    """All pairs (a, b) of ``members`` from different teams that can be similar enough.

    Two such documents share one of their rarest shingles, as many of each as it
    may lack in the other, and one more.  Where they share common shingles only,
    those must suffice for the similarity.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    texts = texts.join(members.select("doc").hint("merge"), "doc", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(hashes.view(np.int64))], names=["doc", "shingle"])

    # Repeated rows of one document would repeat its shingles.
    held = materialize(texts.select("doc", "text").mapInArrow(run, f"doc {kind}, shingle long").distinct(), f"{folder}/shingles")
    shared = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    counted = held.join(shared, "shingle", "left").select("doc", F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle").alias("s"))
    sets = counted.groupBy("doc").agg(F.sort_array(F.collect_list("s")).alias("all"))
    sets = sets.withColumn("size", F.size("all").cast("long"))
    sets = sets.withColumn("common", F.size(F.filter("all", lambda s: s["n"] > COMMON)).cast("long"))
    lacking = F.floor(F.col("size") * (100 - percent) / 100).cast("int")
    sizes = members.groupBy("team").agg(F.count("*").alias("members"))
    ranked = members.join(sizes, "team").select("doc", F.struct("members", "team").alias("team"))
    # Each with the one before it, so that pairs which share a run of shingles meet once, at its start.
    rarest = F.filter(F.slice("all", F.lit(1), lacking + 1), lambda s: s["n"] > 1)
    chained = F.transform("rarest", lambda s, i: F.struct(
        s["shingle"].alias("shingle"), (s["n"] > COMMON).alias("hot"), F.get("rarest", i - 1)["shingle"].alias("previous")))
    rows = sets.select("doc", "size", "common", rarest.alias("rarest")).select("doc", "size", "common", F.inline(chained))
    rows = rows.join(ranked, "doc").select("doc", "team", "size", "common", "shingle", "hot", "previous")
    rows = materialize(rows, f"{folder}/rarest")

    # Of two teams one is not the largest that holds the shingle, so only its documents look for others.
    largest = rows.groupBy("shingle").agg(F.max("team").alias("top"), F.min("team").alias("low")).where("top <> low").drop("low")
    rows = rows.join(largest, "shingle")
    kept = ("doc", "team", "size", "common", "previous")
    salts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    left = rows.where("team <> top").select("shingle", F.explode(salts).alias("salt"), "hot", *[F.col(c).alias(f"{c}_a") for c in kept])
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int")).otherwise(0)
    right = rows.select("shingle", salt.alias("salt"), "top", *[F.col(c).alias(f"{c}_b") for c in kept])
    enough = lambda a, b: 100 * F.least(a, b) >= percent * (F.col("size_a") + F.col("size_b") - F.least(a, b))
    met = left.hint("merge").join(right, ["shingle", "salt"]).where(
        (F.col("team_a") != F.col("team_b"))
        & ~F.coalesce(F.col("previous_a") == F.col("previous_b"), F.lit(False))
        & ((F.col("team_b") == F.col("top")) | (F.col("doc_a") < F.col("doc_b")))
        & enough(F.col("size_a"), F.col("size_b"))
        & (~F.col("hot") | enough(F.col("common_a"), F.col("common_b")))
    )
    return met.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs whose signatures agree in a share of ``least`` or more."""
    sketch = nodes.select("doc", "signature")
    both = pairs.join(sketch.toDF("a", "left"), "a").join(sketch.toDF("b", "right"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).flatten().to_numpy().reshape(-1, VALUES) for i in (2, 3))
            same = (left == right).mean(axis=1) >= least
            yield batch.select([0, 1]).filter(pa.array(same))

    kind = nodes.schema["doc"].dataType.simpleString()
    return both.select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union, on full shingle sets."""
    kind = docs.schema[key].dataType.simpleString()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    # The ids grow with the documents, so they are never broadcast.
    texts = texts.join(asked.hint("merge"), "doc", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                raw = [hashes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([batch.column(0).slice(first, len(raw)), pa.array(raw, type=pa.binary())], names=["doc", "hashes"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, type=pa.bool_()))

    # Repeated rows of one document would repeat its pairs.
    held = texts.select("doc", "text").mapInArrow(sets, f"doc {kind}, hashes binary").dropDuplicates(["doc"])
    both = pairs.join(held.toDF("a", "left"), "a").join(held.toDF("b", "right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(check, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest key reachable) and kept (it is that key).

    Documents are linked where their sets of ``shingle`` lower-cased words have a
    Jaccard similarity of ``percent`` or more.  Null, empty and blank texts have
    no shingles and are linked with nothing.  Rows with a null key are linked
    with nothing either and are kept.  Repeated rows each get their row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    every = materialize(signatures(docs, key, text, shingle), f"{folder}/signatures")
    full = every.where("n > 0 and doc is not null")
    nodes = full.groupBy("n", "sum1", "sum2").agg(F.min("doc").alias("doc"), F.first("signature").alias("signature"))
    nodes = materialize(nodes, f"{folder}/nodes")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = materialize(likely(pairs, nodes, percent / 100 - SURE), f"{folder}/{name}-pairs")
        return materialize(confirmed(pairs, docs, key, text, shingle, percent), f"{folder}/{name}-links")

    trees = forest(nodes, folder)
    alone = trees.select("doc", F.col("doc").alias("team"), "central", "keys")
    large = regions(alone, 0, f"{folder}/crowded").where(F.col("n") > SMALL_REGION)
    crowded = large.select("doc", "at")
    roots = component_roots(linked(hub_pairs(large).distinct(), "hub"))
    # What the hubs have joined is one team, whose members need not be compared with each other.
    teamed = trees.join(roots.toDF("doc", "root"), "doc", "left").select("doc", F.coalesce("root", "doc").alias("team"), "central", "keys")
    teamed = materialize(teamed, f"{folder}/teamed")
    roots = component_roots(roots.toDF("a", "b").union(linked(team_pairs(teamed, folder), "team")))
    members = materialize(unsettled(crowded, roots), f"{folder}/unsettled")
    if not members.isEmpty():
        rest = pairs_between(members, docs, key, text, shingle, percent, folder)
        more = linked(rest, "rest")
        if not more.isEmpty():
            roots = component_roots(roots.toDF("a", "b").union(more))
    classes = nodes.select("n", "sum1", "sum2", F.col("doc").alias("node")).join(roots, "node", "left")
    classes = classes.select("n", "sum1", "sum2", F.coalesce("root", "node").alias("component_id"))
    joined = every.drop("signature").join(classes, ["n", "sum1", "sum2"], "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
    named = joined.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
    return named.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key."""
    dropped = near_duplicates(docs, key, text, **how).where("not kept").select(key)
    return docs.join(dropped, key, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4)
