"""Mixing sources to target weights: how often each document is repeated.

Every source gets a share of the whole corpus by its weight, but never more than
a few copies of itself; what it cannot take goes to the others by weight.  The
share divided by the source's size is its repetition rate.  A document is taken
as often as the whole part of that rate says, and once more with a probability
equal to the fraction, drawn from a hash of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadmill.llm.text import read_table, words_of
from quadmill.session import materialize, run_folder

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 20
# A table of sources is sent to every task only up to this size.
BROADCAST_BYTES = 32 << 20
# Parts that a source is split into where the table of sources is larger.
SALTS = 64


def numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``place`` in code-point order from 0, null last; no task holds them all."""
    order = F.col("source").asc_nulls_last()
    cut = sources.repartitionByRange(order).withColumn("slice", F.spark_partition_id())
    cut = materialize(cut, run_folder(sources.sparkSession, "mix-sources"))
    # One row per slice, so this window stays small however many sources there are.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy("slice").orderBy(order)) - 1
    return cut.withColumn("local", local).join(offsets, "slice").select(*sources.columns, (F.col("offset") + F.col("local")).alias("place"))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size)`` with each source's ``target`` size.

    The targets add up to all sizes.  Weights go to the sources in code-point
    order, repeating.  A target stops at ``most`` times its source's size; the
    excess is shared out again by weight until none is above.  Every round costs
    one small aggregate, of which the driver sees three numbers.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    shared = numbered(sources).select("source", "source_size", weight.alias("weight"))
    shared = materialize(shared, run_folder(sources.sparkSession, "mix-weights"))
    limit = F.col("source_size") * float(most)
    total = shared.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= limit if full >= 0 else F.lit(False)
        found = shared.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight"))), F.count(F.when(above, 1))
        ).first()
        if found[2] == full or not found[1]:
            break
        level, full = (total - found[0]) / found[1], found[2]
    return shared.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def repetitions(
    docs: DataFrame, size: str, source: str = "source", key: str = "doc_id", weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES, seed: int = SEED,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: source_size, target and copies.

    ``size`` names the column of sizes, in words, tokens or bytes; null counts
    as 0.  Documents without a source form a source of their own.  Rows with
    one key share one draw, so a rerun takes the same copies.  An empty table
    gives an empty one; other columns pass through, whatever their names (an
    existing ``mix`` column is replaced).
    """
    row = F.struct(*[c for c in docs.columns if c != "mix"])
    flat = docs.select(
        row.alias("row"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
    )
    sizes = flat.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    targets = materialize(targets, run_folder(docs.sparkSession, "mix-targets"))
    bytes_sent = targets.agg(F.sum(F.coalesce(F.octet_length("of"), F.lit(0)) + 64)).first()[0] or 0
    same = F.col("source").eqNullSafe(F.col("of"))
    if bytes_sent <= BROADCAST_BYTES:
        joined = flat.join(F.broadcast(targets), same)
    else:
        # A source with a large share of the documents is spread over many tasks.
        salted = targets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = flat.join(salted, same & (F.pmod(F.col("draw"), F.lit(SALTS)) == F.col("salt")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.shiftright("draw", 8), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return joined.select("row.*", F.struct("source_size", "target", copies.alias("copies")).alias("mix"))


def mixed(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each of ``docs`` as often as ``repetitions`` says."""
    row = docs.select(F.struct("*").alias("doc"), F.col(size).alias("size"), F.col(source).alias("source"), F.col(key).alias("key"))
    copies = F.col("mix.copies").cast("int")
    return repetitions(row, "size", key="key", **options).select(F.explode(F.array_repeat("doc", copies)).alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document and of its source, the source's target, and the words that the mix takes."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    sized = materialize(sized, run_folder(spark, "mix-sizes"))
    found = repetitions(sized, "size")
    return found.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
