"""Line dedup: drop boilerplate lines that spread over many sites.

A line's spread is the number of distinct sites that hold it.  HyperLogLog
sketches per line hash are built map-side and merged by aggregation, so a line
on every page reaches the shuffle as one small sketch per task.  Lines whose
estimate lies near the threshold are counted exactly.

Documents copied to many sites make their own lines spread.  A spread line is
therefore spared where most documents that hold it consist of spread lines almost
entirely: these are copies of each other, not pages with the same boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.text import SPACES, read_table
from quadmill.session import materialize, run_folder

MIN_SITES = 10
# From this share of spread lines on, a document counts as a copy.
COPY_SHARE = 0.8
SKETCH_BITS = 12
SALTS = 32
# Five standard errors of a sketch with 2^12 registers; one site at least.
BAND = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hashes(text: Column) -> Column:
    """One 64-bit hash per line that holds more than white space."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return F.transform(lines, lambda x: F.xxhash64(x))


def only(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``rows`` whose line is among ``lines``, joined on line and salt so that a very common line spreads out."""
    salted = lines.select("line", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"))
    return rows.join(salted, ["line", "salt"], "left_semi")


def salt(text: str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(SALTS)).alias("salt")


def spread_lines(docs: DataFrame, text: str, site: str, min_sites: int) -> DataFrame:
    """Hashes (column ``line``) of the lines found on ``min_sites`` sites or more."""
    lines = docs.select(
        F.col(site).cast("string").alias("site"), salt(text), F.explode(line_hashes(F.col(text))).alias("line")
    )
    estimated = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    margin = max(1.0, BAND * min_sites)
    wide = estimated.where(F.col("sites") >= min_sites - margin)
    sure = wide.where(F.col("sites") > min_sites + margin).select("line")
    near = wide.where(F.col("sites") <= min_sites + margin).select("line")
    pairs = only(lines, near).select("line", "site").distinct()
    exact = pairs.groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return sure.unionByName(exact.select("line"))


def boilerplate(docs: DataFrame, key: str, text: str, site: str, min_sites: int, copy_share: float) -> DataFrame:
    """``(doc, lines)``: hashes of the boilerplate lines of each document that has some."""
    spread = spread_lines(docs, text, site, min_sites)
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    sized = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    held = docs.select(F.col(key).alias("doc"), salt(text), F.length(text).alias("total"), F.explode(sized).alias("l"))
    found = only(held.select("doc", "salt", "total", "l.line", "l.size"), spread)
    found = materialize(found, run_folder(docs.sparkSession, "spread-lines"))
    copied = found.groupBy("doc").agg(
        (F.sum("size") >= copy_share * F.max("total")).alias("copy"), F.collect_set(F.struct("line", "salt")).alias("lines"))
    held_by = copied.select("copy", F.explode("lines").alias("l")).groupBy("l.line").agg(F.avg(F.col("copy").cast("int")).alias("copies"))
    return only(found, held_by.where("copies <= 0.5")).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_spread_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    copy_share: float = COPY_SHARE,
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and a struct column ``lines``: n_lines, n_spread, n_removed.

    Boilerplate is a line found on ``min_sites`` sites or more, unless most
    documents that hold it are copies of each other: such lines make up
    ``copy_share`` or more of their characters.  A text of nothing but boilerplate
    stays as it is.  Lines of white space only are never removed.  Null and empty
    texts stay unchanged; a null site counts as no site.  Rows that share a key
    are treated as one document when copies are told from pages, and rows with a
    null key likewise.
    """
    marked = boilerplate(docs, key, text, site, min_sites, copy_share).toDF("marked", "spread")
    kept = [c for c in docs.columns if c != "lines"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(key).alias("doc"))
    joined = rows.join(marked, F.col("doc").eqNullSafe(F.col("marked")), "left")
    old = F.col("row")[text]
    lines = F.split(old, "\n")
    stays = F.filter(lines, lambda x: ~F.array_contains("spread", F.xxhash64(x)))
    split = joined.withColumn("rest", F.when(F.col("spread").isNotNull(), F.array_join(stays, "\n")))
    whole = F.col("rest").isNull() | (F.length(F.translate("rest", SPACES, "")) == 0)
    n_spread = F.when(F.col("spread").isNull(), 0).otherwise(F.size(lines) - F.size(stays))
    new = F.when(whole, old).otherwise(F.col("rest"))
    counts = F.struct(
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        n_spread.cast("long").alias("n_spread"),
        F.when(whole, 0).otherwise(n_spread).cast("long").alias("n_removed"),
    )
    return split.select(*[(new if c == text else F.col("row")[c]).alias(c) for c in kept], counts.alias("lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its line counts and the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_spread_lines(docs).select("doc_id", "lines.*", "text")
