"""URL filters: allow and block rules joined to URLs by one sorted sweep.

A host is written back to front (``www.example.com`` becomes
``com.example.www.``), so a rule for a host covers one interval of the sorted
keys: the host itself and all its subdomains.  URLs and rules are sorted
together; sweeping through them, the last rule host opened carries the stack of
all rule hosts around it, and those that still enclose the URL apply.

The sorted rows are cut into slices that are swept side by side.  Each slice
starts with the stack that the slices before it left open.  Slices are cut by
key and row hash, so one host with a large share of the URLs spans many slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadmill.llm.text import lower_ascii, read_table
from quadmill.session import materialize, run_folder

# (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null URL or one without ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def host_key(host: Column) -> Column:
    """Labels back to front, each closed by a dot: a prefix of the key is a parent host."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    rows = F.array(*[F.struct(*map(F.lit, r)) for r in rules])
    return spark.range(1).select(F.inline(rows).alias("host", "path", "verdict"))


def nested_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host: the rules of the host and of all hosts around it."""
    rules = rules.select(
        host_key(F.col("host")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.concat("host", "path").alias("rule"),
            host_key(F.col("host")).alias("under"),
            "path",
            "verdict",
        ).alias("one"),
    )
    hosts = rules.select("key").distinct()
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")),
    )
    around = hosts.select(F.col("key").alias("inner"), F.explode(parents).alias("key"))
    return around.join(rules, "key").groupBy("inner").agg(F.collect_list("one").alias("stack"))


def apply_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with a struct column ``filter``: host, path, rule and verdict.

    A rule (host, path) fits its host and all subdomains where the URL's path
    starts with the rule's.  The longest rule wins, counting host and path
    together.  Where none fits, ``rule`` is null and the verdict is ``default``;
    that includes null URLs and an empty rule table.  Repeated rows stay, and
    other columns pass through (an existing ``filter`` column is replaced).
    """
    spark = urls.sparkSession
    host, path = url_parts(F.col(url))
    kept = [c for c in urls.columns if c != "filter"]
    row = F.struct(*kept)
    stacks = nested_stacks(rules)
    opened = stacks.select(F.col("inner").alias("key"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("salt"), "stack")
    asked = urls.select(
        host_key(host).alias("key"), F.lit(1).alias("kind"), F.xxhash64(row).alias("salt"),
        row.alias("row"), host.alias("host"), path.alias("path"),
    )
    order = ["key", "kind", "salt"]
    events = asked.unionByName(opened, allowMissingColumns=True).repartitionByRange(*order)
    events = materialize(events.withColumn("slice", F.spark_partition_id()), run_folder(spark, "url-sweep"))

    # What each slice leaves open, carried on to the slices after it: one row per slice.
    ends = events.where("kind = 0").groupBy("slice").agg(F.max_by("stack", "key").alias("left_open"))
    slices = events.select("slice").distinct().join(ends, "slice", "left")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("slice", F.last("left_open", ignorenulls=True).over(before).alias("carried"))

    sweep = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
    found = swept.join(carried, "slice", "left").withColumn("open", F.coalesce("open", "carried"))
    fits = F.filter("open", lambda r: F.col("key").startswith(r["under"]) & F.col("path").startswith(r["path"]))
    best = F.array_max(fits)
    verdict = F.struct(
        "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(default)).alias("verdict")
    )
    return found.select(*[F.col("row")[c].alias(c) for c in kept], verdict.alias("filter"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_rules(pages, rule_table(spark)).select("page_id", "filter.*")
