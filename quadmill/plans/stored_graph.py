"""Jobs on a stored graph: query it by patterns, update it, check its shape, and load files of other tools."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators import graph as G
from quadmill.operators import mapping as M
from quadmill.operators import patterns as P
from quadmill.operators.tables import PredicateTables, store_quads
from quadmill.session import materialize, run_folder
from quadmill.sources import turtle

CASE = V.DOSSIER + "Dossier"
IDENTIFIER, CUSTOMER, HAS_UID = V.DCT + "identifier", V.SCHEMA + "customer", V.VCARD + "hasUID"
FILE = V.SCHEMA + "DigitalDocument"

# Each case with its identifier, customer number and described files.
CASE_FILES = (
    ("?case", V.RDF_TYPE, CASE), ("?case", IDENTIFIER, "?id"), ("?case", CUSTOMER, "?customer"), ("?case", V.PART, "?file"),
    ("?customer", HAS_UID, "?uid"), ("?file", V.RDF_TYPE, FILE),
)

# Retire old cases: keep one spelling of each customer number, hand the files to the customer, delete the case.
RETIRE_CASES = (
    P.Update(
        where=(("?case", V.RDF_TYPE, CASE), ("?case", CUSTOMER, "?c"), ("?c", HAS_UID, "?a"), ("?c", HAS_UID, "?b")),
        condition=f"(a.text <> b.text or a.dt <> b.dt) and b.dt = '{V.XSD_STRING}'",
        delete=(("?c", HAS_UID, "?b"),),
    ),
    P.Update(
        where=(("?case", V.RDF_TYPE, CASE), ("?case", CUSTOMER, "?c"), ("?case", V.PART, "?f"), ("?f", V.RDF_TYPE, FILE)),
        delete=(("?case", V.PART, "?f"),),
        insert=(("?c", V.PART, "?f"),),
    ),
    P.Update(
        where=(("?case", V.RDF_TYPE, CASE), ("?case", IDENTIFIER, "?id"), ("?case", "?p", "?o")),
        condition="endswith(case.text, id.text)",
        delete=(("?case", "?p", "?o"),),
    ),
)


@dataclass(frozen=True)
class Shape:
    """How many distinct values of ``predicate`` an entity of class ``cls`` has, and of which type.

    ``value`` is a datatype, or 'iri'.
    """

    cls: str
    predicate: str
    value: str
    at_least: int = 0
    at_most: int = 1


SHAPES = (
    Shape(CASE, IDENTIFIER, V.XSD_STRING, 1), Shape(CASE, CUSTOMER, "iri"), Shape(V.VCARD + "VCard", HAS_UID, V.XSD_INTEGER, 1),
)


def stored_quads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/stored_quads.parquet").select(*M.QUAD_COLS)


def match_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Each case's described files with its customer's number; one row per distinct combination."""
    found = P.solutions(stored_quads(spark, root), CASE_FILES)
    return found.select(
        F.col("g").alias("graph"), F.col("case.text").alias("case_iri"), F.col("id.text").alias("case_id"),
        F.col("customer.text").alias("customer_iri"), F.col("uid.text").alias("uid"), F.col("uid.dt").alias("uid_type"),
        F.col("file.text").alias("file_iri"),
    ).distinct()


def run_updates(quads: DataFrame, updates: Sequence[P.Update]) -> tuple[PredicateTables, PredicateTables]:
    """The stored graph before and after the updates, which run in order, each on the result of the one before."""
    spark = quads.sparkSession
    before = graph = PredicateTables(spark, {}).replaced(quads.distinct(), run_folder(spark, "graph"))
    for update in updates:
        graph = P.rewrite(graph, update).stored(run_folder(spark, "graph-update"))
    return before, graph


def graph_update(spark: SparkSession, root: str) -> DataFrame:
    """Old cases retired, their files left with the customer: the statements deleted and inserted in all."""
    before, after = run_updates(stored_quads(spark, root), RETIRE_CASES)
    # Only predicates that an update stored anew can differ.
    preds = [p for p in before.folders.keys() | after.folders.keys() if before.folders.get(p) != after.folders.get(p)]
    signed = before.of(*preds).withColumn("n", F.lit(-1)).unionByName(after.of(*preds).withColumn("n", F.lit(1)))
    net = signed.groupBy(*M.QUAD_COLS).agg(F.sum("n").alias("n")).where("n <> 0")
    return net.select(F.when(F.col("n") < 0, "delete").otherwise("insert").alias("change"), *M.QUAD_COLS)


def broken_shapes(quads: G.Graph, shapes: Sequence[Shape]) -> DataFrame:
    """``(graph, entity, predicate, problem, found)`` for every entity that breaks a rule; repeated rows count once."""
    found = []
    for shape in shapes:
        entities = P.matches(quads, ("?e", V.RDF_TYPE, shape.cls)).select("g", F.col("e.text").alias("s"))
        right = F.col("o_kind") == "iri" if shape.value == "iri" else (F.col("o_kind") == "literal") & (F.col("dt") == shape.value)
        values = G.with_predicate(quads, shape.predicate).distinct().groupBy("g", "s").agg(
            F.count(F.lit(1)).alias("found"), F.count(F.when(~right, 1)).alias("wrong"))
        held = entities.join(values, ["g", "s"], "left").fillna(0, ["found", "wrong"])
        problems = F.array_compact(F.array(
            F.when(F.col("found") < shape.at_least, "missing"), F.when(F.col("found") > shape.at_most, "several"),
            F.when(F.col("wrong") > 0, "wrong type")))
        found.append(held.select(F.col("g").alias("graph"), F.col("s").alias("entity"), F.lit(shape.predicate).alias("predicate"),
                                 F.explode(problems).alias("problem"), "found"))
    return M.union_all(found)


def validate_graph(spark: SparkSession, root: str) -> DataFrame:
    """Cases and customer cards whose identifier, customer or number is missing, repeated or of the wrong type."""
    return broken_shapes(stored_quads(spark, root), SHAPES)


def load_turtle(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load the Turtle files under ``source`` into a statement table; one row per graph and distinct line.

    Statements are stored under ``out/quads``, lines that are none under
    ``out/unreadable``.
    """
    lines = turtle.parse(turtle.graph_lines(spark, source).distinct(), F.col("name"))
    read = materialize(lines, f"{out}/lines")
    store_quads(read.where("readable").select(*M.QUAD_COLS).distinct(), f"{out}/quads")
    read.where("not readable").select("g", "value").write.parquet(f"{out}/unreadable")
    return read.select(F.col("g").alias("graph"), F.col("value").alias("line"), "readable", *M.QUAD_COLS[1:])
