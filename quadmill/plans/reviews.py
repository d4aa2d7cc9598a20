"""Reports for reviewing the legacy data around a migration: case trails, near-miss codes and printed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import cleaning as C
from quadmill.operators import mapping as M
from quadmill.operators import patterns as P
from quadmill.operators.components import component_roots
from quadmill.plans.context import context
from quadmill.plans.stored_graph import stored_quads

# Known codes per field; names of staff are known values of the fields in ``NAME_FIELDS``.
KNOWN_CODES = {
    ("offers", "offer_currency"): ["EUR"], ("offers", "order_currency"): ["EUR"], ("invoices", "currency"): ["EUR"],
    ("invoice_extras", "unit_code"): list(V.PRODUCT_UNITS), ("parties", "kind"): ["KLA", "CON", "GEB"],
}
NAME_FIELDS = (("requests", "visitor"), ("requests", "clerk"), ("invoices", "worked_by"))
# Letter case and trailing spaces make no difference.
LOOSE = "UTF8_LCASE_RTRIM"

PUBLIC_GRAPH = "http://crm.example/graphs/public"
HONORIFICS = "http://crm.example/concept-schemes/honorifics"


def case_trails(spark: SparkSession, root: str) -> DataFrame:
    """Cases that led to one another, over any number of steps: each with the lowest identifier of its trail."""
    t = context(spark, root).t
    name = lambda prefix, c: F.concat(F.lit(prefix), F.col(c).cast("string"))
    requests = t.requests.select("request_id", "origin_intervention_id", name("AD-", "request_id").alias("a"))
    repairs = t.interventions.select("intervention_id", "origin_order_id", name("IR-", "intervention_id").alias("b"))
    orders = t.offers.where("ordered and offer_currency = 'EUR'").select("offer_id", "request_id")
    from_repair = requests.join(repairs, F.col("origin_intervention_id") == F.col("intervention_id")).select("a", "b")
    from_order = repairs.join(orders, F.col("origin_order_id") == F.col("offer_id")).join(requests, "request_id").select("a", "b")
    roots = component_roots(from_repair.union(from_order).distinct())
    cases = requests.select(F.col("a").alias("node")).union(repairs.select("b"))
    trails = cases.join(roots, "node", "left").select(F.col("node").alias("case_identifier"), F.coalesce("root", "node").alias("trail"))
    return trails.join(trails.groupBy("trail").agg(F.count(F.lit(1)).alias("cases")), "trail").select("case_identifier", "trail", "cases")


def loose_matches(spark: SparkSession, root: str) -> DataFrame:
    """Codes and names that equal a known value only if letter case and trailing spaces are ignored."""
    t = context(spark, root).t
    label = lambda place: F.lit(".".join(place)).alias("field")
    values, known = [], []
    for place in (*KNOWN_CODES, *NAME_FIELDS):
        table, c = getattr(t, place[0]), place[1]
        value = F.explode(c) if dict(table.dtypes)[c].startswith("array") else F.col(c)
        values.append(table.select(label(place), value.alias("value")))
        codes = spark.range(1).select(F.explode(F.array(*map(F.lit, KNOWN_CODES[place])))) if place in KNOWN_CODES else t.staff.select("first_name")
        known.append(codes.toDF("known").where("known is not null").distinct().select(label(place), "known"))
    used = M.union_all(values).where("value is not null").groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    loose = lambda c: F.collate(F.col(c), LOOSE)
    # Equal under the collation: one row per loosely equal known value, gathered in code-point order.
    groups = M.union_all(known).groupBy("field", loose("known").alias("loose")).agg(F.array_sort(F.collect_set("known")).alias("matches"))
    found = used.withColumn("loose", loose("value")).join(groups, ["field", "loose"])
    return found.where(~F.array_contains("matches", F.col("value"))).select("field", "value", "matches", "occurrences")


def honorific_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(_id, language, honorific)`` from the stored code lists: the lowest label of any concept with that id."""
    concepts = P.solutions(stored_quads(spark, root).where(F.col("g") == PUBLIC_GRAPH), (
        ("?c", V.SKOS + "inScheme", HONORIFICS), ("?c", V.RDF_TYPE, V.SKOS + "Concept"), ("?c", V.DCT + "identifier", "?id"),
        ("?c", V.SKOS + "prefLabel", "?label"),
    ))
    return concepts.groupBy(F.col("id.text").alias("_id"), F.col("label.lang").alias("language")).agg(
        F.min("label.text").alias("honorific"))


def codelist_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label of each honorific in each language that parties use, with their number; NULL where the code lists have none."""
    used = context(spark, root).t.parties.where(F.col("honorific_id").isNotNull()).groupBy(
        "honorific_id", C.language_tag(F.col("language_id")).alias("language")).agg(F.count("*").alias("parties"))
    used = used.withColumn("_id", F.col("honorific_id").cast("string"))
    return used.join(honorific_labels(spark, root), ["_id", "language"], "left").select(
        "honorific_id", F.col("language").alias("lang"), F.col("honorific").alias("label"), "parties")


def printed_names(spark: SparkSession, root: str) -> DataFrame:
    """Every party under its full name, with the honorific in its own language."""
    parties = context(spark, root).t.parties.select(
        "data_id", C.language_tag(F.col("language_id")).alias("language"), F.col("honorific_id").cast("string").alias("_id"),
        "prefix", "name", "suffix", F.coalesce("print_before", F.lit(False)).alias("_first"))
    named = parties.join(honorific_labels(spark, root), ["_id", "language"], "left")
    before, after = F.when(F.col("_first"), F.col("honorific")), F.when(~F.col("_first"), F.col("honorific"))
    return named.select("data_id", "language", "honorific", F.concat_ws(" ", before, "prefix", "name", "suffix", after).alias("full_name"))
