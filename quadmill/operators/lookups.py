"""Lookups: code lists read from the graph, name-keyed staff and party roles.

A code list becomes a two-column ``(key, iri)`` DataFrame with one row per
key (the lowest IRI wins), so a left join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators import graph as G


def codes_by_class(quads: DataFrame, cls: str, key_pred: str = V.DCT + "identifier", graph: str | None = None) -> DataFrame:
    """``(key, iri)`` for subjects of class ``cls``, keyed by ``key_pred``; lowest IRI per key."""
    keys = G.values(quads, key_pred, graph, "iri", "key").select("g", "iri", "key")
    members = G.typed(quads, cls, graph, "iri")
    return keys.join(members, ["g", "iri"], "left_semi").groupBy("key").agg(F.min("iri").alias("iri"))


def codes_by_scheme(quads: DataFrame, scheme: str, graph: str | None = None) -> DataFrame:
    """``(key, iri)`` for the concepts of one concept scheme; lowest IRI per key."""
    return _concept_keys(quads, scheme, graph).groupBy("key").agg(F.min("iri").alias("iri"))


def _concept_keys(quads: DataFrame, scheme: str, graph: str | None) -> DataFrame:
    in_scheme = G.edges(quads, V.SKOS + "inScheme", graph, "iri", "scheme").where(F.col("scheme") == scheme)
    keys = G.values(quads, V.DCT + "identifier", graph, "iri", "key").select("g", "iri", "key")
    concepts = G.typed(quads, V.SKOS + "Concept", graph, "iri")
    return keys.join(in_scheme.select("g", "iri"), ["g", "iri"], "left_semi").join(concepts, ["g", "iri"], "left_semi")


def labels_by_scheme(quads: DataFrame, scheme: str, graph: str | None = None) -> DataFrame:
    """``(key, lang, label)``: preferred label per concept key and language (lowest label of all concepts with the key)."""
    concepts = _concept_keys(quads, scheme, graph)
    labels = G.values(quads, V.SKOS + "prefLabel", graph, "iri", "label").select("iri", "label", "lang")
    return concepts.join(labels, "iri").groupBy("key", "lang").agg(F.min("label").alias("label"))


def resolve(df: DataFrame, key: Column, codes: DataFrame, out: str) -> DataFrame:
    """Left join a code list on ``key`` (compared as text) and add its IRI as ``out``.

    Code lists come from configuration, so they are small by construction and broadcast.
    """
    codes = codes.select(F.col("key").alias(f"_{out}_key"), F.col("iri").alias(out))
    df = df.withColumn(f"_{out}_key", key.cast("string"))
    return df.join(F.broadcast(codes), f"_{out}_key", "left").drop(f"_{out}_key")


def staff_by_first_name(staff: DataFrame) -> DataFrame:
    """``(first_name, staff_id, ambiguous)``: lowest staff id per exact first name.

    Names are compared exactly (case and spaces matter); a name held by
    several staff rows is flagged ambiguous.
    """
    return (
        staff.where(F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(F.min("staff_id").alias("staff_id"), (F.count(F.lit(1)) > 1).alias("ambiguous"))
    )


def party_role(docs: DataFrame, parties: DataFrame, kind: str, customer: str, position: str, out: str) -> DataFrame:
    """Add the ``data_id`` of the ``kind`` party under the document's customer at a position.

    A contact or building is addressed by (parent customer number, position).
    Each matching party gives a row; no match gives NULL.
    """
    role = parties.where(F.col("kind") == kind).select(
        F.col("parent_number").alias(f"_{out}_parent"), F.col("number").alias(f"_{out}_pos"), F.col("data_id").alias(out)
    )
    cond = (F.col(customer) == F.col(f"_{out}_parent")) & (F.col(position) == F.col(f"_{out}_pos"))
    return docs.join(role, cond, "left").drop(f"_{out}_parent", f"_{out}_pos")
