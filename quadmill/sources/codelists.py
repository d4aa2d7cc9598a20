"""The code-list graph: VAT rates, countries, languages, ways of entry and honorifics.

The legacy export carries code ids only; the graph of concepts they point to
is configuration.  ``public_graph`` builds it from a ``MigrationConfig`` so
lookups (``operators.lookups``) always resolve codes through the graph, as
they would against a graph loaded from elsewhere.  Its size is bounded by
the configured lists, so lookups may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators.mapping import QUAD_COLS


def _rows(cfg: V.MigrationConfig) -> list[tuple]:
    rows: list[tuple] = []

    def node(resource: str, ident: int, cls: str, scheme: str | None = None) -> str:
        s = f"{cfg.base}/{resource}/{resource}-{ident}"
        rows.append((cfg.public_graph, s, V.RDF_TYPE, cls, "iri", "", ""))
        rows.append((cfg.public_graph, s, V.DCT + "identifier", str(ident), "literal", V.XSD_STRING, ""))
        if scheme is not None:
            rows.append((cfg.public_graph, s, V.SKOS + "inScheme", cfg.concept(scheme), "iri", "", ""))
        return s

    for i in cfg.vat_rate_ids:
        node("vat-rates", i, cfg.pricing + "VatRate")
    for i in cfg.country_ids:
        node("countries", i, V.SCHEMA + "Country")
    for i in cfg.language_ids:
        node("languages", i, V.SCHEMA + "Language")
    for i in cfg.way_of_entry_ids:
        node("ways-of-entry", i, V.SKOS + "Concept", "scheme_way_of_entry")
    for i, labels in sorted(cfg.honorifics.items()):
        s = node("honorifics", i, V.SKOS + "Concept", "scheme_honorific")
        for tag, label in sorted(labels.items()):
            rows.append((cfg.public_graph, s, V.SKOS + "prefLabel", label, "literal", V.RDF_LANGSTRING, tag))
    return rows


def public_graph(spark: SparkSession, cfg: V.MigrationConfig) -> DataFrame:
    """Quads of the configured code lists in ``cfg.public_graph``.

    The rows are literals of the plan (one ``inline`` over a one-row range),
    so the graph is built inside the JVM with no Python worker and no file.
    """
    structs = [F.struct(*[F.lit(v).alias(c) for v, c in zip(row, QUAD_COLS)]) for row in _rows(cfg)]
    return spark.range(1).select(F.inline(F.array(*structs))).select(*QUAD_COLS)
