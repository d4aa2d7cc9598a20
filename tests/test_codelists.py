"""Code lists read from the graphs, checked against the configuration and a
brute-force lookup over the staff table."""

from __future__ import annotations

import os

from quadmill import config as V
from quadmill.operators import lookups
from quadmill.operators.mapping import QUAD_SCHEMA
from quadmill.plans import staff


def test_code_lists_are_unique_per_key_and_match_configuration(spark, small_dir):
    rows = staff.codelist_by_class(spark, small_dir).collect()
    keys = [(r["codelist"], r["key"]) for r in rows]
    assert len(keys) == len(set(keys))
    cfg = V.MigrationConfig()
    by_list = {}
    for r in rows:
        by_list.setdefault(r["codelist"], set()).add(r["key"])
    assert by_list["vat_rate"] == {str(i) for i in cfg.vat_rate_ids}
    assert by_list["country"] == {str(i) for i in cfg.country_ids}
    assert by_list["language"] == {str(i) for i in cfg.language_ids}
    assert by_list["way_of_entry"] == {str(i) for i in cfg.way_of_entry_ids}


def test_employees_resolve_to_the_lowest_staff_id_per_exact_first_name(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "staff.parquet")).collect()
    lowest: dict[str, int] = {}
    for r in table:
        name = r["first_name"] if r["first_name"] is not None else ""
        lowest[name] = min(lowest.get(name, r["staff_id"]), r["staff_id"])
    got = {r["key"]: r["staff_id"] for r in staff.codelist_by_class(spark, small_dir).collect()
           if r["codelist"] == "employee"}
    assert got == lowest


def test_labels_come_from_every_concept_with_the_id(spark):
    scheme, rows = "http://x.example/scheme", []
    for s, lang in (("http://x.example/a", "nl"), ("http://x.example/b", "fr")):
        rows += [("g", s, V.RDF_TYPE, V.SKOS + "Concept", "iri", "", ""), ("g", s, V.SKOS + "inScheme", scheme, "iri", "", ""),
                 ("g", s, V.DCT + "identifier", "7", "literal", V.XSD_STRING, ""),
                 ("g", s, V.SKOS + "prefLabel", f"label {lang}", "literal", V.RDF_LANGSTRING, lang)]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    assert {tuple(r) for r in lookups.labels_by_scheme(quads, scheme).collect()} == {("7", "nl", "label nl"), ("7", "fr", "label fr")}
    assert [tuple(r) for r in lookups.codes_by_scheme(quads, scheme).collect()] == [("7", "http://x.example/a")]
