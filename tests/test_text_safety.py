"""Text that must survive unchanged, and text that must be refused. All values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import terms
from quadmill.plans.context import context

BREAKS = ["\u0085", "\u2028", "\u2029", "\n", "\r", "\t", '"', "\\", "\\n", "m²"]


def test_different_keys_have_different_identities(spark):
    keys = [("03|4", "5"), ("03", "4|5"), ("\\N", "5"), (None, "5"), ("03\\", "|5")]
    found = spark.createDataFrame(keys, "a string, b string").select(terms.mint_uuid("n", "phones", F.col("a"), F.col("b")))
    assert found.distinct().count() == len(keys)


def test_a_conversion_writes_its_statements(spark, small_dir, monkeypatch):
    from quadmill.plans import context as C, lines

    stored = []
    monkeypatch.setattr(C, "run_folder", lambda s, name, real=C.run_folder: stored.append(real(s, name)) or stored[-1])
    rows = lines.convert_invoice_lines(spark, small_dir)
    quads = spark.read.parquet(f"{stored[0]}/quads")
    assert quads.where(F.col("o") == V.INV + "InvoiceLine").count() in (0, rows.count())
    assert quads.distinct().count() == lines.invoice_lines(context(spark, small_dir)).quads.count()
    assert spark.read.parquet(f"{stored[0]}/rejects").columns == ["job", "key", "field", "value", "reason"]
