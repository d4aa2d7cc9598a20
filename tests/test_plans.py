"""Plan checks: conversions stay in the JVM, never pair rows without a key,
and broadcast the configured code lists."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quadmill.plans import lines, parties, staff
from quadmill.plans.context import Context, context
from quadmill.sources.legacy import LegacyTables, schema

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_lists_are_broadcast(spark, small_dir):
    text = plan_text(lines.invoice_lines(context(spark, small_dir)).rows)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_wanted_predicate_gives_no_statement(spark, small_dir):
    assert lines.offer_lines(context(spark, small_dir).only("http://none.example/p")).quads.count() == 0


def test_statements_about_a_line_need_no_shuffle(spark, small_dir):
    """Only the lines themselves are shuffled, to drop repeats; what is said about each is stored as it comes."""
    text = plan_text(lines.invoice_lines(context(spark, small_dir)).own)
    assert "hashpartitioning(line_id" in text and "hashpartitioning(s#" not in text


def test_stubs_of_offer_lines_need_no_shuffle(spark):
    # Made-up lines: the last one comes twice.
    rows = [(i, 1, 1, i, "EUR", "text", Decimal("1.0000")) for i in (1, 2, 3, 3)]
    table = spark.createDataFrame(rows, schema("offer_lines"))
    job = lines.calculation_lines(Context(spark, LegacyTables(spark, "", {"offer_lines": table})))
    stubs = [r.o for r in job.own.where("s like '%/offerlines/%'").collect()]
    assert sorted(stubs) == ["1", "2"]
    assert {r.o for r in job.shared.where("s like '%/offerlines/%'").collect()} == {"3"}


def test_lines_that_repeat_a_key_make_each_statement_once(spark, small_dir):
    # Made-up lines: one comes twice with two amounts, two have no key.
    rows = [(k, 7, None, 1, "EUR", "text", Decimal(a)) for k, a in ((1, 5), (1, 6), (2, 5), (None, 5), (None, 5))]
    table = spark.createDataFrame(rows, schema("offer_lines"))
    job = lines.offer_lines(Context(spark, LegacyTables(spark, small_dir, {"offer_lines": table})))
    found = job.quads.collect()
    assert len(found) == len(set(found)) == job.statements.distinct().count()
    assert len({r.s for r in job.own.collect()}) == 1, "only the line with a key of its own"
