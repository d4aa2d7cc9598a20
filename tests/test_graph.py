"""Quad encoding, graph rewrites and the invariants of converted graphs."""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators import graph as G
from quadmill.operators.mapping import QUAD_COLS, QUAD_SCHEMA
from quadmill.plans import lines as LN
from quadmill.plans import parties as P
from quadmill.plans.context import context
from quadmill.session import run_folder

GRAPH = "http://mu.semte.ch/graphs/business"


def quads(spark, rows):
    return spark.createDataFrame([(GRAPH, *r) for r in rows], QUAD_SCHEMA)


def test_rewrites_store_only_what_they_change(spark, small_dir):
    """Each rewrite writes its predicates to a new folder; the others stay where they are, and an emptied one is gone."""
    row = lambda s, p, o: ("g", s, p, o, "literal", "", "")
    make = lambda *rows: spark.createDataFrame(list(rows), QUAD_SCHEMA)
    held = lambda g: sorted((r.s, r.p, r.o) for r in g.all().collect())
    store = lambda rw: rw.stored(run_folder(spark, "rewrites"))
    first = context(spark, small_dir).tables(make(row("a", "p", "1"), row("a", "q", "2"), row("b", "r", "4")), "first")
    second = store(G.apply(first, make(row("a", "q", "2")), make(row("b", "q", "3")), ["q"]))
    assert held(second) == [("a", "p", "1"), ("b", "q", "3"), ("b", "r", "4")] and second.statements == 3
    assert second.folders["p"] == first.folders["p"] and second.folders["q"] != first.folders["q"]
    third = store(G.purge(second, spark.createDataFrame([("g", "b")], "g string, s string")))
    assert held(third) == [("a", "p", "1")] and set(third.folders) == {"p"}
    assert store(G.purge(third, spark.createDataFrame([("g", "c")], "g string, s string"))) is third
    assert held(first) == [("a", "p", "1"), ("a", "q", "2"), ("b", "r", "4")], "earlier graphs stay readable"


def test_rewrites_of_different_predicates_run_at_the_same_time(spark, small_dir):
    """Neither chain can pass its first step before the other one has begun."""
    row = lambda s, p, o: ("g", s, p, o, "literal", "", "")
    make = lambda *rows: spark.createDataFrame(list(rows), QUAD_SCHEMA)
    begun = threading.Barrier(2, timeout=60)
    first = context(spark, small_dir).tables(make(row("a", "p", "1"), row("a", "q", "2"), row("a", "r", "3")), "first")

    def drop(g):
        begun.wait()
        return G.apply(g, make(row("a", "q", "2")), None, ["q"])

    def replace(g):
        begun.wait()
        return G.apply(g, make(row("a", "p", "1")), make(row("a", "p", "4")), ["p"])

    add = lambda g: G.apply(g, None, make(row("b", "p", "5"), row("b", "s", "6")), ["p", "s"])
    after = G.side_by_side(first, [{"drop": drop}, {"replace": replace, "add": add}])
    assert sorted((r.s, r.p, r.o) for r in after.all().collect()) == [("a", "p", "4"), ("a", "r", "3"), ("b", "p", "5"), ("b", "s", "6")]
    assert after.statements == 4 and after.folders["r"] == first.folders["r"]


def test_a_replacement_reads_the_changed_statements_once(spark):
    held = quads(spark, [("a", "p", "1", "literal", "", ""), ("b", "p", "2", "literal", "", "")])
    one, new = held.where("s = 'a'"), quads(spark, [("a", "p", "3", "literal", "", "")])
    changed = G.apply(held, one, new.unionByName(held.where("s = 'b'")), ["p"]).changed
    assert sorted((r.s, r.o) for r in changed.collect()) == [("a", "3"), ("b", "2")]
    assert sorted((r.s, r.o) for r in G.apply(held, one, one, ["p"]).changed.collect()) == [("a", "1"), ("b", "2")]
    assert "Join" not in changed._jdf.queryExecution().executedPlan().toString()


def test_relink_flip_prune_purge(spark):
    p, q = "http://p/link", "http://p/has"
    g = quads(spark, [
        ("http://x/line1", p, "http://x/stub/1", "iri", "", ""),
        ("http://x/line2", p, "http://x/stub/2", "iri", "", ""),
        ("http://x/line3", p, "http://x/stub/1", "literal", V.XSD_STRING, ""),   # a literal: never an edge
        ("http://x/old", "http://p/x", "v", "literal", V.XSD_STRING, ""),
    ])
    cw = spark.createDataFrame([(GRAPH, "http://x/stub/1", "http://x/new/1"), (GRAPH, "http://x/stub/1", "http://x/new/1b")],
                               "g string, old string, new string")
    r = G.relink(g, p, cw)
    got = {(x.s, x.p, x.o) for x in r.graph.collect()}
    assert ("http://x/line1", p, "http://x/new/1") in got and ("http://x/line1", p, "http://x/new/1b") in got
    assert ("http://x/line1", p, "http://x/stub/1") not in got
    assert ("http://x/line2", p, "http://x/stub/2") in got and ("http://x/line3", p, "http://x/stub/1") in got
    assert r.removed.count() == 1 and r.added.count() == 2

    f = G.flip(g, p, cw.limit(1), q)
    got = {(x.s, x.p, x.o) for x in f.graph.collect()}
    assert ("http://x/new/1", q, "http://x/line1") in got and ("http://x/line1", p, "http://x/stub/1") not in got

    purged = G.purge(g, spark.createDataFrame([(GRAPH, "http://x/old")], "g string, s string"))
    assert purged.graph.count() == 3 and purged.removed.count() == 1


def test_converted_graph_invariants(spark, odd_dir):
    ctx = context(spark, odd_dir)
    for job in [LN.invoice_lines(ctx), LN.offer_lines(ctx), P.telephones(ctx), P.customers(ctx)]:
        q = job.quads
        assert q.where(" or ".join(f"{c} is null" for c in QUAD_COLS)).count() == 0, job.name
        assert q.count() == q.distinct().count(), job.name
        uuids = q.where(F.col("p") == V.MU + "uuid").groupBy("s").agg(F.countDistinct("o").alias("n"))
        assert uuids.where("n > 1").count() == 0, job.name


def test_output_does_not_depend_on_partitioning(spark, small_dir):
    ctx = context(spark, small_dir)
    a = LN.invoice_lines(ctx).quads
    ctx.t.invoice_lines = ctx.t.invoice_lines.repartition(7)
    b = LN.invoice_lines(ctx).quads
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purging_a_few_subjects_shuffles_no_statement(spark):
    held = quads(spark, [(f"s{i}", "p", "o", "iri", "", "") for i in range(6)])
    purged = G.purge(held, held.where("s in ('s1', 's4')"))
    assert "SortMergeJoin" not in plan(purged.changed) and "SortMergeJoin" not in plan(purged.removed)
    assert sorted(r.s for r in purged.changed.collect()) == ["s0", "s2", "s3", "s5"]
    assert sorted(r.s for r in purged.removed.collect()) == ["s1", "s4"]


def test_replaced_links_are_found_once(spark):
    held = quads(spark, [("a", "p", "x", "iri", "", ""), ("b", "p", "y", "iri", "", ""), ("c", "q", "x", "iri", "", "")])
    new = spark.createDataFrame([(GRAPH, "x", "z"), (GRAPH, "x", "w")], "g string, old string, new string")
    moved = G.relink(held, "p", new)
    assert plan(moved.changed).count("SortMergeJoin") == 1
    assert sorted((r.s, r.o) for r in moved.changed.collect()) == [("a", "w"), ("a", "z"), ("b", "y")]
    assert [(r.s, r.o) for r in moved.removed.collect()] == [("a", "x")] and moved.added.count() == 2
