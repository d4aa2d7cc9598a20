"""Patterns, updates and parsed lines against plain Python. All statements are made up for the tests."""

from __future__ import annotations

import random

import pytest

from quadmill import config as V
from quadmill.operators import patterns as P
from quadmill.operators.mapping import QUAD_SCHEMA
from quadmill.plans import stored_graph


def made_up(n=160):
    """Links and numbers between a few nodes of two graphs; some literals read like IRIs."""
    rng = random.Random(2)
    rows = []
    for _ in range(n):
        o = rng.choice([(f"n{rng.randrange(8)}", "iri", ""), (f"n{rng.randrange(8)}", "literal", V.XSD_STRING), ("5", "literal", V.XSD_INTEGER)])
        rows.append((rng.choice(["g1", "g2"]), f"n{rng.randrange(8)}", rng.choice(["p", "q", "r"]), *o, ""))
    return rows


def brute(rows, patterns):
    """All bindings, one pattern after another, over a set of statements."""
    found = [({}, None)]
    for pattern in patterns:
        new = []
        for bound, graph in found:
            for g, s, p, o, kind, dt, lang in set(rows):
                values = [(s, "iri", "", ""), (p, "iri", "", ""), (o, kind, dt, lang)]
                b = dict(bound)
                fits = graph in (None, g)
                for term, value in zip(pattern, values):
                    fits = fits and (b.setdefault(term, value) == value if P.is_variable(term) else value == (term, "iri", "", ""))
                if fits:
                    new.append((b, g))
        found = new
    return {(g, *[v for _, v in sorted(b.items())]) for b, g in found}


@pytest.mark.parametrize("patterns", [
    (("?a", "p", "?b"), ("?a", "q", "?c"), ("?a", "r", "?d")),  # a star
    (("?a", "p", "?b"), ("?c", "r", "?d"), ("?b", "q", "?c")),  # a path, its middle named last
    (("?a", "p", "?a"), ("?a", "?x", "n3")),
], ids=["star", "path", "repeated variable"])
def test_solutions_equal_brute_force(spark, patterns):
    rows = made_up()
    found = P.solutions(spark.createDataFrame(rows, QUAD_SCHEMA), patterns)
    names = sorted(c for c in found.columns if c != "g")
    got = found.select("g", *names).collect()
    assert {(r.g, *[tuple(r[n]) for n in names]) for r in got} == brute(rows, patterns)
    assert len(got) == len(set(got))


def test_patterns_without_a_shared_variable_are_refused(spark):
    with pytest.raises(ValueError, match="no variable links"):
        P.solutions(spark.createDataFrame(made_up(), QUAD_SCHEMA), (("?a", "p", "?b"), ("?c", "q", "?d")))


def test_updates_run_in_order(spark):
    rows = made_up()
    updates = (
        P.Update(where=(("?a", "p", "?b"), ("?b", "q", "?c")), delete=(("?a", "p", "?b"),), insert=(("?c", "r", "?a"),)),
        P.Update(where=(("?a", "r", "n1"), ("?a", "?x", "?y")), condition="a.text <> 'n2'", delete=(("?a", "?x", "?y"),)),
    )
    held = set(rows)
    found = {(g, a, b, c) for g, a, b, c in brute(held, updates[0].where)}
    held -= {(g, a[0], "p", *b) for g, a, b, c in found}
    held |= {(g, c[0], "r", *a) for g, a, b, c in found if c[1] == "iri"}
    gone = {(g, a[0], x[0], *y) for g, a, x, y in brute(held, updates[1].where) if a[0] != "n2"}
    _, after = stored_graph.run_updates(spark.createDataFrame(rows, QUAD_SCHEMA), updates)
    assert {tuple(r) for r in after.all().collect()} == held - gone


LINES = {
    '<a> <b> "x\\u00e9\\U0001F600 \\"q\\" \\\\u0041 \\t." .': ("a", "b", 'xé😀 "q" \\u0041 \t.', "literal", V.XSD_STRING, ""),
    '<a> <b> "x"@nl-BE . # note': ("a", "b", "x", "literal", V.RDF_LANGSTRING, "nl-BE"),
    "<a><b><c>.": ("a", "b", "c", "iri", "", ""),
    "_:b1 <p> _:c.d .": ("_:b1", "p", "_:c.d", "iri", "", ""),
    '<a> <b> "5"^^<http://i\\u0020> .': ("a", "b", "5", "literal", "http://i ", ""),
    '<a> <b> "" .': ("a", "b", "", "literal", V.XSD_STRING, ""),
    '<a> <b> "x\\q" .': None, '<a> <b> "x" y" .': None, '<a> <b> "x': None, "<a b> <b> <c> .": None, '<a> <b> "\\uD800" .': None,
    '"a" <b> <c> .': None, "<a> _:b <c> .": None, '<a> <b> "x"@9 .': None, "<a> <b> <c>": None,
}
