"""Statement patterns with shared variables, as joins, and updates made from them.

A term is a variable (``?name``), an IRI or a ``Literal``.  Each pattern becomes a
filtered scan of its predicate; patterns are joined on the graph and on the
variables they share.  In a solution, every variable is a struct of ``text``,
``kind``, ``dt`` and ``lang``, so an IRI never equals a literal of the same text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators import graph as G
from quadmill.operators.mapping import QUAD_COLS


@dataclass(frozen=True)
class Literal:
    text: str
    dt: str = V.XSD_STRING
    lang: str = ""


# Subject, predicate, object.
Pattern = tuple[str, str, str | Literal]


@dataclass(frozen=True)
class Update:
    """For every match of ``where`` that meets ``condition`` (SQL over the variables), delete, then insert."""

    where: Sequence[Pattern]
    delete: Sequence[Pattern] = ()
    insert: Sequence[Pattern] = ()
    condition: str = "true"


def is_variable(term) -> bool:
    return isinstance(term, str) and term.startswith("?")


def variables(pattern: Pattern) -> list[str]:
    return list(dict.fromkeys(t[1:] for t in pattern if is_variable(t)))


def _term(text, kind="iri", dt="", lang="") -> Column:
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.struct(*[as_column(x).alias(n) for n, x in (("text", text), ("kind", kind), ("dt", dt), ("lang", lang))])


def _constant(term) -> Column:
    return _term(term.text, "literal", term.dt, term.lang) if isinstance(term, Literal) else _term(term)


def matches(quads: G.Graph, pattern: Pattern) -> DataFrame:
    """``g`` and the pattern's variables, once for every statement that fits."""
    s, p, o = pattern
    held = G.every(quads) if is_variable(p) else G.with_predicate(quads, p)
    values = {0: _term(F.col("s")), 1: _term(F.col("p")), 2: _term(F.col("o"), F.col("o_kind"), F.col("dt"), F.col("lang"))}
    if not is_variable(s):
        held = held.where(F.col("s") == s)
    if isinstance(o, Literal):
        held = held.where((F.col("o_kind") == "literal") & (F.col("o") == o.text) & (F.col("dt") == o.dt) & (F.col("lang") == o.lang))
    elif not is_variable(o):
        held = held.where((F.col("o_kind") == "iri") & (F.col("o") == o))
    columns = {}
    for place, term in enumerate(pattern):
        if is_variable(term):
            if term[1:] in columns:
                held = held.where(columns[term[1:]] == values[place])
            columns.setdefault(term[1:], values[place])
    return held.select("g", *[c.alias(name) for name, c in columns.items()]).distinct()


def solutions(quads: G.Graph, patterns: Sequence[Pattern]) -> DataFrame:
    """Every way to give the variables one value each so that all patterns are statements of one graph.

    The next pattern joined always shares a variable with those before it;
    patterns that share none would pair all their matches and are refused.
    """
    first, *rest = patterns
    out, bound = matches(quads, first), set(variables(first))
    while rest:
        pattern = next((p for p in rest if bound & set(variables(p))), None)
        if pattern is None:
            raise ValueError(f"no variable links {rest[0]} to the other patterns")
        rest.remove(pattern)
        shared = sorted(bound & set(variables(pattern)))
        out = out.join(matches(quads, pattern), ["g", *shared])
        bound |= set(variables(pattern))
    return out


def filled(found: DataFrame, templates: Sequence[Pattern]) -> DataFrame:
    """The statements that solutions make of the templates; a literal can't be a subject or predicate, so it makes none."""
    value = lambda t: F.col(t[1:]) if is_variable(t) else _constant(t)
    triples = F.array(*[F.struct(*[value(t).alias(n) for n, t in zip("spo", template)]) for template in templates])
    rows = found.select("g", F.inline(triples)).where("s.kind = 'iri' and p.kind = 'iri'")
    return rows.select("g", F.col("s.text").alias("s"), F.col("p.text").alias("p"), F.col("o.text").alias("o"),
                       F.col("o.kind").alias("o_kind"), "o.dt", "o.lang").select(*QUAD_COLS).distinct()


def rewrite(quads: G.Graph, update: Update) -> G.Rewrite:
    """The outcome of one update; all matches are found before anything changes."""
    found = solutions(quads, update.where).where(update.condition)
    removed = filled(found, update.delete) if update.delete else None
    added = filled(found, update.insert) if update.insert else None
    constant = [p for _, p, _ in (*update.delete, *update.insert)]
    return G.apply(quads, removed, added, None if any(map(is_variable, constant)) else constant)
