"""Graph operators over quad DataFrames: pattern access, delete, insert and the
rewrite shapes used by the link migrations.

A quad DataFrame has the seven non-null string columns of ``QUAD_COLS``.
Every operator is a join or anti-join on plain string equality, so Catalyst
plans them as ordinary shuffles or broadcasts; predicate filters come first
so a graph stored partitioned by predicate only reads what a rewrite touches.

Rewrite shapes:

- relink: replace ``(x, p, old)`` by ``(x, p, new)``;
- flip: replace ``(x, p, old)`` by ``(new, q, x)``;
- prune: delete matched statements; purge: delete all statements of subjects;
- derive: insert only; correct: replace a literal by an aggregate.

Edges without a crosswalk match stay; several matches give several edges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators.mapping import QUAD_COLS, distinct
from quadmill.operators.tables import PredicateTables, joined
from quadmill.session import at_once, materialize, run_folder

# Every operator takes a graph in either form.
Graph = DataFrame | PredicateTables


@dataclass
class Rewrite:
    """Outcome of one rewrite: what it removed and added, and the new statements of the predicates it touched.

    ``changed`` holds all statements of ``preds`` after the rewrite, or the
    whole graph where ``preds`` is None; every other statement is the input's.
    """

    before: Graph
    removed: DataFrame
    added: DataFrame
    preds: list[str] | None
    changed: DataFrame

    @property
    def graph(self) -> DataFrame:
        if self.preds is None:
            return self.changed
        if isinstance(self.before, PredicateTables):
            return self.before.without(self.preds).unionByName(self.changed)
        return self.before.where(~F.col("p").isin(*self.preds)).unionByName(self.changed)

    def stored(self, path: str) -> PredicateTables:
        """The rewritten graph, of which only the changed predicates are written."""
        if self.preds is not None:
            return self.before.replaced(self.changed, path, self.preds)
        preds = [r.p for r in self.removed.select("p").union(self.added.select("p")).distinct().collect()]
        return self.before.replaced(self.changed.where(F.col("p").isin(preds)), path, preds) if preds else self.before


def chained(graph: PredicateTables, steps: dict[str, Callable]) -> PredicateTables:
    """The graph after named rewrites in order, each stored before the next reads it."""
    for name, step in steps.items():
        graph = step(graph).stored(run_folder(graph.spark, name))
    return graph


def side_by_side(graph: PredicateTables, chains: list[dict[str, Callable]]) -> PredicateTables:
    """The graph after several chains of rewrites that run at the same time.

    No chain may change a predicate that another one reads or changes.
    """
    return joined(graph, at_once(graph.spark, [partial(chained, graph, steps) for steps in chains]))


def _of(quads: Graph, preds: list[str]) -> DataFrame:
    return quads.of(*preds) if isinstance(quads, PredicateTables) else quads.where(F.col("p").isin(*preds))


def every(quads: Graph) -> DataFrame:
    """All statements."""
    return quads.all() if isinstance(quads, PredicateTables) else quads


def with_predicate(quads: Graph, p: str, graph: str | None = None) -> DataFrame:
    out = _of(quads, [p])
    if graph is not None:
        out = out.where(F.col("g") == graph)
    return out


def edges(quads: Graph, p: str, graph: str | None = None, s: str = "s", o: str = "o") -> DataFrame:
    """``(g, s, o)`` of the IRI-valued statements with predicate ``p``."""
    q = with_predicate(quads, p, graph).where(F.col("o_kind") == "iri")
    return q.select("g", F.col("s").alias(s), F.col("o").alias(o))


def values(quads: Graph, p: str, graph: str | None = None, s: str = "s", o: str = "o") -> DataFrame:
    """``(g, s, o, dt, lang)`` of the literal statements with predicate ``p``."""
    q = with_predicate(quads, p, graph).where(F.col("o_kind") == "literal")
    return q.select("g", F.col("s").alias(s), F.col("o").alias(o), "dt", "lang")


def typed(quads: Graph, cls: str, graph: str | None = None, s: str = "s") -> DataFrame:
    """``(g, s)`` of the subjects typed ``cls``."""
    q = with_predicate(quads, V.RDF_TYPE, graph).where(F.col("o") == cls)
    return q.select("g", F.col("s").alias(s)).distinct()


def identifiers(quads: Graph, graph: str | None = None, s: str = "s", o: str = "id") -> DataFrame:
    """``(g, s, id)`` of the ``dct:identifier`` values."""
    return values(quads, V.DCT + "identifier", graph, s, o).select("g", s, o)


def delete(quads: DataFrame, removed: DataFrame) -> DataFrame:
    """Quads minus the given statements (all seven columns must match)."""
    return quads.join(removed.select(*QUAD_COLS).distinct(), QUAD_COLS, "left_anti")


def insert(quads: DataFrame, added: DataFrame) -> DataFrame:
    return distinct(quads.unionByName(added.select(*QUAD_COLS)))


def exchange(quads: DataFrame, changes: DataFrame) -> DataFrame:
    """Quads after ``changes``: statements with ``_gone`` where they go and ``_new`` where they are added.

    Found in one pass over both.  A subject may have any number of links, so its statements are spread by object.
    """
    marked = quads.select(*QUAD_COLS, F.lit(False).alias("_gone"), F.lit(False).alias("_new")).unionByName(changes)
    found = marked.repartition("s", "o").groupBy(*QUAD_COLS).agg(F.max("_gone").alias("_gone"), F.max("_new").alias("_new"))
    return found.where(F.col("_new") | ~F.col("_gone")).select(*QUAD_COLS)


def _marked(statement: list, gone: bool) -> list:
    return [*statement, F.lit(gone).alias("_gone"), F.lit(not gone).alias("_new")]


def replace(quads: Graph, hits: DataFrame, old: list, new: list, preds: list[str]) -> Rewrite:
    """Replace the statement ``old`` by ``new`` for every row of ``hits``, which is evaluated once for both."""
    preds = sorted(set(preds))
    both = F.array(F.struct(*_marked(old, True)), F.struct(*_marked(new, False)))
    changed = exchange(_of(quads, preds), hits.select(F.inline(both)))
    return Rewrite(quads, hits.select(*old).distinct(), hits.select(*new).distinct(), preds, changed)


def apply(quads: Graph, removed: DataFrame | None, added: DataFrame | None, preds: list[str] | None) -> Rewrite:
    """Delete, then insert: the next rewrite sees both.

    ``preds`` lists every predicate the removed and added statements can have.
    Statements with other predicates pass through untouched, so only the touched
    predicates are shuffled for the anti-join and the de-duplication.  None
    stands for any predicate.
    """
    preds = None if preds is None else sorted(set(preds))
    changed = touched = every(quads) if preds is None else _of(quads, preds)
    removed = None if removed is None else removed.select(*QUAD_COLS).distinct()
    added = None if added is None else added.select(*QUAD_COLS).distinct()
    if removed is not None and added is not None:
        changed = exchange(touched, removed.select(*_marked(QUAD_COLS, True)).unionByName(added.select(*_marked(QUAD_COLS, False))))
    elif removed is not None:
        changed = delete(touched, removed)
    elif added is not None:
        changed = insert(touched, added)
    none = touched.limit(0)
    return Rewrite(quads, none if removed is None else removed, none if added is None else added, preds, changed)


def iri_quad(g, s, p, o) -> list:
    """Columns of an IRI-valued quad, for building inserts."""
    return [
        F.col(g).alias("g") if isinstance(g, str) else g.alias("g"),
        F.col(s).alias("s") if isinstance(s, str) else s.alias("s"),
        F.lit(p).alias("p"),
        F.col(o).alias("o") if isinstance(o, str) else o.alias("o"),
        F.lit("iri").alias("o_kind"),
        F.lit("").alias("dt"),
        F.lit("").alias("lang"),
    ]


def relink(quads: Graph, p: str, crosswalk: DataFrame, graph: str | None = None, new_p: str | None = None) -> Rewrite:
    """Replace ``(x, p, old)`` by ``(x, new_p or p, new)`` for every ``(g, old, new)`` row."""
    hits = edges(quads, p, graph, "x", "old").join(crosswalk.select("g", "old", "new").distinct(), ["g", "old"])
    return replace(quads, hits, iri_quad("g", "x", p, "old"), iri_quad("g", "x", new_p or p, "new"), [p, new_p or p])


def flip(quads: Graph, p: str, crosswalk: DataFrame, q: str, graph: str | None = None) -> Rewrite:
    """Replace ``(x, p, old)`` by ``(new, q, x)`` for every ``(g, old, new)`` row."""
    hits = edges(quads, p, graph, "x", "old").join(crosswalk.select("g", "old", "new").distinct(), ["g", "old"])
    return replace(quads, hits, iri_quad("g", "x", p, "old"), iri_quad("g", "new", q, "x"), [p, q])


def prune(quads: Graph, removed: DataFrame, preds: list[str]) -> Rewrite:
    return apply(quads, removed, None, preds)


def purge(quads: Graph, subjects: DataFrame) -> Rewrite:
    """Delete every statement whose ``(g, s)`` is listed.

    The list is stored first: where it is short, its known size spares the graph a shuffle.
    """
    subjects = materialize(subjects.select("g", "s").distinct(), run_folder(subjects.sparkSession, "purged-subjects"))
    held = every(quads)
    removed = held.join(subjects, ["g", "s"], "left_semi").select(*QUAD_COLS)
    return Rewrite(quads, removed, held.limit(0), None, held.join(subjects, ["g", "s"], "left_anti").select(*QUAD_COLS))


def derive(quads: Graph, added: DataFrame, preds: list[str]) -> Rewrite:
    return apply(quads, None, added, preds)


def stub_crosswalk(
    quads: Graph, cfg: V.MigrationConfig, resource: str, cls: str, graph: str | None = None
) -> DataFrame:
    """``(g, old, new)``: stub ``{base}/{resource}/{id}`` -> entity of class ``cls`` with that identifier.

    The old side is built from the entity's identifier and the stub prefix,
    the new side is restricted by class, so equal identifiers of other kinds
    of entity never match.
    """
    ids = identifiers(quads, graph)
    prefix = cfg.iri(resource)
    entities = typed(quads, cls, graph).join(ids, ["g", "s"])
    out = entities.select("g", F.concat(F.lit(prefix), F.col("id")).alias("old"), F.col("s").alias("new"), "id")
    return out.where(F.col("old") != F.col("new"))


def graph_counts(quads: DataFrame) -> DataFrame:
    return quads.groupBy("g").count()
