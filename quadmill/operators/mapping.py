"""Row-to-graph mapping: fan each source row out into typed quads.

A mapping is a list of ``Triple`` templates over the columns of one DataFrame.
``to_quads`` turns the whole list into one ``inline(array(struct ...))``
generator, so an entity family of any width costs one projection and no
unions.  A template whose subject or object evaluates to NULL emits nothing,
which is how optional statements are expressed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmill import config as V
from quadmill.functions import terms

QUAD_COLS = ["g", "s", "p", "o", "o_kind", "dt", "lang"]

QUAD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), False) for c in QUAD_COLS])


@dataclass(frozen=True)
class Triple:
    s: Column
    p: str
    o: Column
    kind: str = "literal"
    dt: str = V.XSD_STRING
    lang: Column | None = None


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guard(cond: Column, value) -> Column:
    """Value where the condition holds, else NULL (the statement is omitted)."""
    return F.when(cond, _c(value))


def a(s, cls: str) -> Triple:
    return Triple(_c(s), V.RDF_TYPE, F.lit(cls), "iri", "")


def iri(s, p: str, o) -> Triple:
    return Triple(_c(s), p, _c(o), "iri", "")


def const_iri(s, p: str, o: str) -> Triple:
    return Triple(_c(s), p, F.lit(o), "iri", "")


def string(s, p: str, o) -> Triple:
    return Triple(_c(s), p, _c(o).cast("string"))


def integer(s, p: str, o) -> Triple:
    return Triple(_c(s), p, terms.int_text(_c(o)), dt=V.XSD_INTEGER)


def decimal(s, p: str, o) -> Triple:
    return Triple(_c(s), p, terms.decimal_text(_c(o)), dt=V.XSD_DECIMAL)


def date(s, p: str, o) -> Triple:
    return Triple(_c(s), p, terms.date_text(_c(o)), dt=V.XSD_DATE)


def datetime(s, p: str, o) -> Triple:
    return Triple(_c(s), p, terms.datetime_text(_c(o)), dt=V.XSD_DATETIME)


def boolean(s, p: str, o, null_as_false: bool = True) -> Triple:
    return Triple(_c(s), p, terms.bool_text(_c(o), null_as_false), dt=V.BOOLEAN_DT)


def lang_string(s, p: str, o, lang) -> Triple:
    return Triple(_c(s), p, _c(o), dt=V.RDF_LANGSTRING, lang=_c(lang))


def to_quads(df: DataFrame, graph: str, triples: list[Triple], keep: Sequence[str] = ()) -> DataFrame:
    """Emit every template for every row of ``df`` as quads in ``graph``, followed by the row's ``keep`` columns.

    Statements with a NULL subject or object are dropped; duplicates are
    kept (call ``distinct`` once per job, after all families are unioned).
    Without templates there are no statements.
    """
    if not triples:
        return df.where(F.lit(False)).select(*[F.lit("").alias(c) for c in QUAD_COLS], *keep)
    structs = [
        F.struct(
            t.s.alias("s"),
            F.lit(t.p).alias("p"),
            t.o.alias("o"),
            F.lit(t.kind).alias("o_kind"),
            F.lit(t.dt).alias("dt"),
            (t.lang if t.lang is not None else F.lit("")).alias("lang"),
        )
        for t in triples
    ]
    out = df.select(*keep, F.inline(F.array(*structs)))
    out = out.where(F.col("s").isNotNull() & F.col("o").isNotNull())
    return out.select(
        F.lit(graph).alias("g"), "s", "p", "o", "o_kind", "dt", F.coalesce("lang", F.lit("")).alias("lang"), *keep
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union quad frames by name without de-duplicating."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Statements shrink to a twentieth in a shuffle, so its size says little about the memory that they take in a task.
ROWS_PER_TASK = 100_000


def by_subject(quads: DataFrame, rows: int | None = None) -> DataFrame:
    """Bring the statements of each subject together on one task.

    Subjects are long identifiers: side by side they take a fraction of the
    space in shuffles and files that they take when scattered.  What groups or
    joins by subject and more afterwards needs no further shuffle.

    ``rows`` is the number of source rows that make the statements.  Where it is
    given, the number of tasks grows with it and the memory of each does not.
    """
    return quads.repartition("s") if rows is None else quads.repartition(1 + rows // ROWS_PER_TASK, "s")


def distinct(quads: DataFrame, rows: int | None = None) -> DataFrame:
    """Every statement once."""
    return by_subject(quads, rows).distinct()


def stub_identifiers(cfg: V.MigrationConfig, resource: str, key) -> list[Triple]:
    """The identifier statement a legacy stub carries: ``stub dct:identifier 'id'``."""
    k = _c(key)
    return [string(terms.stub_iri(cfg, resource, k), V.DCT + "identifier", k.cast("string"))]
