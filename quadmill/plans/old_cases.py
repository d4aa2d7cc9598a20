"""Fold the cases that an earlier migration left in the graph store into the new ones.

Old cases come from the stored quads; their IRIs end in their identifiers.  The
new cases are converted into the same named graph, so both meet there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadmill import config as V
from quadmill.operators.mapping import QUAD_COLS
from quadmill.plans import cases, migration
from quadmill.plans.context import IDENTITY, Context, context

STORED_GRAPH = "http://crm.example/graphs/business"


def _stored(spark: SparkSession, root: str) -> tuple[Context, DataFrame]:
    ctx = context(spark, root, V.MigrationConfig(graph=STORED_GRAPH))
    quads = spark.read.parquet(f"{root}/stored_quads.parquet").select(*QUAD_COLS)
    return ctx, quads.where(quads.g == STORED_GRAPH)


def _both(spark: SparkSession, root: str) -> tuple[Context, DataFrame]:
    """The stored graph with the new cases, of which only class, identifier and parts matter to old ones."""
    ctx, old = _stored(spark, root)
    return ctx, ctx.stage(cases.with_cases(ctx.only(*IDENTITY, V.PART), old), "cases-with-old")


def move_case_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts moved from stored cases to every new case with the same identifier."""
    _, graph = _both(spark, root)
    return cases.moved_parts(cases.move_case_parts(graph), graph)


def purge_old_cases(spark: SparkSession, root: str) -> DataFrame:
    """Stored cases deleted after their parts were moved, and whether a new case replaces each."""
    ctx, graph = _both(spark, root)
    moved = ctx.stage(cases.move_case_parts(graph).graph, "moved")
    return cases.purged_cases(cases.purge_old_cases(moved), moved)


def migrate_cases(spark: SparkSession, root: str) -> DataFrame:
    """The case conversions as one stage on top of the stored graph, with parts moved and old cases purged."""
    ctx, old = _stored(spark, root)
    return migration.migrate_cases(spark, root, existing=old, cfg=ctx.cfg)
