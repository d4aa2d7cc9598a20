"""The whole migration as ordered, persisted, restartable stages.

The first stage converts every table into one graph, stored as Parquet partitioned
by predicate, with the number of source rows that support each statement.  Every
later stage rewrites links and stores only the predicates it changed; the others
stay in the folders that hold them.  A completed stage is recorded in
``{out}/completed`` with the folders of its graph; a rerun reads that record and
resumes after the last completed stage, so an interrupted run and an uninterrupted
one reach the same graph.  Entity IRIs depend only on job, kind and legacy key, so
recomputed stages produce the same statements.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.operators import graph as G
from quadmill.operators import mapping as M
from quadmill.operators.tables import PredicateTables, merged
from quadmill.plans import audit as AU
from quadmill.plans import cases as CS
from quadmill.plans import customer_links as CL
from quadmill.plans import events as EV
from quadmill.plans import invoices as INV
from quadmill.plans import lines as LN
from quadmill.plans import parties as P
from quadmill.plans import sales as S
from quadmill.plans import staff as ST
from quadmill.plans.context import Context, context
from quadmill.session import run_folder

STAGES = ["conversions", "contact_points", "cases", "invoices", "offers", "requests", "interventions", "customers"]

# Conversions by the tables that drive them: one statement list per row of a line, document or party.
LINE_JOBS = (LN.calculation_lines, LN.offer_lines, LN.invoice_lines)
DOCUMENT_JOBS = (
    LN.supplements, EV.request_events, EV.order_events, EV.intervention_events, ST.working_hours, CS.request_cases,
    CS.intervention_cases, CS.invoice_cases, INV.invoices, INV.snapshots, S.offers_orders, S.requests, S.interventions,
)
PARTY_JOBS = (P.telephones, P.emails, P.customer_ids, P.customers, P.contacts, P.buildings, ST.employees)


def supported(statements: DataFrame) -> DataFrame:
    """Distinct statements with ``n``, the number of source rows that support each."""
    return M.by_subject(statements).groupBy(*M.QUAD_COLS).agg(F.count(F.lit(1)).alias("n"))


def converted(ctx: Context, jobs: Sequence[Callable]) -> PredicateTables:
    """All conversions stored at once: every statement is written one time, and only those that rows share are shuffled."""
    done = [job(ctx) for job in jobs]
    own = [job.own.withColumn("n", F.lit(1).cast("long")) for job in done if job.own is not None]
    return ctx.tables(M.union_all([*own, supported(M.union_all([job.shared for job in done]))]), "converted")


def conversions(ctx: Context, existing: DataFrame | None = None) -> PredicateTables:
    """All conversions, and the statements of an ``existing`` graph, as one set of supported statements."""
    graph = converted(ctx, (*LINE_JOBS, *DOCUMENT_JOBS, *PARTY_JOBS))
    if existing is None:
        return graph
    return merged([graph, ctx.tables(supported(existing.select(*M.QUAD_COLS)), "existing")], run_folder(ctx.spark, "conversions"))


def _link_steps(cfg: V.MigrationConfig) -> dict[str, list[list]]:
    """Stage -> its chains of rewrites, each from a graph to a ``Rewrite``.

    A chain keeps the order of rewrites that share predicates; chains touch different ones.
    """
    offer, order = V.SCHEMA + "Offer", V.DOC + "PurchaseOrder"
    request, intervention = cfg.crm + "Request", cfg.crm + "Intervention"
    event, line = V.NCAL + "Event", cfg.crm + "Invoiceline"
    prune = lambda *a: lambda g: S.prune_converted_stubs(g, cfg, *a)
    relink = lambda *a: lambda g: S.relink_stubs(g, cfg, *a)
    return {
        "cases": [[CS.move_case_parts, CS.purge_old_cases]],
        "invoices": [
            [lambda g: INV.prune_invoice_stubs(g, cfg), INV.link_final_invoices],
            [lambda g: INV.attach_invoice_lines(g, cfg), lambda g: INV.reconcile_invoice_totals(g, cfg)],
            [lambda g: INV.relink_work(g, cfg)],
        ],
        "offers": [
            [prune(V.EXT + "offer", "offers", offer)],
            [prune(V.EXT + "order", "orders", order)],
            [relink(V.DCT + "isPartOf", "offers", offer, cfg.crm + "Offerline"),
             relink(V.PROV + "wasDerivedFrom", "orders", order, line, V.DCT + "isPartOf")],
            [relink(V.DCT + "subject", "orders", order, event)],
        ],
        "requests": [
            [prune(V.EXT + "request", "requests", request)],
            [relink(V.DCT + "subject", "requests", request, event)],
            [lambda g: S.inherit_request_source(g, cfg)],
        ],
        "interventions": [
            [prune(V.EXT + "intervention", "interventions", intervention)],
            [relink(V.PROV + "hadPrimarySource", "interventions", intervention, request)],
            [relink(V.DCT + "subject", "interventions", intervention, event)],
        ],
    }


def run_stage(ctx: Context, name: str, graph: PredicateTables) -> PredicateTables:
    """The graph after the link stage ``name``, given the graph before it."""
    if name == "customers":
        return CL.customer_stage(ctx, graph)
    if name == "contact_points":
        chains = [[lambda g: CL.rekey_phone_owners(g, P.customer_ids(ctx).quads, ctx.cfg)]]
    else:
        chains = _link_steps(ctx.cfg)[name]
    return G.side_by_side(graph, [{f"{name}-{i}-{j}": step for j, step in enumerate(chain)} for i, chain in enumerate(chains)])


# Name of the audit tables in the completion record.
AUDIT = "audit"

RECORD = "stage string, statements long, tables map<string, struct<folder: string, statements: long>>"


class Migration:
    """A migration run rooted at ``out``: the completion record with the stages' graphs, and audit tables."""

    def __init__(self, ctx: Context, out: str, existing: DataFrame | None = None):
        self.ctx = ctx
        self.out = out
        self.existing = existing

    @property
    def spark(self) -> SparkSession:
        return self.ctx.spark

    def completed(self) -> dict:
        """Completed stages by name: their statements and the tables that hold them.  Small: one row per stage."""
        try:
            rows = self.spark.read.schema(RECORD).parquet(os.path.join(self.out, "completed")).collect()
        except AnalysisException:
            return {}
        return {r.stage: r for r in rows}

    def record(self, name: str, tables: dict[str, tuple[str, int]]) -> None:
        row = (name, sum(n for _, n in tables.values()), tables)
        self.spark.createDataFrame([row], RECORD).coalesce(1).write.mode("append").parquet(os.path.join(self.out, "completed"))

    def graph_after(self, stage: str) -> PredicateTables:
        return PredicateTables(self.spark, {p: tuple(t) for p, t in self.completed()[stage].tables.items()})

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the stages that are not completed yet."""
        done = self.completed()
        ready = [name for name in STAGES if name in done]
        graph = self.graph_after(ready[-1]) if ready else None
        for name in STAGES[: STAGES.index(stop_after) + 1 if stop_after else None]:
            if name not in done:
                if graph is None:
                    graph = conversions(self.ctx, self.existing)
                else:
                    graph = run_stage(self.ctx, name, graph)
                self.record(name, graph.folders)
        return self.status()

    def status(self) -> DataFrame:
        done = self.completed()
        rows = [(name, name in done, done[name].statements if name in done else None) for name in STAGES]
        return self.spark.createDataFrame(rows, "stage string, completed boolean, statements long")

    def final_graph(self) -> DataFrame:
        return self.graph_after(STAGES[-1]).all()

    def write_audit(self) -> None:
        """Write the audit tables in a folder of their own, recorded like a stage once all are there."""
        if AUDIT in self.completed():
            return
        folder = run_folder(self.spark, AUDIT)
        tables = {
            "rejects": AU.reject_rows(self.ctx),
            "unresolved_codes": AU.unresolved_code_rows(self.ctx),
            "graph_counts": G.graph_counts(self.final_graph()),
        }
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(os.path.join(folder, name))
        self.record(AUDIT, {name: (os.path.join(folder, name), 1) for name in tables})


def migrate(spark: SparkSession, root: str, out: str | None = None, existing: DataFrame | None = None,
            cfg: V.MigrationConfig | None = None) -> Migration:
    """Run (or resume) the whole migration into ``out`` and write its audit tables."""
    ctx = context(spark, root, cfg)
    m = Migration(ctx, out or run_folder(spark, "migration"), existing)
    m.run()
    m.write_audit()
    return m


def migrate_all(spark: SparkSession, root: str) -> DataFrame:
    """Every conversion and rewrite in dependency order; one row per stage with its statements."""
    return migrate(spark, root).status()


def restart_migration(spark: SparkSession, root: str) -> DataFrame:
    """A migration interrupted after the case stage and resumed from its completion record."""
    ctx = context(spark, root)
    out = run_folder(spark, "migration")
    Migration(ctx, out).run(stop_after="cases")
    return Migration(ctx, out).run()


def migrate_cases(
    spark: SparkSession, root: str, existing: DataFrame | None = None, cfg: V.MigrationConfig | None = None
) -> DataFrame:
    """The three case conversions as one stage, then parts moved from old cases and old cases purged.

    ``existing`` is the graph of an earlier migration that holds the old
    cases.  One row per step with the statements it removed and added and
    the size of the graph after it.
    """
    ctx = context(spark, root, cfg)
    base = ctx.empty_quads() if existing is None else existing
    g = ctx.stage(CS.with_cases(ctx, base), "cases-in")
    moved = CS.move_case_parts(g)
    g1 = ctx.stage(moved.graph, "move-case-parts")
    purged = CS.purge_old_cases(g1)
    g2 = ctx.stage(purged.graph, "purge-old-cases")
    rows = []
    for step, rw, graph in (("move_case_parts", moved, g1), ("purge_old_cases", purged, g2)):
        rows.append(graph.select(F.lit(step).alias("step"), F.lit(0).alias("_o")).groupBy("step").agg(
            F.count(F.lit(1)).alias("statements")).join(
            rw.removed.select(F.lit(step).alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("removed")),
            "step", "left").join(
            rw.added.select(F.lit(step).alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("added")),
            "step", "left"))
    out = M.union_all(rows)
    return out.select("step", F.coalesce("removed", F.lit(0)).alias("removed"), F.coalesce("added", F.lit(0)).alias("added"),
                      "statements")
