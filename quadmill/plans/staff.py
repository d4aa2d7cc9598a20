"""Staff: employees as person entities, technical work per invoice, and the
code lists (VAT rates, countries, languages, employees) other jobs resolve.

Staff rows are addressed by first name in the legacy data.  Names repeat, so
a name resolves to its lowest staff id and is reported as ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import terms
from quadmill.operators import graph as G
from quadmill.operators import lookups as L
from quadmill.operators import mapping as M
from quadmill.plans.context import Context, JobOutput, context



def employee_iri(cfg: V.MigrationConfig, staff_id) -> F.Column:
    return terms.entity_iri(cfg, "employees", terms.mint_uuid(cfg.namespace, "employees", staff_id))


def employees(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    s = ctx.t.staff
    src = s.select(
        "staff_id",
        F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"),
        F.coalesce("initials", F.lit("")).alias("initials"),
        F.when(~F.coalesce(F.col("employed"), F.lit(False)), F.lit(cfg.employee_end).cast("timestamp_ntz")).alias("ended_at"),
        F.coalesce(F.col("kind") == 1, F.lit(False)).alias("technician"),
    )
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "employees", F.col("staff_id")))
    src = src.withColumn("s", terms.entity_iri(cfg, "employees", "uuid"))
    kind = F.when(F.col("technician"), F.lit(cfg.concept("employee_technician"))).otherwise(
        F.lit(cfg.concept("employee_administrative"))
    )
    quads = ctx.statements(
        src,
        [
            M.a("s", V.PERSON + "Person"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.string("s", V.DCT + "identifier", F.col("staff_id").cast("string")),
            M.string("s", V.FOAF + "firstName", "first_name"),
            M.string("s", V.FOAF + "givenName", "last_name"),
            M.string("s", V.FRAPO + "initial", "initials"),
            M.datetime("s", V.PROV + "invalidatedAtTime", "ended_at"),
            M.iri("s", V.DCT + "type", kind),
        ],
    )
    rows = src.select("staff_id", "first_name", "last_name", "initials", "ended_at", "technician")
    return JobOutput("convert_employees", rows, quads, sensitive=True)


def names(ctx: Context) -> DataFrame:
    """``(first_name, staff_id, ambiguous)`` size-checked for broadcasting."""
    return L.staff_by_first_name(ctx.t.staff)


def resolve_name(ctx: Context, df: DataFrame, col: str, out: str, ambiguous: str | None = None) -> DataFrame:
    n = names(ctx).select(
        F.col("first_name").alias(f"_{out}_name"), F.col("staff_id").alias(out), F.col("ambiguous").alias(f"_{out}_amb")
    )
    df = df.join(n, F.col(col) == F.col(f"_{out}_name"), "left").drop(f"_{out}_name")
    if ambiguous:
        df = df.withColumn(ambiguous, F.coalesce(F.col(f"_{out}_amb"), F.lit(False)))
    return df.drop(f"_{out}_amb")


def working_hours(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    inv = ctx.t.invoices.select("invoice_id", "invoiced_at", "worked_by")
    src = inv.select("invoice_id", "invoiced_at", F.posexplode("worked_by").alias("pos", "technician"))
    src = src.withColumn("position", (F.col("pos") + 1).cast("long"))
    src = resolve_name(ctx, src, "technician", "staff_id", "ambiguous")
    src = src.withColumn("started_on", F.to_date("invoiced_at"))
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "technical-working-activities", F.col("invoice_id"), F.col("position")))
    src = src.withColumn("s", terms.entity_iri(cfg, "technical-working-activities", "uuid"))
    src = src.withColumn("employee", F.when(F.col("staff_id").isNotNull(), employee_iri(cfg, F.col("staff_id"))))
    quads = ctx.statements(
        src,
        [
            M.a("s", cfg.crm + "TechnicalWork"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.string("s", V.DCT + "identifier", F.concat_ws("-", F.col("invoice_id").cast("string"), F.col("position").cast("string"))),
            M.date("s", V.PROV + "startedAtTime", "started_on"),
            M.iri("s", V.PROV + "wasInfluencedBy", terms.stub_iri(cfg, "invoices", "invoice_id")),
            M.iri("s", V.PROV + "wasAssociatedWith", "employee"),
            *M.stub_identifiers(cfg, "invoices", "invoice_id"),
        ],
    )
    rows = src.select("invoice_id", "position", "technician", "staff_id", "ambiguous", "started_on")
    return JobOutput("convert_working_hours", rows, quads, sensitive=True)


def convert_employees(spark: SparkSession, root: str) -> DataFrame:
    """Staff as person entities with names, initials, kind and end date of former staff."""
    ctx = context(spark, root)
    return ctx.written(employees(ctx))


def convert_working_hours(spark: SparkSession, root: str) -> DataFrame:
    """Technical work per invoice and listed technician, resolved by exact first name."""
    ctx = context(spark, root)
    return ctx.written(working_hours(ctx))


def codelist_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Key-to-entity maps read from the graphs: VAT rates, countries, languages and employees.

    The first three come from the code-list graph; employees come from the
    converted staff in the business graph, keyed by exact first name: a
    name held by several staff rows maps to the one with the lowest staff id.
    """
    ctx = context(spark, root)
    people = employees(ctx).quads
    # A first name resolves to the employee with the lowest staff id, as in every job that looks staff up by name.
    ids = G.identifiers(people).select(F.col("s").alias("iri"), F.col("id").cast("long").alias("staff_id"))
    names = G.values(people, V.FOAF + "firstName", None, "iri", "key").select("g", "iri", "key")
    named = names.join(G.typed(people, V.PERSON + "Person", None, "iri"), ["g", "iri"], "left_semi").join(ids, "iri")
    staff_codes = named.groupBy("key").agg(F.min(F.struct("staff_id", "iri")).alias("m")).select(
        "key", F.col("m.iri").alias("iri"), F.col("m.staff_id").alias("staff_id"))
    parts = [
        ctx.vat_codes.withColumn("codelist", F.lit("vat_rate")),
        ctx.countries.withColumn("codelist", F.lit("country")),
        ctx.languages.withColumn("codelist", F.lit("language")),
        ctx.ways_of_entry.withColumn("codelist", F.lit("way_of_entry")),
    ]
    codes = M.union_all([p.select("codelist", "key", "iri", F.lit(None).cast("long").alias("staff_id")) for p in parts])
    return codes.unionByName(staff_codes.select(F.lit("employee").alias("codelist"), "key", "iri", "staff_id"))
