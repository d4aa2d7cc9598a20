"""Cases: one case per request chain, per repair job and per stand-alone invoice,
plus the rewrites that fold cases of an earlier migration into the new ones.

A case is minted per joined row (a request with two invoices gives two cases
with one identifier), keyed by the ids of every document in the row, so the
case IRI is stable across runs.  Party roles are resolved with joins on
(customer number, position); the large customer that holds a few percent of
all documents is split by adaptive skew-join handling.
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

CASE_COLS = [
    "case_identifier", "request_id", "offer_id", "order_id", "invoice_id", "intervention_id", "customer_number",
    "contact_data_id", "building_data_id", "vat_rate_id", "reference", "comment", "status", "cancel_reason",
    "cancelled_on",
]

def _null_long() -> F.Column:
    return F.lit(None).cast("long")


def _roles(ctx: Context, docs: DataFrame) -> DataFrame:
    p = ctx.t.parties
    docs = L.party_role(docs, p, "CON", "customer_number", "contact_pos", "contact_data_id")
    return L.party_role(docs, p, "GEB", "customer_number", "building_pos", "building_data_id")


def _vat(ctx: Context, df: DataFrame) -> DataFrame:
    df = ctx.resolve(df, F.col("vat_rate_id"), ctx.vat_codes, "vat_iri")
    return df.withColumn("vat_rate_id", F.when(F.col("vat_iri").isNotNull(), F.col("vat_rate_id")))


def request_case_rows(ctx: Context) -> DataFrame:
    r = ctx.t.requests.select(
        "request_id", "customer_number", "contact_pos", "building_pos", "cancelled_at", "cancellation_reason"
    )
    o = ctx.t.offers.where(F.col("offer_currency") == "EUR").select(
        "offer_id", F.col("request_id").alias("_o_req"), "ordered", "order_closed", "close_reason", "vat_rate_id",
        "reference", F.col("remark").alias("comment"), "production_slip",
    )
    i = ctx.t.invoices.where(F.col("currency") == "EUR").select("invoice_id", F.col("offer_id").alias("_i_offer"))
    rows = r.join(o, r["request_id"] == o["_o_req"], "left").drop("_o_req")
    rows = rows.join(i, rows["offer_id"] == i["_i_offer"], "left").drop("_i_offer")
    rows = _roles(ctx, rows)
    cancelled = F.col("cancelled_at").isNotNull() | F.coalesce(F.col("order_closed"), F.lit(False))
    rows = rows.select(
        "*",
        F.concat(F.lit("AD-"), F.col("request_id").cast("string")).alias("case_identifier"),
        F.when(F.coalesce(F.col("ordered"), F.lit(False)), F.col("offer_id")).alias("order_id"),
        _null_long().alias("intervention_id"),
        F.when(cancelled, F.lit("cancelled")).otherwise(F.lit("ongoing")).alias("status"),
        F.when(cancelled, F.coalesce("cancellation_reason", "close_reason")).alias("cancel_reason"),
        F.to_date("cancelled_at").alias("cancelled_on"),
        F.lit("AD").alias("namespace"),
        F.col("request_id").cast("string").alias("local_id"),
    )
    return _vat(ctx, rows)


def intervention_case_rows(ctx: Context) -> DataFrame:
    iv = ctx.t.interventions.select(
        "intervention_id", "customer_number", "contact_pos", "building_pos", "cancelled_at", "cancellation_reason"
    )
    inv = ctx.t.invoices.select(
        "invoice_id", F.col("intervention_id").alias("_i_iv"), "vat_rate_id", "reference", F.col("remark").alias("comment")
    )
    rows = iv.join(inv, iv["intervention_id"] == inv["_i_iv"], "left").drop("_i_iv")
    rows = _roles(ctx, rows)
    cancelled = F.col("cancelled_at").isNotNull()
    rows = rows.select(
        "*",
        F.concat(F.lit("IR-"), F.col("intervention_id").cast("string")).alias("case_identifier"),
        _null_long().alias("request_id"), _null_long().alias("offer_id"), _null_long().alias("order_id"),
        F.when(cancelled, F.lit("cancelled")).otherwise(F.lit("ongoing")).alias("status"),
        F.when(cancelled, F.col("cancellation_reason")).alias("cancel_reason"),
        F.to_date("cancelled_at").alias("cancelled_on"),
        F.lit(None).cast("boolean").alias("production_slip"),
        F.lit(False).alias("ordered"),
        F.lit("IR").alias("namespace"),
        F.col("intervention_id").cast("string").alias("local_id"),
    )
    return _vat(ctx, rows)


def invoice_case_rows(ctx: Context) -> DataFrame:
    inv = ctx.t.invoices.where(F.col("offer_id").isNull() & F.col("intervention_id").isNull())
    deposit_invoices = ctx.t.deposits.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    inv = inv.join(deposit_invoices, "invoice_id", "left_anti")
    rows = inv.select(
        "invoice_id", "number", "customer_number", "contact_pos", "building_pos", "vat_rate_id", "reference",
        F.col("remark").alias("comment"),
    )
    rows = _roles(ctx, rows)
    rows = rows.select(
        "*",
        F.concat(F.lit("F-"), F.coalesce(F.col("number").cast("string"), F.lit(""))).alias("case_identifier"),
        _null_long().alias("request_id"), _null_long().alias("offer_id"), _null_long().alias("order_id"),
        _null_long().alias("intervention_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("cancel_reason"),
        F.lit(None).cast("date").alias("cancelled_on"),
        F.lit(None).cast("boolean").alias("production_slip"),
        F.lit(False).alias("ordered"),
        F.lit("F").alias("namespace"),
        F.coalesce(F.col("number").cast("string"), F.lit("")).alias("local_id"),
    )
    return _vat(ctx, rows)


CASE_KEY = ("request_id", "offer_id", "invoice_id", "intervention_id", "contact_data_id", "building_data_id")


def case_uuid(cfg: V.MigrationConfig, kind: str, resource: str = "cases") -> F.Column:
    """uuid of the case of one joined row: keyed by its kind and every document id in it."""
    return terms.mint_uuid(cfg.namespace, resource, kind, *[F.col(c) for c in CASE_KEY])


def case_iri(cfg: V.MigrationConfig, kind: str) -> F.Column:
    return terms.entity_iri(cfg, "cases", case_uuid(cfg, kind))


def _case_quads(ctx: Context, rows: DataFrame, kind: str) -> DataFrame:
    cfg = ctx.cfg
    src = rows.withColumn("uuid", case_uuid(cfg, kind))
    src = src.withColumn("s", terms.entity_iri(cfg, "cases", "uuid"))
    src = src.withColumn("sid_uuid", case_uuid(cfg, kind, "structured-identifiers"))
    src = src.withColumn("sid", terms.entity_iri(cfg, "structured-identifiers", "sid_uuid"))
    src = src.withColumn("act_uuid", case_uuid(cfg, kind, "activities"))
    cancelled = F.col("status") == "cancelled"
    src = src.withColumn("act", F.when(cancelled, terms.entity_iri(cfg, "activities", "act_uuid")))
    status = F.when(cancelled, F.lit(cfg.concept("status_cancelled"))).when(
        F.col("status") == "ongoing", F.lit(cfg.concept("status_ongoing"))
    )
    customer = terms.stub_iri(cfg, "customers", "customer_number")
    triples = [
        M.a("s", V.DOSSIER + "Dossier"),
        M.string("s", V.MU + "uuid", "uuid"),
        M.string("s", V.DCT + "identifier", "case_identifier"),
        M.iri("s", V.GENERIEK + "gestructureerdeIdentificator", "sid"),
        M.a("sid", V.GENERIEK + "GestructureerdeIdentificator"),
        M.string("sid", V.MU + "uuid", "sid_uuid"),
        M.string("sid", V.GENERIEK + "naamruimte", "namespace"),
        M.string("sid", V.GENERIEK + "lokaleIdentificator", "local_id"),
        M.iri("s", V.SCHEMA + "customer", customer),
        M.integer(customer, V.VCARD + "hasUID", "customer_number"),
        M.iri("s", cfg.crm + "contact", terms.stub_iri(cfg, "contacts", "contact_data_id")),
        *M.stub_identifiers(cfg, "contacts", "contact_data_id"),
        M.iri("s", cfg.crm + "building", terms.stub_iri(cfg, "buildings", "building_data_id")),
        *M.stub_identifiers(cfg, "buildings", "building_data_id"),
        M.iri("s", V.EXT + "request", terms.stub_iri(cfg, "requests", "request_id")),
        *M.stub_identifiers(cfg, "requests", "request_id"),
        M.iri("s", V.EXT + "intervention", terms.stub_iri(cfg, "interventions", "intervention_id")),
        *M.stub_identifiers(cfg, "interventions", "intervention_id"),
        M.iri("s", V.EXT + "offer", terms.stub_iri(cfg, "offers", "offer_id")),
        *M.stub_identifiers(cfg, "offers", "offer_id"),
        M.iri("s", V.EXT + "order", terms.stub_iri(cfg, "orders", "order_id")),
        *M.stub_identifiers(cfg, "orders", "order_id"),
        M.iri("s", V.EXT + "invoice", terms.stub_iri(cfg, "invoices", "invoice_id")),
        *M.stub_identifiers(cfg, "invoices", "invoice_id"),
        M.iri("s", V.P2PRICE + "hasVATCategoryCode", "vat_iri"),
        M.iri("s", V.PROV + "wasInvalidatedBy", "act"),
        M.a("act", V.PROV + "Activity"),
        M.string("act", V.MU + "uuid", "act_uuid"),
        M.const_iri("act", V.DCT + "type", cfg.concept("cancellation_activity")),
        M.date("act", V.PROV + "startedAtTime", "cancelled_on"),
        M.string("act", V.DCT + "description", "cancel_reason"),
        M.iri("s", V.ADMS + "status", status),
        M.string("s", V.FRAPO + "hasReferenceNumber", "reference"),
        M.string("s", V.SKOS + "comment", "comment"),
        M.boolean("s", cfg.crm + "hasProductionTicket", "production_slip", null_as_false=False),
    ]
    quads = ctx.statements(src, triples)
    # Customer references carry the row keys of the customers with that number.
    kla = ctx.t.parties.where(F.col("kind") == "KLA").select(F.col("number").alias("customer_number"), "data_id")
    ids = ctx.statements(rows.select("customer_number").join(kla, "customer_number"),
                     [M.string(customer, V.DCT + "identifier", F.col("data_id").cast("string"))])
    return quads.unionByName(ids)


def request_cases(ctx: Context) -> JobOutput:
    rows = request_case_rows(ctx)
    return JobOutput("convert_request_cases", rows.select(*CASE_COLS), _case_quads(ctx, rows, "request"),
                     sensitive=True)


def intervention_cases(ctx: Context) -> JobOutput:
    rows = intervention_case_rows(ctx)
    return JobOutput("convert_intervention_cases", rows.select(*CASE_COLS),
                     _case_quads(ctx, rows, "intervention"), sensitive=True)


def invoice_cases(ctx: Context) -> JobOutput:
    rows = invoice_case_rows(ctx)
    return JobOutput("convert_invoice_cases", rows.select(*CASE_COLS), _case_quads(ctx, rows, "invoice"),
                     sensitive=True)


def all_case_rows(ctx: Context) -> DataFrame:
    """Rows of all three case conversions with the IRI of each case."""
    cfg = ctx.cfg
    parts = [
        request_case_rows(ctx).select(*CASE_COLS, case_iri(cfg, "request").alias("case")),
        intervention_case_rows(ctx).select(*CASE_COLS, case_iri(cfg, "intervention").alias("case")),
        invoice_case_rows(ctx).select(*CASE_COLS, case_iri(cfg, "invoice").alias("case")),
    ]
    return M.union_all(parts)


# Document kinds a case can hold, with the column that names each.
DOCUMENTS = {"request": "request_id", "offer": "offer_id", "order": "order_id", "invoice": "invoice_id",
             "intervention": "intervention_id"}


def case_lookup(ctx: Context) -> DataFrame:
    """``(kind, document_id, case, case_identifier, cases)``: per document, the case with the lowest identifier.

    Ties between cases sharing an identifier go to the lowest IRI; ``cases``
    counts distinct identifiers.  The lookup is stored once per context, so the
    conversions that use it neither join the parties again nor read them.
    """
    def build() -> DataFrame:
        best = _held_documents(ctx).groupBy("kind", "document_id").agg(
            F.min(F.struct("case_identifier", "case")).alias("m"), F.countDistinct("case_identifier").alias("cases"))
        return best.select("kind", "document_id", "m.case", "m.case_identifier", "cases")

    return ctx.once("case-lookup", build)


def _held_documents(ctx: Context) -> DataFrame:
    """``(case_identifier, case, kind, document_id)``: every document that a case row names."""
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("document_id")) for kind, c in DOCUMENTS.items()])
    return all_case_rows(ctx).select("case_identifier", "case", F.inline(named)).where(F.col("document_id").isNotNull())


def case_index(ctx: Context, key: str) -> DataFrame:
    """``(key, case, case_identifier)`` for one kind of document.

    Where no part links are wanted, the lookup is not stored but planned: its
    key is visibly unique then, so a join drops out if nothing uses the case.
    """
    kind = next(k for k, c in DOCUMENTS.items() if c == key)
    if not ctx.wants(V.PART):
        held = _held_documents(ctx).where(F.col("kind") == kind).groupBy(F.col("document_id").alias(key))
        return held.agg(F.min(F.struct("case_identifier", "case")).alias("m")).select(key, "m.case", "m.case_identifier")
    return case_lookup(ctx).where(F.col("kind") == kind).select(F.col("document_id").alias(key), "case", "case_identifier")


def case_statements(ctx: Context) -> DataFrame:
    """Statements of all three case conversions, once for every row that supports them."""
    return M.union_all([job(ctx).statements for job in (request_cases, intervention_cases, invoice_cases)])


def with_cases(ctx: Context, existing: DataFrame) -> DataFrame:
    """The statements of an ``existing`` graph and of all three case conversions, each once."""
    t = ctx.t
    # Parquet files tell their numbers of rows without being read.
    rows = sum(table.count() for table in (existing, t.requests, t.offers, t.interventions, t.invoices))
    return M.distinct(M.union_all([existing, case_statements(ctx)]), rows)


def case_quads(ctx: Context) -> DataFrame:
    """The quads of all three case conversions."""
    return case_statements(ctx).distinct()


def old_cases(quads: DataFrame) -> DataFrame:
    """``(g, old, id)``: cases whose IRI ends in their own identifier (left by an earlier migration)."""
    cases = G.typed(quads, V.DOSSIER + "Dossier").join(G.identifiers(quads), ["g", "s"])
    return cases.where(F.col("s").endswith(F.col("id"))).select("g", F.col("s").alias("old"), "id")


def move_case_parts(quads: DataFrame) -> G.Rewrite:
    """Move the parts of each old case to every other case with the same identifier, per graph."""
    old = old_cases(quads)
    cases = G.typed(quads, V.DOSSIER + "Dossier").join(G.identifiers(quads), ["g", "s"])
    targets = old.join(cases.select("g", F.col("s").alias("new"), "id"), ["g", "id"]).where(F.col("old") != F.col("new"))
    parts = G.edges(quads, V.PART, None, "old", "part")
    hits = parts.join(targets, ["g", "old"])
    return G.replace(quads, hits, G.iri_quad("g", "old", V.PART, "part"), G.iri_quad("g", "new", V.PART, "part"), [V.PART])


def purge_old_cases(quads: DataFrame) -> G.Rewrite:
    """Delete every statement of old cases, including those that got no replacement."""
    return G.purge(quads, old_cases(quads).select("g", F.col("old").alias("s")))


def resolve_case(spark: SparkSession, root: str) -> DataFrame:
    """The stored lookup from every document that a case holds to its case."""
    return case_lookup(context(spark, root)).select("kind", "document_id", "case_identifier", "cases")


def convert_request_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case per request chain row: request, EUR offer and order, and each EUR invoice."""
    ctx = context(spark, root)
    return ctx.written(request_cases(ctx))


def convert_intervention_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case per repair job and each invoice issued for it."""
    ctx = context(spark, root)
    return ctx.written(intervention_cases(ctx))


def convert_invoice_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case per stand-alone invoice (no offer, no repair, not a deposit invoice)."""
    ctx = context(spark, root)
    return ctx.written(invoice_cases(ctx))


def moved_parts(rewrite: G.Rewrite, quads: DataFrame) -> DataFrame:
    """Report of a part move: ``(case_identifier, new_case, part)`` per inserted link."""
    ids = G.identifiers(quads).select("g", F.col("s").alias("new_case"), F.col("id").alias("case_identifier"))
    added = rewrite.added.select("g", F.col("s").alias("new_case"), F.col("o").alias("part"))
    return added.join(ids, ["g", "new_case"]).select("case_identifier", "new_case", "part")


def purged_cases(rewrite: G.Rewrite, quads: DataFrame) -> DataFrame:
    """Report of a purge: ``(case_identifier, old_case, statements, replaced)`` per old case."""
    old = old_cases(quads)
    removed = rewrite.removed.groupBy("g", F.col("s").alias("old")).agg(F.count(F.lit(1)).alias("statements"))
    cases = G.typed(quads, V.DOSSIER + "Dossier").join(G.identifiers(quads), ["g", "s"])
    others = old.join(cases.select("g", F.col("s").alias("new"), "id"), ["g", "id"]).where(
        F.col("old") != F.col("new")
    ).select("g", "old").distinct().withColumn("replaced", F.lit(True))
    out = removed.join(old, ["g", "old"]).join(others, ["g", "old"], "left")
    return out.select(F.col("id").alias("case_identifier"), F.col("old").alias("old_case"), "statements",
                      F.coalesce("replaced", F.lit(False)).alias("replaced"))
