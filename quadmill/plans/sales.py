"""Sales documents: offers and orders, requests and repair jobs, with the rewrites
that replace legacy stubs by the converted entities.

Offers, requests and interventions find their case through the case index
(one aggregate, joined), staff through the first-name lookup, and an
intervention's originating order through the deterministic order IRI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import dates as D
from quadmill.functions import terms
from quadmill.operators import graph as G
from quadmill.operators import lookups as L
from quadmill.operators import mapping as M
from quadmill.plans import cases as CS
from quadmill.plans import staff as ST
from quadmill.plans.context import IDENTITY, Context, JobOutput, context, graph_of

UNDEFINED = "undefined"
DATE_FIELDS = ("expected_date", "required_date", "fixed_date")


def entity(cfg: V.MigrationConfig, resource: str, key) -> F.Column:
    """IRI of a converted document, minted from its legacy id."""
    return terms.entity_iri(cfg, resource, terms.mint_uuid(cfg.namespace, resource, key))


def known_staff(ctx: Context, df: DataFrame, key: str, ids: str = "technician_ids") -> DataFrame:
    """``(key, technicians)``: distinct staff ids of the list that exist, ascending."""
    ex = df.select(key, F.explode(ids).alias("_sid")).where(F.col("_sid").isNotNull())
    staff = ctx.t.staff.select(F.col("staff_id").alias("_sid"))
    return ex.join(staff, "_sid", "left_semi").groupBy(key).agg(
        F.array_sort(F.collect_set("_sid")).alias("technicians")
    )


def _with_case(ctx: Context, df: DataFrame, key: str) -> DataFrame:
    idx = CS.case_index(ctx, key).select(
        F.col(key).alias("_k"), F.col("case").alias("case"), F.col("case_identifier").alias("_cid")
    )
    df = df.join(idx, F.col(key) == F.col("_k"), "left").drop("_k")
    return df.withColumn("case", F.coalesce("case", F.lit(ctx.cfg.iri("cases") + UNDEFINED))).withColumn(
        "case_identifier", F.coalesce("_cid", F.lit(UNDEFINED))
    ).drop("_cid")


def offer_rows(ctx: Context) -> DataFrame:
    o = ctx.t.offers
    o = _with_case(ctx, o, "offer_id")
    o = o.join(known_staff(ctx, o, "offer_id"), "offer_id", "left")
    is_order = F.coalesce(F.col("ordered"), F.lit(False))
    delivery = F.when(F.coalesce("placement", F.lit(False)), F.lit("install")).when(
        F.coalesce("to_deliver", F.lit(False)), F.lit("deliver")).otherwise(F.lit("pickup"))
    return o.select(
        "*",
        F.to_date("offered_at").alias("issued"),
        F.col("doc_version").alias("version"),
        F.when(F.col("offer_amount").isNotNull(), F.lit("Access")).otherwise(F.lit("RKB")).alias("source"),
        is_order.alias("is_order"),
        F.when(is_order, F.to_date("ordered_at")).alias("order_issued"),
        F.when(is_order, D.parse_day_first(F.col("expected_date"))).alias("target_date"),
        F.when(is_order, D.parse_day_first(F.col("required_date"))).alias("due_date"),
        F.when(is_order, F.col("planned_hours").cast("long")).alias("hours"),
        F.when(is_order, F.col("planned_men").cast("long")).alias("persons"),
        F.when(is_order, F.coalesce("product_ready", F.lit(False))).alias("finished"),
        F.when(is_order, delivery).alias("delivery"),
        F.when(is_order, F.coalesce("deposit_needed", F.lit(False))).alias("deposit_required"),
        F.when(is_order, F.coalesce("technicians", F.array().cast("array<bigint>"))).alias("technicians_"),
        F.when(is_order, F.when(F.col("order_total").isNotNull(), F.lit("Access")).otherwise(F.lit("RKB"))).alias(
            "order_source"),
    ).drop("technicians").withColumnRenamed("technicians_", "technicians")


def offers_orders(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = offer_rows(ctx)
    src = src.withColumn("offer", entity(cfg, "offers", F.col("offer_id")))
    src = src.withColumn("order", F.when(F.col("is_order"), entity(cfg, "orders", F.col("offer_id"))))
    src = src.withColumn("s_uuid", terms.mint_uuid(cfg.namespace, "offers", F.col("offer_id")))
    src = src.withColumn("o_uuid", terms.mint_uuid(cfg.namespace, "orders", F.col("offer_id")))
    delivery = F.when(F.col("delivery") == "install", F.lit(cfg.concept("delivery_install"))).when(
        F.col("delivery") == "deliver", F.lit(cfg.concept("delivery_deliver"))).when(
        F.col("delivery") == "pickup", F.lit(cfg.concept("delivery_pickup")))
    triples = [
        M.a("offer", V.SCHEMA + "Offer"),
        M.string("offer", V.MU + "uuid", "s_uuid"),
        M.string("offer", V.DCT + "identifier", F.col("offer_id").cast("string")),
        M.date("offer", V.DCT + "issued", "issued"),
        M.string("offer", V.SCHEMA + "identifier", "offer_number"),
        M.string("offer", cfg.crm + "documentIntro", "intro"),
        M.string("offer", cfg.crm + "documentOutro", "outro"),
        M.string("offer", V.OWL + "versionInfo", "version"),
        M.string("offer", V.DCT + "source", "source"),
        M.iri("case", V.PART, "offer"),
        M.a("order", V.DOC + "PurchaseOrder"),
        M.string("order", V.MU + "uuid", "o_uuid"),
        M.string("order", V.DCT + "identifier", F.col("offer_id").cast("string")),
        M.date("order", V.DCT + "issued", "order_issued"),
        M.date("order", V.TMO + "targetTime", "target_date"),
        M.date("order", V.TMO + "dueDate", "due_date"),
        M.integer("order", cfg.crm + "scheduledNbOfHours", "hours"),
        M.integer("order", cfg.crm + "scheduledNbOfPersons", "persons"),
        M.boolean("order", cfg.crm + "productFinished", "finished", null_as_false=False),
        M.string("order", V.DCT + "source", "order_source"),
        M.iri("case", V.PART, "order"),
        M.boolean(M.guard(F.col("is_order"), F.col("case")), cfg.crm + "requiresDeposit", "deposit_required",
                  null_as_false=False),
        M.iri(M.guard(F.col("is_order"), F.col("case")), V.SCHEMA + "deliveryMethod", delivery),
    ]
    quads = ctx.statements(src, triples)
    techs = src.where("is_order").select("order", F.explode("technicians").alias("sid"))
    techs = techs.withColumn("employee", ST.employee_iri(cfg, F.col("sid")))
    quads = quads.unionByName(ctx.statements(techs, [M.iri("order", cfg.crm + "plannedTechnicians", "employee")]))
    rows = src.select(
        "offer_id", "case_identifier", "issued", "offer_number", "intro", "outro", "version", "source", "is_order",
        "order_issued", "target_date", "due_date", "hours", "persons", "finished", "delivery", "deposit_required",
        "technicians",
    )
    return JobOutput("convert_offers_orders", rows, quads, offer_date_rejects(ctx), sensitive=True)


def date_rows(ctx: Context) -> DataFrame:
    """One row per offer and hand-typed date field: the raw text and its parsed date."""
    o = ctx.t.offers
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in DATE_FIELDS])
    out = o.select("offer_id", "ordered", F.inline(fields))
    return out.withColumn("parsed", D.parse_day_first(F.col("raw")))


def offer_date_rejects(ctx: Context) -> DataFrame:
    d = date_rows(ctx).where(F.coalesce("ordered", F.lit(False)) & F.col("raw").isNotNull() & F.col("parsed").isNull())
    return d.select(
        F.lit("convert_offers_orders").alias("job"), F.col("offer_id").alias("key"), "field",
        F.col("raw").alias("value"), F.lit("bad date").alias("reason"),
    )


def request_rows(ctx: Context) -> DataFrame:
    cfg = ctx.cfg
    r = ctx.t.requests.where(F.col("requested_at") > F.lit(cfg.request_cutoff).cast("timestamp_ntz"))
    r = ST.resolve_name(ctx, r, "visitor", "visitor_id")
    r = ST.resolve_name(ctx, r, "clerk", "clerk_id")
    r = ctx.resolve(r, F.col("way_of_entry_id"), ctx.ways_of_entry, "entry_iri")
    r = _with_case(ctx, r, "request_id")
    return r.select(
        "*", F.to_date("requested_at").alias("issued"), F.col("remark").alias("comment"),
        F.when(F.col("entry_iri").isNotNull(), F.col("way_of_entry_id")).alias("way_of_entry"),
    )


def requests(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = request_rows(ctx)
    src = src.withColumn("s", entity(cfg, "requests", F.col("request_id")))
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "requests", F.col("request_id")))

    def emp(c: str) -> F.Column:
        return F.when(F.col(c).isNotNull(), ST.employee_iri(cfg, F.col(c)))

    quads = ctx.statements(
        src,
        [
            M.a("s", cfg.crm + "Request"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.string("s", V.DCT + "identifier", F.col("request_id").cast("string")),
            M.integer("s", V.SCHEMA + "identifier", "request_id"),
            M.date("s", V.DCT + "issued", "issued"),
            M.string("s", V.DCT + "description", "description"),
            M.string("s", V.SKOS + "comment", "comment"),
            M.iri("s", cfg.crm + "visitor", emp("visitor_id")),
            M.iri("s", cfg.crm + "employee", emp("clerk_id")),
            M.iri("s", V.PROV + "hadPrimarySource", terms.stub_iri(cfg, "interventions", "origin_intervention_id")),
            *M.stub_identifiers(cfg, "interventions", "origin_intervention_id"),
            M.iri("s", cfg.crm + "wayOfEntry", "entry_iri"),
            M.iri("case", V.PART, "s"),
        ],
    )
    rows = src.select(
        "request_id", "issued", "description", "comment", "visitor_id", "clerk_id",
        F.col("way_of_entry").alias("way_of_entry_id"), "origin_intervention_id", "case_identifier",
    )
    return JobOutput("convert_requests", rows, quads, sensitive=True)


def intervention_rows(ctx: Context) -> DataFrame:
    iv = ctx.t.interventions
    staff = ctx.t.staff.select(F.col("staff_id").alias("_e_id"), F.col("first_name").alias("_e_name"))
    iv = iv.join(staff, F.col("employee_id") == F.col("_e_id"), "left")
    iv = ST.resolve_name(ctx, iv, "_e_name", "employee_staff_id")
    orders = ctx.t.offers.where(F.coalesce("ordered", F.lit(False))).select(F.col("offer_id").alias("_ord"))
    iv = iv.join(orders, F.col("origin_order_id") == F.col("_ord"), "left")
    iv = iv.join(known_staff(ctx, iv, "intervention_id").withColumnRenamed("technicians", "_techs"), "intervention_id", "left")
    iv = ctx.resolve(iv, F.col("way_of_entry_id"), ctx.ways_of_entry, "entry_iri")
    iv = _with_case(ctx, iv, "intervention_id")
    return iv.select(
        "*", F.to_date("reported_at").alias("issued"), F.col("persons").cast("long").alias("persons_"),
        F.col("_ord").alias("origin_order"),
        F.coalesce("_techs", F.array().cast("array<bigint>")).alias("technicians"),
        F.when(F.col("entry_iri").isNotNull(), F.col("way_of_entry_id")).alias("way_of_entry"),
        F.lit("RKB").alias("source"),
    )


def interventions(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = intervention_rows(ctx)
    src = src.withColumn("s", entity(cfg, "interventions", F.col("intervention_id")))
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "interventions", F.col("intervention_id")))
    src = src.withColumn("employee", F.when(F.col("employee_staff_id").isNotNull(),
                                            ST.employee_iri(cfg, F.col("employee_staff_id"))))
    src = src.withColumn("order", F.when(F.col("origin_order").isNotNull(), entity(cfg, "orders", F.col("origin_order"))))
    quads = ctx.statements(
        src,
        [
            M.a("s", cfg.crm + "Intervention"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.string("s", V.DCT + "identifier", F.col("intervention_id").cast("string")),
            M.integer("s", V.SCHEMA + "identifier", "intervention_id"),
            M.date("s", V.DCT + "issued", "issued"),
            M.string("s", V.DCT + "description", "description"),
            M.string("s", V.SKOS + "comment", "comment"),
            M.integer("s", cfg.crm + "scheduledNbOfPersons", "persons_"),
            M.string("s", V.DCT + "source", "source"),
            M.iri("s", cfg.crm + "employee", "employee"),
            M.iri("s", V.PROV + "hadPrimarySource", "order"),
            M.iri("s", cfg.crm + "wayOfEntry", "entry_iri"),
            M.iri("case", V.PART, "s"),
        ],
    )
    techs = src.select("s", F.explode("technicians").alias("sid")).withColumn("employee", ST.employee_iri(cfg, F.col("sid")))
    quads = quads.unionByName(ctx.statements(techs, [M.iri("s", cfg.crm + "plannedTechnicians", "employee")]))
    rows = src.select(
        "intervention_id", "issued", "description", "comment", F.col("persons_").alias("persons"),
        F.col("employee_staff_id").alias("employee_id"), F.col("origin_order").alias("origin_order_id"),
        "technicians", F.col("way_of_entry").alias("way_of_entry_id"), "case_identifier", "source",
    )
    return JobOutput("convert_interventions", rows, quads, sensitive=True)


# Rewrites after the sales conversions.


def prune_converted_stubs(quads: DataFrame, cfg: V.MigrationConfig, link: str, resource: str, cls: str) -> G.Rewrite:
    """Drop ``case link stub`` in every graph once an entity of ``cls`` with that id is a part of a case."""
    entities = G.typed(quads, cls).join(G.identifiers(quads), ["g", "s"])
    parts = G.edges(quads, V.PART, None, "case", "s").select("g", "s").distinct()
    done = entities.join(parts, ["g", "s"], "left_semi").select("g", F.concat(F.lit(cfg.iri(resource)), F.col("id")).alias("o"))
    links = G.with_predicate(quads, link).where(F.col("o").startswith(cfg.iri(resource)))
    return G.prune(quads, links.join(done.distinct(), ["g", "o"], "left_semi"), [link])


def relink_stubs(quads: DataFrame, cfg: V.MigrationConfig, p: str, resource: str, cls: str,
                 subject_cls: str | None = None, new_p: str | None = None) -> G.Rewrite:
    """Point ``x p stub`` at the entity of ``cls`` with the stub's identifier, in the business graph.

    Only stubs under ``resource`` match, so a document of another kind with
    the same number is never chosen; ``subject_cls`` restricts the subjects.
    """
    xw = G.stub_crosswalk(quads, cfg, resource, cls, cfg.graph)
    hits = G.edges(quads, p, cfg.graph, "x", "old")
    if subject_cls is not None:
        hits = hits.join(G.typed(quads, subject_cls, cfg.graph, "x"), ["g", "x"], "left_semi")
    hits = hits.join(xw.select("g", "old", "new"), ["g", "old"])
    return G.replace(quads, hits, G.iri_quad("g", "x", p, "old"), G.iri_quad("g", "x", new_p or p, "new"), [p, new_p or p])


def inherit_request_source(quads: DataFrame, cfg: V.MigrationConfig) -> G.Rewrite:
    """Copy an offer's ``dct:source`` to the requests of the same case (the sentinel case is skipped).

    Cases are matched by identifier, since one request chain can yield
    several cases with the same identifier.  Both sides are reduced to
    distinct (case identifier, value) pairs before the join, so a case with
    many documents never multiplies.
    """
    g = cfg.graph
    cases = G.typed(quads, V.DOSSIER + "Dossier", g, "case").join(_id_of(quads, "case", "case_id"), ["g", "case"])
    parts = G.edges(quads, V.PART, g, "case", "doc").join(cases, ["g", "case"]).select("g", "case_id", "doc")
    offers = parts.join(G.typed(quads, V.SCHEMA + "Offer", g, "doc"), ["g", "doc"], "left_semi")
    sources = G.values(quads, V.DCT + "source", g, "doc", "src").select("g", "doc", "src", "dt", "lang")
    offer_src = offers.join(sources, ["g", "doc"]).select("g", "case_id", "src", "dt", "lang").distinct()
    reqs = parts.join(G.typed(quads, cfg.crm + "Request", g, "doc"), ["g", "doc"], "left_semi").distinct()
    added = reqs.join(offer_src, ["g", "case_id"]).select(
        "g", F.col("doc").alias("s"), F.lit(V.DCT + "source").alias("p"), F.col("src").alias("o"),
        F.lit("literal").alias("o_kind"), "dt", "lang",
    )
    return G.derive(quads, added, [V.DCT + "source"])


def _id_of(quads: DataFrame, col: str, out: str) -> DataFrame:
    return G.identifiers(quads).select("g", F.col("s").alias(col), F.col("id").alias(out))


def _link_report(made_quads: DataFrame, after: DataFrame, link: str, id_col: str) -> DataFrame:
    """Per case link made by the case conversions: whether it is still in the graph."""
    made = G.edges(made_quads, link, None, "case", "stub").join(_id_of(made_quads, "case", "case_identifier"), ["g", "case"])
    left = G.edges(after, link, None, "case", "stub").withColumn("kept", F.lit(True))
    out = made.join(left, ["g", "case", "stub"], "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    out = out.withColumn(id_col, F.substring_index(F.col("stub"), "/", -1).cast("long"))
    return out.groupBy("case_identifier", id_col).agg(F.max("kept").alias("kept"))


def _relinked(after: DataFrame, p: str, cls: str, cfg: V.MigrationConfig, subj: DataFrame, key: str) -> DataFrame:
    """``(key, relinked)``: whether a subject's ``p`` now points at an entity of ``cls``."""
    targets = G.typed(after, cls, cfg.graph, "o")
    hit = G.edges(after, p, cfg.graph, "x", "o").join(targets, ["g", "o"], "left_semi").select("x").distinct()
    return subj.join(hit.withColumn("relinked", F.lit(True)), "x", "left").select(
        key, F.coalesce("relinked", F.lit(False)).alias("relinked"))


def _case_stage(ctx: Context) -> DataFrame:
    return ctx.stage(CS.case_quads(ctx), "cases")


def prune_offer_stubs_report(spark: SparkSession, root: str) -> DataFrame:
    """Per offer link of a request case: whether it survives once offers are converted parts."""
    ctx = context(spark, root).only(*IDENTITY, V.PART, V.EXT + "offer")
    cq = _case_stage(ctx)
    base = ctx.stage(M.union_all([cq, offers_orders(ctx).statements]).distinct(), "sales-graph")
    after = prune_converted_stubs(base, ctx.cfg, V.EXT + "offer", "offers", V.SCHEMA + "Offer").graph
    return _link_report(cq, after, V.EXT + "offer", "offer_id")


def prune_order_stubs_report(spark: SparkSession, root: str) -> DataFrame:
    """Per order link of a request case: whether it survives once orders are converted parts."""
    ctx = context(spark, root).only(*IDENTITY, V.PART, V.EXT + "order")
    cq = _case_stage(ctx)
    base = ctx.stage(M.union_all([cq, offers_orders(ctx).statements]).distinct(), "sales-graph")
    after = prune_converted_stubs(base, ctx.cfg, V.EXT + "order", "orders", V.DOC + "PurchaseOrder").graph
    return _link_report(cq, after, V.EXT + "order", "order_id")


def prune_request_stubs_report(spark: SparkSession, root: str) -> DataFrame:
    """Per request link of a request case: whether it survives once requests are converted parts."""
    ctx = context(spark, root).only(*IDENTITY, V.PART, V.EXT + "request")
    cq = _case_stage(ctx)
    base = ctx.stage(M.union_all([cq, requests(ctx).statements]).distinct(), "sales-graph")
    after = prune_converted_stubs(base, ctx.cfg, V.EXT + "request", "requests", ctx.cfg.crm + "Request").graph
    return _link_report(cq, after, V.EXT + "request", "request_id")


def prune_intervention_stubs_report(spark: SparkSession, root: str) -> DataFrame:
    """Per intervention link of a repair case: whether it survives once interventions are converted."""
    ctx = context(spark, root).only(*IDENTITY, V.PART, V.EXT + "intervention")
    cq = _case_stage(ctx)
    base = ctx.stage(M.union_all([cq, interventions(ctx).statements]).distinct(), "sales-graph")
    after = prune_converted_stubs(base, ctx.cfg, V.EXT + "intervention", "interventions",
                                  ctx.cfg.crm + "Intervention").graph
    return _link_report(cq, after, V.EXT + "intervention", "intervention_id")


def relink_offer_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per offer line with an offer id: whether it now points at the converted offer."""
    from quadmill.plans import lines as LN

    ctx = context(spark, root).only(*IDENTITY, V.DCT + "isPartOf")
    cfg = ctx.cfg
    base = ctx.stage(graph_of([LN.offer_lines(ctx), offers_orders(ctx)]), "sales-graph")
    after = relink_stubs(base, cfg, V.DCT + "isPartOf", "offers", V.SCHEMA + "Offer", cfg.crm + "Offerline").graph
    subj = _id_of(base, "x", "line_id").join(G.typed(base, cfg.crm + "Offerline", None, "x"), ["g", "x"], "left_semi")
    rel = _relinked(after, V.DCT + "isPartOf", V.SCHEMA + "Offer", cfg, subj.select("x", F.col("line_id").cast("long")), "line_id")
    rows = ctx.t.offer_lines.where(F.col("offer_id").isNotNull()).select("line_id", "offer_id")
    return rows.join(rel, "line_id", "left").select("line_id", "offer_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def relink_order_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice line with an order id: whether it is now part of the converted order."""
    from quadmill.plans import lines as LN

    ctx = context(spark, root).only(*IDENTITY, V.DCT + "isPartOf", V.PROV + "wasDerivedFrom")
    cfg = ctx.cfg
    base = ctx.stage(graph_of([LN.invoice_lines(ctx), offers_orders(ctx)]), "sales-graph")
    after = relink_stubs(base, cfg, V.PROV + "wasDerivedFrom", "orders", V.DOC + "PurchaseOrder",
                         cfg.crm + "Invoiceline", V.DCT + "isPartOf").graph
    subj = _id_of(base, "x", "line_id").join(G.typed(base, cfg.crm + "Invoiceline", None, "x"), ["g", "x"], "left_semi")
    rel = _relinked(after, V.DCT + "isPartOf", V.DOC + "PurchaseOrder", cfg,
                    subj.select("x", F.col("line_id").cast("long")), "line_id")
    rows = LN.distinct_invoice_lines(ctx).where(F.col("order_id").isNotNull()).select("line_id", "order_id")
    return rows.join(rel, "line_id", "left").select("line_id", "order_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def _event_report(ctx: Context, events: JobOutput, docs: DataFrame, resource: str, cls: str) -> DataFrame:
    """``(x, relinked)`` for events whose subject now is a converted document of ``cls``."""
    cfg = ctx.cfg
    eq = ctx.stage(events.quads, "events")
    base = ctx.stage(M.union_all([eq, docs]).distinct(), "event-graph")
    after = relink_stubs(base, cfg, V.DCT + "subject", resource, cls, V.NCAL + "Event").graph
    targets = G.typed(after, cls, cfg.graph, "o")
    hit = G.edges(after, V.DCT + "subject", cfg.graph, "x", "o").join(targets, ["g", "o"], "left_semi")
    return hit.select("x").distinct().withColumn("relinked", F.lit(True))


def relink_order_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per order planning event: whether it now points at the converted order."""
    from quadmill.plans import events as EV

    ctx = context(spark, root).only(*IDENTITY, V.DCT + "subject")
    cfg = ctx.cfg
    ev = EV.order_events(ctx)
    hit = _event_report(ctx, ev, offers_orders(ctx).statements, "orders", V.DOC + "PurchaseOrder")
    rows = ev.rows.select("offer_id").withColumn("x", terms.entity_iri(
        cfg, "calendar-events", terms.mint_uuid(cfg.namespace, "calendar-events", "order", F.col("offer_id"))))
    return rows.join(hit, "x", "left").select("offer_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def relink_request_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per visit event: whether it now points at the converted request."""
    from quadmill.plans import events as EV

    ctx = context(spark, root).only(*IDENTITY, V.DCT + "subject")
    ev = EV.request_events(ctx)
    hit = _event_report(ctx, ev, requests(ctx).statements, "requests", ctx.cfg.crm + "Request")
    rows = ev.rows.select("visit_id", "request_id").distinct()
    done = hit.select("x", "relinked")
    req_done = done.join(G.edges(ev.quads, V.DCT + "subject", None, "x", "stub").select("x", "stub"), "x").select(
        F.substring_index("stub", "/", -1).cast("long").alias("request_id"), "relinked").distinct()
    return rows.join(req_done, "request_id", "left").select(
        "visit_id", "request_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def relink_intervention_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per repair appointment event: whether it now points at the converted intervention."""
    from quadmill.plans import events as EV

    ctx = context(spark, root).only(*IDENTITY, V.DCT + "subject")
    cfg = ctx.cfg
    ev = EV.intervention_events(ctx)
    hit = _event_report(ctx, ev, interventions(ctx).statements, "interventions", cfg.crm + "Intervention")
    rows = ev.rows.select("appointment_id", "intervention_id").withColumn("x", terms.entity_iri(
        cfg, "calendar-events", terms.mint_uuid(cfg.namespace, "calendar-events", "appointment", F.col("appointment_id"))))
    return rows.join(hit, "x", "left").select(
        "appointment_id", "intervention_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def relink_request_origins_report(spark: SparkSession, root: str) -> DataFrame:
    """Per converted request with an origin repair: whether it now points at the intervention."""
    ctx = context(spark, root).only(*IDENTITY, V.PROV + "hadPrimarySource")
    cfg = ctx.cfg
    rq = requests(ctx)
    rqq = ctx.stage(rq.quads, "requests")
    base = ctx.stage(M.union_all([rqq, interventions(ctx).statements]).distinct(), "sales-graph")
    after = relink_stubs(base, cfg, V.PROV + "hadPrimarySource", "interventions", cfg.crm + "Intervention",
                         cfg.crm + "Request").graph
    subj = _id_of(rqq, "x", "request_id").join(G.typed(rqq, cfg.crm + "Request", None, "x"), ["g", "x"], "left_semi")
    rel = _relinked(after, V.PROV + "hadPrimarySource", cfg.crm + "Intervention", cfg,
                    subj.select("x", F.col("request_id").cast("long")), "request_id")
    rows = rq.rows.where(F.col("origin_intervention_id").isNotNull()).select("request_id", "origin_intervention_id")
    return rows.join(rel, "request_id", "left").select(
        "request_id", "origin_intervention_id", F.coalesce("relinked", F.lit(False)).alias("relinked"))


def inherit_request_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (request, source) statements derived from the offers of the same case."""
    ctx = context(spark, root).only(*IDENTITY, V.PART, V.DCT + "source")
    cq = _case_stage(ctx)
    base = ctx.stage(M.union_all([cq, requests(ctx).statements, offers_orders(ctx).statements]).distinct(), "sales-graph")
    rw = inherit_request_source(base, ctx.cfg)
    ids = _id_of(base, "s", "request_id")
    return rw.added.join(ids, ["g", "s"]).select(F.col("request_id").cast("long").alias("request_id"),
                                                F.col("o").alias("source")).distinct()


def convert_offers_orders(spark: SparkSession, root: str) -> DataFrame:
    """Offers, and orders for accepted offers, with parsed plan dates, delivery method and case."""
    ctx = context(spark, root)
    return ctx.written(offers_orders(ctx))


def convert_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests after the cut-off with staff, way of entry, origin repair and case."""
    ctx = context(spark, root)
    return ctx.written(requests(ctx))


def convert_interventions(spark: SparkSession, root: str) -> DataFrame:
    """Repair jobs with crew, responsible employee, originating order, way of entry and case."""
    ctx = context(spark, root)
    return ctx.written(interventions(ctx))


def parse_dirty_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hand-typed day-first order dates parsed into calendar dates, anything else NULL."""
    return date_rows(context(spark, root)).select("offer_id", "field", "raw", "parsed")
