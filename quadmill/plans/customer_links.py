"""Customer, contact and building links: the rewrites that run after the party
conversions, and the stage that runs them together.

Legacy links reach parties three ways: phones by row key, e-mails and
customer references by customer number, contacts and buildings by row key.
Each rewrite joins those stubs to the converted entities with a crosswalk
built once per stage:

- customers: ``customers/{number}`` -> every card with that integer uid;
- contacts and buildings: ``{kind}/{row key}`` -> the entity with that identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import terms
from quadmill.operators import graph as G
from quadmill.operators import mapping as M
from quadmill.operators.tables import PredicateTables
from quadmill.plans import cases as CS
from quadmill.plans import parties as P
from quadmill.plans.context import IDENTITY, Context, context, graph_of
from quadmill.session import at_once, run_folder

HAS_UID = V.VCARD + "hasUID"
HAS_PHONE = V.VCARD + "hasTelephone"
HAS_EMAIL = V.VCARD + "hasEmail"


def _suffix(c: str) -> F.Column:
    return F.substring_index(F.col(c), "/", -1)


def rekey_phone_owners(quads: DataFrame, crosswalk_quads: DataFrame, cfg: V.MigrationConfig) -> G.Rewrite:
    """Point phones of customers from ``customers/{row key}`` to ``customers/{number}``.

    The crosswalk comes from the identifier job's own output (number
    reference -> row key), never from the merged graph, where both key
    spaces share one IRI pattern; so a phone cannot gain a second customer
    through a row key that equals another customer's number.  Every
    row-key link is removed; a customer without a number has no reference,
    so its phones are left without an owner link rather than pointing at
    whichever customer's number equals the row key.  Run it once.
    """
    prefix = cfg.iri("customers")
    refs = G.identifiers(crosswalk_quads).where(F.col("s").startswith(prefix))
    xw = refs.select("g", F.concat(F.lit(prefix), F.col("id")).alias("old"), F.col("s").alias("new"))
    phones = G.typed(quads, V.VCARD + "Telephone", None, "x")
    owned = G.edges(quads, HAS_PHONE, None, "x", "old").where(F.col("old").startswith(prefix))
    owned = owned.join(phones, ["g", "x"], "left_semi")
    hits = owned.join(xw, ["g", "old"])
    removed = owned.select(*G.iri_quad("g", "x", HAS_PHONE, "old"))
    added = hits.select(*G.iri_quad("g", "x", HAS_PHONE, "new"))
    return G.apply(quads, removed, added, [HAS_PHONE])


def case_customers(quads: DataFrame) -> DataFrame:
    """``(g, ref)``: customer references linked from a case."""
    cases = G.typed(quads, V.DOSSIER + "Dossier", None, "case")
    return G.edges(quads, V.SCHEMA + "customer", None, "case", "ref").join(cases, ["g", "case"], "left_semi").select(
        "g", "ref").distinct()


def prune_string_uids(quads: DataFrame) -> G.Rewrite:
    """For a case's customer reference with an integer uid, drop its text-typed uids (per graph)."""
    refs = case_customers(quads).withColumnRenamed("ref", "s")
    uids = G.with_predicate(quads, HAS_UID).join(refs, ["g", "s"], "left_semi")
    has_int = uids.where(F.col("dt") == V.XSD_INTEGER).select("g", "s").distinct()
    removed = uids.where(F.col("dt") == V.XSD_STRING).join(has_int, ["g", "s"], "left_semi")
    return G.prune(quads, removed, [HAS_UID])


def customer_crosswalk(quads: DataFrame, cfg: V.MigrationConfig) -> DataFrame:
    """``(g, old, new)``: ``customers/{number}`` -> each customer card with that integer uid."""
    cards = G.typed(quads, V.VCARD + "VCard", None, "new")
    uids = G.values(quads, HAS_UID, None, "new", "uid").where(F.col("dt") == V.XSD_INTEGER).select("g", "new", "uid")
    return cards.join(uids, ["g", "new"]).select(
        "g", F.concat(F.lit(cfg.iri("customers")), F.col("uid")).alias("old"), "new")


def relink_case_customers(quads: DataFrame, xw: DataFrame) -> G.Rewrite:
    cases = G.typed(quads, V.DOSSIER + "Dossier", None, "x")
    hits = G.edges(quads, V.SCHEMA + "customer", None, "x", "old").join(cases, ["g", "x"], "left_semi")
    hits = hits.join(xw, ["g", "old"])
    return G.replace(quads, hits, G.iri_quad("g", "x", V.SCHEMA + "customer", "old"),
                     G.iri_quad("g", "x", V.SCHEMA + "customer", "new"), [V.SCHEMA + "customer"])


def attach(quads: DataFrame, xw: DataFrame, p: str, cls: str) -> G.Rewrite:
    """Flip ``(x p stub)`` of nodes of ``cls`` into ``(entity p x)`` for every crosswalk match."""
    nodes = G.typed(quads, cls, None, "x")
    hits = G.edges(quads, p, None, "x", "old").join(nodes, ["g", "x"], "left_semi").join(xw, ["g", "old"])
    return G.replace(quads, hits, G.iri_quad("g", "x", p, "old"), G.iri_quad("g", "new", p, "x"), [p])


def entity_crosswalk(quads: DataFrame, cfg: V.MigrationConfig, resource: str, cls: str) -> DataFrame:
    return G.stub_crosswalk(quads, cfg, resource, cls).select("g", "old", "new")


def relink_case_parties(quads: DataFrame, xw: DataFrame, p: str) -> G.Rewrite:
    cases = G.typed(quads, V.DOSSIER + "Dossier", None, "x")
    hits = G.edges(quads, p, None, "x", "old").join(cases, ["g", "x"], "left_semi").join(xw, ["g", "old"])
    return G.replace(quads, hits, G.iri_quad("g", "x", p, "old"), G.iri_quad("g", "x", p, "new"), [p])


def adopt(quads: DataFrame, cfg: V.MigrationConfig, cls: str, p: str) -> G.Rewrite:
    """Replace a child's ``crm:parentId`` by ``(customer card p child)`` for every card with that uid."""
    children = G.typed(quads, cls, None, "x")
    parent = G.with_predicate(quads, cfg.crm + "parentId").join(
        children.withColumnRenamed("x", "s"), ["g", "s"], "left_semi")
    cards = G.typed(quads, V.VCARD + "VCard", None, "card")
    uids = G.values(quads, HAS_UID, None, "card", "uid").where(F.col("dt") == V.XSD_INTEGER).select("g", "card", "uid")
    cards = cards.join(uids, ["g", "card"])
    hits = parent.join(cards, (parent["g"] == cards["g"]) & (parent["o"] == cards["uid"])).select(
        parent["g"], parent["s"], parent["p"], parent["o"], parent["o_kind"], parent["dt"], parent["lang"], cards["card"])
    return G.replace(quads, hits, M.QUAD_COLS, G.iri_quad("g", "card", p, "s"), [cfg.crm + "parentId", p])


class CustomerGraphs:
    """Conversions of the customer stage, built and materialized once per use."""

    def __init__(self, ctx: Context):
        self.ctx = ctx
        self._cache: dict = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            ctx = self.ctx
            job = {
                "customers": P.customers, "contacts": P.contacts, "buildings": P.buildings,
                "telephones": P.telephones, "emails": P.emails, "customer_ids": P.customer_ids,
            }.get(name)
            df = job(ctx).quads if job is not None else CS.case_quads(ctx)
            self._cache[name] = ctx.stage(df, name)
        return self._cache[name]

    def union(self, *names: str) -> DataFrame:
        return self.ctx.stage(M.union_all([self.get(n) for n in names]).distinct(), "customer-graph")


def _phone_rows(ctx: Context, kind: str) -> DataFrame:
    cfg = ctx.cfg
    owners = ctx.t.parties.where(F.col("kind") == kind).select(F.col("data_id").alias("_o"), F.col("number").alias("_num"))
    ph = P.distinct_phones(ctx).join(owners, F.col("owner_id") == F.col("_o")).drop("_o")
    return ph.withColumn("x", terms.entity_iri(cfg, "telephones", P.phone_uuid(cfg)))


def _email_rows(ctx: Context, kind: str) -> DataFrame:
    cfg = ctx.cfg
    rows = P.email_rows(ctx).where(F.col("owner_kind") == P.KINDS[kind])
    return rows.withColumn("x", terms.entity_iri(cfg, "emails", terms.mint_uuid(cfg.namespace, "emails", F.col("data_id"), F.col("slot"))))


def _attached(after: DataFrame, p: str, cls: str) -> DataFrame:
    """``(x, data_id)``: nodes now linked by ``(entity p x)`` from an entity of ``cls``."""
    ents = G.typed(after, cls, None, "e").join(G.identifiers(after).select("g", F.col("s").alias("e"), F.col("id").alias("data_id")), ["g", "e"])
    return G.edges(after, p, None, "e", "x").join(ents, ["g", "e"]).select("x", F.col("data_id").cast("long").alias("data_id")).distinct()


# Query entry points.


def rekey_phone_owners_report(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct phone of a customer: the customer number its owner link now uses."""
    ctx = context(spark, root).only(*IDENTITY, HAS_PHONE)
    cg = CustomerGraphs(ctx)
    base = ctx.tables(M.union_all([cg.get("telephones"), cg.get("customer_ids")]).distinct(), "customer-graph")
    after = rekey_phone_owners(base, cg.get("customer_ids"), ctx.cfg).stored(run_folder(spark, "rekey-phones"))
    links = G.edges(after, HAS_PHONE, None, "x", "o").select("x", _suffix("o").cast("long").alias("customer_number"))
    return _phone_rows(ctx, "KLA").join(links, "x", "left").select(
        "owner_id", "area_code", "number", "type_id", "customer_number")


def prune_string_uids_report(spark: SparkSession, root: str) -> DataFrame:
    """Per customer number used by a case that received a text uid: whether a text uid is left."""
    ctx = context(spark, root).only(*IDENTITY, HAS_UID, V.SCHEMA + "customer")
    cg = CustomerGraphs(ctx)
    base = cg.union("cases", "customer_ids", "emails", "customers")
    after = prune_string_uids(base).graph
    refs = case_customers(base).withColumnRenamed("ref", "s")
    had = G.with_predicate(base, HAS_UID).where(F.col("dt") == V.XSD_STRING).join(refs, ["g", "s"], "left_semi").select("s").distinct()
    left = G.with_predicate(after, HAS_UID).where(F.col("dt") == V.XSD_STRING).select("s").distinct().withColumn("left", F.lit(True))
    return had.join(left, "s", "left").select(_suffix("s").cast("long").alias("customer_number"),
                                              F.coalesce("left", F.lit(False)).alias("text_uid_left"))


def relink_case_customers_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (case, customer number, customer row key) after pointing cases at customer cards."""
    ctx = context(spark, root).only(*IDENTITY, HAS_UID, V.SCHEMA + "customer")
    cg = CustomerGraphs(ctx)
    base = cg.union("cases", "customers")
    after = relink_case_customers(base, customer_crosswalk(base, ctx.cfg)).graph
    cases = G.typed(after, V.DOSSIER + "Dossier", None, "case").join(
        G.identifiers(after).select("g", F.col("s").alias("case"), F.col("id").alias("case_identifier")), ["g", "case"])
    links = G.edges(after, V.SCHEMA + "customer", None, "case", "o").join(cases, ["g", "case"])
    cards = G.typed(after, V.VCARD + "VCard", None, "o")
    card_ids = G.identifiers(after).select("g", F.col("s").alias("o"), F.col("id").alias("data_id"))
    card_uid = G.values(after, HAS_UID, None, "o", "uid").where(F.col("dt") == V.XSD_INTEGER).select("g", "o", "uid")
    matched = links.join(cards, ["g", "o"], "left_semi").join(card_ids, ["g", "o"]).join(card_uid, ["g", "o"]).select(
        "case_identifier", F.col("uid").cast("long").alias("customer_number"), F.col("data_id").cast("long").alias("data_id"))
    unmatched = links.join(cards, ["g", "o"], "left_anti").select(
        "case_identifier", _suffix("o").cast("long").alias("customer_number"), F.lit(None).cast("long").alias("data_id"))
    return matched.unionByName(unmatched).distinct()


def _phones_report(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ctx = context(spark, root).only(*IDENTITY, HAS_UID, HAS_PHONE)
    cfg = ctx.cfg
    cg = CustomerGraphs(ctx)
    name, cls, res = {"KLA": ("customers", V.VCARD + "VCard", "customers"),
                      "CON": ("contacts", V.NCO + "Contact", "contacts"),
                      "GEB": ("buildings", V.GEBOUW + "Gebouw", "buildings")}[kind]
    if kind == "KLA":
        base = rekey_phone_owners(cg.union("telephones", "customer_ids", name), cg.get("customer_ids"), cfg).graph
        xw = customer_crosswalk(base, cfg)
    else:
        base = cg.union("telephones", name)
        xw = entity_crosswalk(base, cfg, res, cls)
    after = attach(base, xw, HAS_PHONE, V.VCARD + "Telephone").graph
    att = _attached(after, HAS_PHONE, cls)
    # One row per phone node and entity: phones that differ only in columns not shown stay apart.
    return _phone_rows(ctx, kind).join(att.select("x", "data_id").distinct(), "x").select(
        "data_id", "area_code", "number", "type_id")


def _emails_report(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ctx = context(spark, root).only(*IDENTITY, HAS_UID, HAS_EMAIL)
    cfg = ctx.cfg
    cg = CustomerGraphs(ctx)
    name, cls, res = {"KLA": ("customers", V.VCARD + "VCard", "customers"),
                      "CON": ("contacts", V.NCO + "Contact", "contacts"),
                      "GEB": ("buildings", V.GEBOUW + "Gebouw", "buildings")}[kind]
    base = cg.union("emails", name)
    xw = customer_crosswalk(base, cfg) if kind == "KLA" else entity_crosswalk(base, cfg, res, cls)
    after = attach(base, xw, HAS_EMAIL, V.VCARD + "Email").graph
    att = _attached(after, HAS_EMAIL, cls)
    return _email_rows(ctx, kind).drop("data_id").join(att, "x").select("data_id", "slot", "value")


def attach_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones of customer parties given to every customer card with the owner's number."""
    return _phones_report(spark, root, "KLA")


def attach_contact_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones of contact parties given to the contact entity."""
    return _phones_report(spark, root, "CON")


def attach_building_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones of building parties given to the building entity."""
    return _phones_report(spark, root, "GEB")


def attach_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mails of customer parties given to every customer card with the same number."""
    return _emails_report(spark, root, "KLA")


def attach_contact_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mails of contact parties given to the contact entity."""
    return _emails_report(spark, root, "CON")


def attach_building_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mails of building parties given to the building entity."""
    return _emails_report(spark, root, "GEB")


def _case_party_report(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ctx = context(spark, root)
    cfg = ctx.cfg
    cg = CustomerGraphs(ctx.only(*IDENTITY, cfg.crm + "contact", cfg.crm + "building"))
    name, cls, p, out = {"CON": ("contacts", V.NCO + "Contact", cfg.crm + "contact", "contact_data_id"),
                         "GEB": ("buildings", V.GEBOUW + "Gebouw", cfg.crm + "building", "building_data_id")}[kind]
    base = cg.union("cases", name)
    after = relink_case_parties(base, entity_crosswalk(base, cfg, name, cls), p).graph
    ids = G.identifiers(after)
    cases = G.typed(after, V.DOSSIER + "Dossier", None, "case").join(
        ids.select("g", F.col("s").alias("case"), F.col("id").alias("case_identifier")), ["g", "case"])
    ents = G.typed(after, cls, None, "o").join(ids.select("g", F.col("s").alias("o"), F.col("id").alias("pid")), ["g", "o"])
    return G.edges(after, p, None, "case", "o").join(cases, ["g", "case"]).join(ents, ["g", "o"]).select(
        "case_identifier", F.col("pid").cast("long").alias(out)).distinct()


def relink_case_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Case contact links pointed at the converted contact entities."""
    return _case_party_report(spark, root, "CON")


def relink_case_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Case building links pointed at the converted building entities."""
    return _case_party_report(spark, root, "GEB")


def _adopt_report(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ctx = context(spark, root)
    cfg = ctx.cfg
    cg = CustomerGraphs(ctx.only(*IDENTITY, HAS_UID, cfg.crm + "parentId"))
    name, cls, p, out = {"CON": ("contacts", V.NCO + "Contact", V.NCO + "representative", "contact_data_id"),
                         "GEB": ("buildings", V.GEBOUW + "Gebouw", V.SCHEMA + "affiliation", "building_data_id")}[kind]
    after = adopt(cg.union("customers", name), cfg, cls, p).graph
    ids = G.identifiers(after)
    cards = G.typed(after, V.VCARD + "VCard", None, "card").join(
        ids.select("g", F.col("s").alias("card"), F.col("id").alias("cid")), ["g", "card"])
    kids = G.typed(after, cls, None, "kid").join(ids.select("g", F.col("s").alias("kid"), F.col("id").alias("kid_id")), ["g", "kid"])
    return G.edges(after, p, None, "card", "kid").join(cards, ["g", "card"]).join(kids, ["g", "kid"]).select(
        F.col("cid").cast("long").alias("customer_data_id"), F.col("kid_id").cast("long").alias(out)).distinct()


def adopt_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts linked from every customer card whose number is their parent number."""
    return _adopt_report(spark, root, "CON")


def adopt_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Buildings linked from every customer card whose number is their parent number."""
    return _adopt_report(spark, root, "GEB")


def customer_stage(ctx: Context, graph: PredicateTables) -> PredicateTables:
    """Apply the party link rewrites to a graph holding the party conversions.

    Each rewrite stores the predicates it changed, so the next one plans against
    stored data instead of re-planning every earlier step.  Rewrites of the same
    predicate run in order: customers, contacts, buildings.
    """
    cfg = ctx.cfg
    g = G.chained(graph, {"prune-uids": prune_string_uids})
    customers, contacts, buildings = at_once(ctx.spark, [
        lambda: ctx.stage(customer_crosswalk(g, cfg), "customer-crosswalk"),
        lambda: ctx.stage(entity_crosswalk(g, cfg, "contacts", V.NCO + "Contact"), "contacts-crosswalk"),
        lambda: ctx.stage(entity_crosswalk(g, cfg, "buildings", V.GEBOUW + "Gebouw"), "buildings-crosswalk"),
    ])
    attached = lambda p, cls: {
        f"{name}-{p.rpartition('#')[2]}": lambda g, xw=xw: attach(g, xw, p, cls)
        for name, xw in (("customers", customers), ("contacts", contacts), ("buildings", buildings))
    }
    return G.side_by_side(g, [
        {"case-customers": lambda g: relink_case_customers(g, customers)},
        {"case-contacts": lambda g: relink_case_parties(g, contacts, cfg.crm + "contact")},
        {"case-buildings": lambda g: relink_case_parties(g, buildings, cfg.crm + "building")},
        {"adopt-contacts": lambda g: adopt(g, cfg, V.NCO + "Contact", V.NCO + "representative"),
         "adopt-buildings": lambda g: adopt(g, cfg, V.GEBOUW + "Gebouw", V.SCHEMA + "affiliation")},
        attached(HAS_PHONE, V.VCARD + "Telephone"),
        attached(HAS_EMAIL, V.VCARD + "Email"),
    ])


KIND_CLASSES = (("customer", V.VCARD + "VCard", None), ("contact", V.NCO + "Contact", V.NCO + "representative"),
                ("building", V.GEBOUW + "Gebouw", V.SCHEMA + "affiliation"))


def stage_summary(graph: G.Graph, ctx: Context) -> DataFrame:
    """Per party kind: entities, attached phones and e-mails, and adopted children."""
    g = ctx.cfg.graph
    ents = M.union_all([G.typed(graph, cls, g, "e").withColumn("kind", F.lit(kind)) for kind, cls, _ in KIND_CLASSES])
    entities = ents.groupBy("kind").agg(F.count(F.lit(1)).alias("entities"))

    def attached(p: str, out: str) -> DataFrame:
        e = G.edges(graph, p, g, "e", "x").join(ents, ["g", "e"])
        return e.groupBy("kind").agg(F.countDistinct("e", "x").alias(out))

    links = M.union_all([G.edges(graph, link, g, "c", "e").join(ents.where(F.col("kind") == kind), ["g", "e"])
                         for kind, _, link in KIND_CLASSES if link is not None])
    adopted = links.groupBy("kind").agg(F.countDistinct("e").alias("adopted"))
    out = entities.join(attached(HAS_PHONE, "phones"), "kind", "left").join(attached(HAS_EMAIL, "emails"), "kind", "left")
    out = out.join(adopted, "kind", "left")
    return out.select(
        "kind", "entities", F.coalesce("phones", F.lit(0)).alias("phones"), F.coalesce("emails", F.lit(0)).alias("emails"),
        F.when(F.col("kind") == "customer", F.lit(None).cast("long")).otherwise(F.coalesce("adopted", F.lit(0))).alias("adopted"),
    )


def migrate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer, contact and building conversions with their link rewrites, as one stage.

    Returns one row per party kind with entity, phone, e-mail and adoption
    counts read from the stage's stored output.
    """
    ctx = context(spark, root)
    jobs = (P.customers, P.contacts, P.buildings, P.telephones, P.emails, P.customer_ids,
            CS.request_cases, CS.intervention_cases, CS.invoice_cases)
    base = ctx.tables(graph_of([job(ctx) for job in jobs]), "customer-graph")
    base = rekey_phone_owners(base, P.customer_ids(ctx).quads, ctx.cfg).stored(run_folder(spark, "rekey-phones"))
    return stage_summary(customer_stage(ctx, base), ctx)
