"""Parties: customers, contacts and buildings, their phones, e-mails and the
customer-number crosswalk.

The party table holds three kinds in one key space of row keys (``data_id``)
while customers are also addressed by customer number.  Jobs here keep both:
entities are minted from the row key, stubs use the key the legacy link
carried, and the rewrites in ``plans.customer_links`` join them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import cleaning as C
from quadmill.functions import terms
from quadmill.operators import mapping as M
from quadmill.plans.context import Context, JobOutput, context

KINDS = {"KLA": "customer", "CON": "contact", "GEB": "building"}
RESOURCES = {"customer": "customers", "contact": "contacts", "building": "buildings"}
CLASSES = {"customer": V.VCARD + "VCard", "contact": V.NCO + "Contact", "building": V.GEBOUW + "Gebouw"}

PHONE_COLS = ["owner_id", "type_id", "country_id", "seq", "area_code", "number", "memo"]


def kind_name(c) -> F.Column:
    expr = None
    for code, name in KINDS.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def owner_resource(kind_col) -> F.Column:
    expr = None
    for name, res in RESOURCES.items():
        expr = F.when(kind_col == name, F.lit(res)) if expr is None else expr.when(kind_col == name, F.lit(res))
    return expr


def owner_stub(cfg: V.MigrationConfig, kind_col, key_col) -> F.Column:
    return F.when(
        kind_col.isNotNull() & key_col.isNotNull(),
        F.concat(F.lit(cfg.base + "/"), owner_resource(kind_col), F.lit("/"), key_col.cast("string")),
    )


def distinct_phones(ctx: Context) -> DataFrame:
    """Phone rows with exact repeats collapsed (phones have no key)."""
    return ctx.t.phones.select(*PHONE_COLS).distinct()


def phone_uuid(cfg: V.MigrationConfig) -> F.Column:
    return terms.mint_uuid(cfg.namespace, "telephones", *[F.col(c) for c in PHONE_COLS])


def telephones(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    owners = ctx.t.parties.select(F.col("data_id").alias("_owner"), kind_name(F.col("kind")).alias("owner_kind"))
    owners = owners.where(F.col("owner_kind").isNotNull())
    src = distinct_phones(ctx).join(owners, F.col("owner_id") == F.col("_owner"), "inner").drop("_owner")
    src = ctx.resolve(src, F.col("country_id"), ctx.countries, "country_iri")
    src = src.select(
        "*",
        C.clean_phone("area_code", "number").alias("value"),
        F.coalesce(F.col("seq"), F.lit(1).cast("long")).alias("position"),
        F.col("memo").alias("note"),
        F.coalesce(F.col("type_id") == 2, F.lit(False)).alias("fax"),
        phone_uuid(cfg).alias("uuid"),
    )
    src = src.withColumn("s", terms.entity_iri(cfg, "telephones", "uuid"))
    owner = owner_stub(cfg, F.col("owner_kind"), F.col("owner_id"))
    quads = ctx.statements(
        src,
        [
            M.a("s", V.VCARD + "Telephone"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.string("s", V.VCARD + "hasValue", "value"),
            M.integer("s", V.SCHEMA + "position", "position"),
            M.string("s", V.VCARD + "hasNote", "note"),
            M.iri("s", V.VCARD + "hasTelephone", owner),
            M.iri("s", V.VCARD + "hasCountryName", "country_iri"),
            M.iri("s", V.DCT + "type", F.when(F.col("fax"), F.lit(V.VCARD + "Fax")).otherwise(F.lit(V.VCARD + "Voice"))),
            M.string(owner, V.DCT + "identifier", F.col("owner_id").cast("string")),
        ],
    )
    rows = src.select(
        "owner_id", "owner_kind", "value", "position", "note", "fax", "country_id", "area_code", "number", "type_id"
    )
    return JobOutput("convert_telephones", rows, quads, sensitive=True)


def email_rows(ctx: Context) -> DataFrame:
    p = ctx.t.parties
    slots = p.select(
        "data_id", "kind", "number",
        F.inline(F.array(
            F.struct(F.lit(1).cast("long").alias("slot"), F.col("email").alias("address")),
            F.struct(F.lit(2).cast("long").alias("slot"), F.col("email2").alias("address")),
        )),
    ).where(F.col("address").isNotNull())
    kind = kind_name(F.col("kind"))
    return slots.select(
        "data_id",
        "slot",
        C.clean_email("address").alias("value"),
        kind.alias("owner_kind"),
        F.when(F.col("kind") == "KLA", F.col("number")).otherwise(F.col("data_id")).alias("owner_number"),
        F.col("number").cast("string").alias("uid"),
    )


def emails(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    rows = email_rows(ctx)
    src = rows.withColumn("uuid", terms.mint_uuid(cfg.namespace, "emails", F.col("data_id"), F.col("slot")))
    src = src.withColumn("s", terms.entity_iri(cfg, "emails", "uuid"))
    owner = owner_stub(cfg, F.col("owner_kind"), F.col("owner_number"))
    quads = ctx.statements(
        src,
        [
            M.a("s", V.VCARD + "Email"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.iri("s", V.VCARD + "hasValue", "value"),
            M.iri("s", V.VCARD + "hasEmail", owner),
            M.string(owner, V.DCT + "identifier", F.col("data_id").cast("string")),
            M.string(owner, V.VCARD + "hasUID", "uid"),
        ],
    )
    return JobOutput("convert_emails", rows, quads, sensitive=True)


def customer_ids(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    rows = ctx.t.parties.where(F.col("kind") == "KLA").select(
        "data_id", "number", F.col("number").cast("string").alias("uid")
    )
    ref = terms.stub_iri(cfg, "customers", "number")
    quads = ctx.statements(
        rows,
        [
            M.string(ref, V.DCT + "identifier", F.col("data_id").cast("string")),
            M.string(ref, V.VCARD + "hasUID", "uid"),
        ],
    )
    return JobOutput("convert_customer_ids", rows, quads, sensitive=True, rows_per_file=cfg.identifier_rows_per_file)


def _party_common(ctx: Context, kind: str) -> DataFrame:
    p = ctx.t.parties.where(F.col("kind") == kind)
    p = p.withColumn("language", C.language_tag(F.col("language_id")))
    p = ctx.resolve(p, F.col("language_id"), ctx.languages, "language_iri")
    p = ctx.resolve(p, F.col("country_id"), ctx.countries, "country_iri")
    labels = ctx.honorific_labels.select(
        F.col("key").alias("_hon_key"), F.col("lang").alias("_hon_lang"), F.col("label").alias("honorific")
    )
    p = p.join(
        F.broadcast(labels),
        (F.col("honorific_id").cast("string") == F.col("_hon_key")) & (F.col("language") == F.col("_hon_lang")),
        "left",
    ).drop("_hon_key", "_hon_lang")
    return p.select(
        "*",
        F.col("prefix").alias("given_name"),
        F.col("name").alias("family_name"),
        F.col("suffix").alias("honorific_suffix"),
        C.clean_vat_number("vat_number").alias("vat_id"),
        F.col("remark").alias("note"),
        F.col("registered_at").alias("created"),
        C.street_block("address1", "address2", "address3").alias("street"),
        F.coalesce("print_prefix", F.lit(False)).alias("print_prefix_"),
        F.coalesce("print_suffix", F.lit(False)).alias("print_suffix_"),
        F.coalesce("print_before", F.lit(False)).alias("print_in_front"),
    )


def _party_triples(cfg: V.MigrationConfig, name: str) -> list:
    addr = "address"
    return [
        M.a("s", CLASSES[name]),
        M.string("s", V.MU + "uuid", "uuid"),
        M.string("s", V.DCT + "identifier", F.col("data_id").cast("string")),
        M.lang_string("s", V.VCARD + "hasHonorificPrefix", "honorific", F.coalesce(F.col("language"), F.lit(""))),
        M.string("s", V.VCARD + "hasGivenName", "given_name"),
        M.string("s", V.VCARD + "hasFamilyName", "family_name"),
        M.string("s", V.VCARD + "hasHonorificSuffix", "honorific_suffix"),
        M.string("s", V.SCHEMA + "vatID", "vat_id"),
        M.string("s", V.VCARD + "hasUrl", "url"),
        M.string("s", V.VCARD + "hasNote", "note"),
        M.datetime("s", V.DCT + "created", "created"),
        M.iri("s", V.VCARD + "hasLanguage", "language_iri"),
        M.boolean("s", cfg.crm + "printPrefix", "print_prefix_"),
        M.boolean("s", cfg.crm + "printSuffix", "print_suffix_"),
        M.boolean("s", cfg.crm + "printSuffixInFront", "print_in_front"),
        M.iri("s", V.VCARD + "hasAddress", addr),
        M.a(addr, V.VCARD + "Address"),
        M.string(addr, V.MU + "uuid", "address_uuid"),
        M.string(addr, V.VCARD + "hasStreetAddress", "street"),
        M.string(addr, V.VCARD + "hasPostalCode", "postcode"),
        M.string(addr, V.VCARD + "hasLocality", "town"),
        M.iri(addr, V.VCARD + "hasCountryName", "country_iri"),
    ]


def _mint(cfg: V.MigrationConfig, df: DataFrame, name: str) -> DataFrame:
    res = RESOURCES[name]
    df = df.withColumn("uuid", terms.mint_uuid(cfg.namespace, res, F.col("data_id")))
    df = df.withColumn("s", terms.entity_iri(cfg, res, "uuid"))
    df = df.withColumn("address_uuid", terms.mint_uuid(cfg.namespace, "addresses", name, F.col("data_id")))
    return df.withColumn("address", terms.entity_iri(cfg, "addresses", "address_uuid"))


def customers(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    p = _mint(cfg, _party_common(ctx, "KLA"), "customer")
    p = p.withColumn("keyword_list", C.split_labels(F.col("keywords")))
    p = p.withColumn("org", F.coalesce(F.col("is_company"), F.lit(False)))
    ref = terms.stub_iri(cfg, "customers", "number")
    quads = ctx.statements(
        p,
        _party_triples(cfg, "customer")
        + [
            M.iri("s", V.DCT + "type", F.when(F.col("org"), F.lit(V.VCARD + "Organization")).otherwise(F.lit(V.VCARD + "Individual"))),
            M.integer("s", V.VCARD + "hasUID", "number"),
            M.integer(ref, V.VCARD + "hasUID", "number"),
            M.string("s", cfg.crm + "memo", "memo"),
        ],
    )
    kw = p.select("s", F.explode("keyword_list").alias("keyword"))
    quads = quads.unionByName(ctx.statements(kw, [M.string("s", V.SCHEMA + "keywords", "keyword")]))
    rows = p.select(
        "data_id", F.col("number").alias("uid"),
        F.when(F.col("org"), F.lit("organization")).otherwise(F.lit("individual")).alias("kind"),
        "given_name", "family_name", "honorific_suffix", "vat_id", "url", "note", "memo", "created", "language",
        "street", "postcode", "town", "country_id", F.col("print_prefix_").alias("print_prefix"),
        F.col("print_suffix_").alias("print_suffix"), "print_in_front", F.col("keyword_list").alias("keywords"),
    )
    return JobOutput("convert_customers", rows, quads, sensitive=True)


def _child_parties(ctx: Context, code: str, name: str) -> JobOutput:
    cfg = ctx.cfg
    p = _mint(cfg, _party_common(ctx, code), name)
    quads = ctx.statements(
        p,
        _party_triples(cfg, name)
        + [
            M.integer("s", V.SCHEMA + "position", "number"),
            M.integer("s", cfg.crm + "parentId", "parent_number"),
        ],
    )
    rows = p.select(
        "data_id", F.col("number").alias("position"), "parent_number", "given_name", "family_name",
        "honorific_suffix", "vat_id", "url", "note", "created", "language", "street", "postcode", "town",
        "country_id", F.col("print_prefix_").alias("print_prefix"), F.col("print_suffix_").alias("print_suffix"),
        "print_in_front",
    )
    return JobOutput(f"convert_{RESOURCES[name]}", rows, quads, sensitive=True)


def contacts(ctx: Context) -> JobOutput:
    return _child_parties(ctx, "CON", "contact")


def buildings(ctx: Context) -> JobOutput:
    return _child_parties(ctx, "GEB", "building")


def convert_telephones(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned voice and fax numbers of known parties, linked to their owner."""
    ctx = context(spark, root)
    return ctx.written(telephones(ctx))


def convert_emails(spark: SparkSession, root: str) -> DataFrame:
    """Up to two mailto addresses per party."""
    ctx = context(spark, root)
    return ctx.written(emails(ctx))


def convert_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk from customer number to party row key, for every customer."""
    ctx = context(spark, root)
    return ctx.written(customer_ids(ctx))


def convert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer cards with names, address, language, memo, keywords and identifiers."""
    ctx = context(spark, root)
    return ctx.written(customers(ctx))


def convert_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact entities with position, parent number, names, address and language."""
    ctx = context(spark, root)
    return ctx.written(contacts(ctx))


def convert_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building entities with position, parent number, names, address and language."""
    ctx = context(spark, root)
    return ctx.written(buildings(ctx))
