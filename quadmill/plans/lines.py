"""Priced lines: calculation lines, offer lines, invoice lines and invoice supplements.

Each job is a scan, a broadcast join to the VAT code list and an ``inline``
fan-out to quads.  The statements about a line are stored as they come, without
a shuffle; only the stubs that lines share are made distinct.  The largest
source, ``invoice_lines``, has one order holding a large share of all rows; the
stub ids are reduced in the map-side step of an aggregation, so that key never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill import config as V
from quadmill.functions import cleaning as C
from quadmill.functions import terms
from quadmill.operators import mapping as M
from quadmill.plans.context import Context, JobOutput, context, one_per_key, rejects


def _with_vat(ctx: Context, df: DataFrame, col: str = "vat_rate_id") -> DataFrame:
    """Resolve the VAT id through the code list: ``vat_iri``, the kept id and ``vat_unresolved``."""
    df = df.withColumn("vat_raw", F.col(col))
    df = ctx.resolve(df, F.col(col), ctx.vat_codes, "vat_iri")
    known = F.col("vat_iri").isNotNull()
    return df.withColumn("vat_unresolved", F.col("vat_raw").isNotNull() & ~known).withColumn(
        col, F.when(known, F.col("vat_raw"))
    )


def _repeats(rows: DataFrame, key: str) -> DataFrame:
    """Keys that several rows have, or that are null."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) | F.col(key).isNull()).select(key)


def _line_statements(ctx: Context, src: DataFrame, key: str, about: list[M.Triple], stubs: dict[str, str],
                     unique: bool = False) -> dict:
    """``own`` and ``shared`` statements: those ``about`` a line, and the identifiers of its ``stubs`` (resource -> column).

    Where rows may repeat a key, the statements of such rows count as shared.
    """
    named = [ctx.statements(src.select(c), M.stub_identifiers(ctx.cfg, resource, c)) for resource, c in stubs.items()]

    def own(rows: DataFrame) -> dict:
        def own_with(table: DataFrame) -> DataFrame:
            return ctx.statements(rows.join(table, key, "left"), about, [c for c in table.columns if c != key])

        return {"own": ctx.statements(rows, about), "own_with": own_with}

    if unique:
        return {**own(src), "shared": M.union_all(named)}
    repeats = _repeats(src, key).withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    return {**own(src.join(repeats, same, "left_anti")),
            "shared": M.union_all([ctx.statements(src.join(repeats, same, "left_semi"), about), *named])}


def calculation_lines(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    rows = ctx.t.offer_lines.select(F.col("line_id").alias("offer_line_id"), "amount", "currency")
    uuid = terms.mint_uuid(cfg.namespace, "calculation-lines", "offer-line", F.col("offer_line_id"))
    src = rows.withColumn("uuid", uuid).withColumn("s", terms.entity_iri(cfg, "calculation-lines", "uuid"))
    stub = terms.stub_iri(cfg, "offerlines", "offer_line_id")
    quads = _line_statements(
        ctx, src, "offer_line_id",
        [
            M.a("s", cfg.crm + "CalculationLine"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.iri("s", V.DCT + "isPartOf", stub),
            M.decimal("s", V.SCHEMA + "amount", "amount"),
            M.string("s", V.SCHEMA + "currency", "currency"),
            # Each offer line has a stub of its own.
            *M.stub_identifiers(cfg, "offerlines", "offer_line_id"),
        ],
        {},
    )
    return JobOutput("convert_calculation_lines", rows, **quads)


def offer_lines(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = _with_vat(ctx, ctx.t.offer_lines)
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "offerlines", "line", F.col("line_id")))
    src = src.withColumn("s", terms.entity_iri(cfg, "offerlines", "uuid"))
    quads = _line_statements(
        ctx, src, "line_id",
        [
            M.a("s", cfg.crm + "Offerline"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.decimal("s", V.SCHEMA + "amount", "amount"),
            M.string("s", V.SCHEMA + "currency", "currency"),
            M.string("s", V.DCT + "identifier", "line_id"),
            M.string("s", V.DCT + "description", "description"),
            M.integer("s", V.SCHEMA + "position", "seq"),
            M.iri("s", cfg.pricing + "hasVatRate", "vat_iri"),
            M.iri("s", V.DCT + "isPartOf", terms.stub_iri(cfg, "offers", "offer_id")),
        ],
        {"offers": "offer_id"},
    )
    rows = src.select(
        "line_id", "offer_id", F.col("seq").alias("position"), "description", "currency", "amount", "vat_rate_id",
        "vat_unresolved",
    )
    rej = rejects(src.where("vat_unresolved"), "convert_offer_lines", F.col("line_id"), "vat_rate_id", F.col("vat_raw"),
                  "unknown code")
    return JobOutput("convert_offer_lines", rows, rejects=rej, **quads)


def distinct_invoice_lines(ctx: Context) -> DataFrame:
    """Invoice lines with repeated deliveries collapsed to one row per line_id."""
    return one_per_key(ctx.t.invoice_lines, "line_id")


def invoice_lines(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = _with_vat(ctx, distinct_invoice_lines(ctx))
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "invoicelines", "line", F.col("line_id")))
    src = src.withColumn("s", terms.entity_iri(cfg, "invoicelines", "uuid"))
    quads = _line_statements(
        ctx, src, "line_id",
        [
            M.a("s", cfg.crm + "Invoiceline"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.decimal("s", V.SCHEMA + "amount", "amount"),
            M.string("s", V.SCHEMA + "currency", "currency"),
            M.string("s", V.DCT + "identifier", "line_id"),
            M.string("s", V.DCT + "description", "description"),
            M.integer("s", V.SCHEMA + "position", "seq"),
            M.iri("s", cfg.pricing + "hasVatRate", "vat_iri"),
            M.iri("s", V.PROV + "wasDerivedFrom", terms.stub_iri(cfg, "orders", "order_id")),
            M.iri("s", V.DCT + "isPartOf", terms.stub_iri(cfg, "invoices", "invoice_id")),
        ],
        {"orders": "order_id", "invoices": "invoice_id"}, unique=True,
    )
    rows = src.select(
        "line_id", "invoice_id", "order_id", F.col("seq").alias("position"), "description", "currency", "amount",
        "vat_rate_id", "vat_unresolved",
    )
    rej = rejects(src.where("vat_unresolved"), "convert_invoice_lines", F.col("line_id"), "vat_rate_id",
                  F.col("vat_raw"), "unknown code")
    return JobOutput("convert_invoice_lines", rows, rejects=rej, sensitive=True, **quads)


def supplement_source(ctx: Context, eur_only: bool = True) -> DataFrame:
    """Supplements joined to their invoice's currency, VAT id and buyer language."""
    inv = ctx.t.invoices.select(
        F.col("invoice_id").alias("_inv"), "currency", F.col("vat_rate_id"), "buyer_language_id"
    )
    if eur_only:
        inv = inv.where(F.col("currency") == "EUR")
    ex = ctx.t.invoice_extras
    return ex.join(inv, ex["invoice_id"] == inv["_inv"], "inner").drop("_inv")


def supplements(ctx: Context) -> JobOutput:
    cfg = ctx.cfg
    src = _with_vat(ctx, supplement_source(ctx))
    src = src.withColumn("amount", F.coalesce(F.col("net_amount"), F.lit(0).cast("decimal(19,4)")))
    src = src.withColumn(
        "text", C.quantity_description("quantity", "unit_code", "buyer_language_id", "description")
    )
    src = src.withColumn("uuid", terms.mint_uuid(cfg.namespace, "invoicelines", "supplement", F.col("extra_id")))
    src = src.withColumn("s", terms.entity_iri(cfg, "invoicelines", "uuid"))
    quads = ctx.statements(
        src,
        [
            M.a("s", cfg.crm + "Invoiceline"),
            M.const_iri("s", V.DCT + "type", cfg.crm + "AccessInvoiceSupplement"),
            M.string("s", V.MU + "uuid", "uuid"),
            M.decimal("s", V.SCHEMA + "amount", "amount"),
            M.string("s", V.SCHEMA + "currency", "currency"),
            M.string("s", V.DCT + "identifier", "extra_id"),
            M.string("s", V.DCT + "description", "text"),
            M.integer("s", V.SCHEMA + "position", "seq"),
            M.iri("s", cfg.pricing + "hasVatRate", "vat_iri"),
            M.iri("s", V.DCT + "isPartOf", terms.stub_iri(cfg, "invoices", "invoice_id")),
            *M.stub_identifiers(cfg, "invoices", "invoice_id"),
        ],
    )
    rows = src.select(
        "extra_id", "invoice_id", F.col("seq").alias("position"), "amount", "currency", "vat_rate_id",
        F.col("text").alias("description"),
    )
    return JobOutput("convert_supplements", rows, quads, sensitive=True)


def unit_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Supplement quantities rendered with unit labels in the buyer's language, for review."""
    ctx = context(spark, root)
    src = supplement_source(ctx, eur_only=False)
    return src.select(
        "extra_id",
        C.quantity_text("quantity").alias("qty_text"),
        C.unit_part("unit_code", "buyer_language_id", "label").alias("unit"),
        F.coalesce(F.col("unit_code").isin(*V.PRODUCT_UNITS.keys()), F.lit(False)).alias("known_unit"),
    )


def convert_calculation_lines(spark: SparkSession, root: str) -> DataFrame:
    """One calculation line per offer line, with its amount and currency."""
    ctx = context(spark, root)
    return ctx.written(calculation_lines(ctx))


def convert_offer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines with position, description, amount, resolved VAT rate and offer link."""
    ctx = context(spark, root)
    return ctx.written(offer_lines(ctx))


def convert_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines, one per line id, linked to their invoice and originating order."""
    ctx = context(spark, root)
    return ctx.written(invoice_lines(ctx))


def convert_supplements(spark: SparkSession, root: str) -> DataFrame:
    """Supplements of EUR invoices as invoice lines with a generated description."""
    ctx = context(spark, root)
    return ctx.written(supplements(ctx))
