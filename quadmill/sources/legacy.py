"""Legacy CRM tables with declared schemas.

Every source is read with its declared ``StructType``: a column that drifts
in type fails at read time instead of silently converting, and a column a
job does not select is pruned at the scan.  Tables come either from Parquet
exports (``read_table``) or straight from the operational database over JDBC
(``read_jdbc``), partitioned on the table's numeric key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PARTY = (
    "data_id long, kind string, number long, parent_number long, honorific_id long, language_id long, "
    "country_id long, prefix string, name string, suffix string, address1 string, address2 string, "
    "address3 string, postcode string, town string, url string, remark string, memo string, "
    "vat_number string, email string, email2 string, keywords array<string>, is_company boolean, "
    "print_prefix boolean, print_suffix boolean, print_before boolean, registered_at timestamp_ntz"
)

_SNAPSHOT = ", ".join(
    f"{role}_{f} string"
    for role in ("buyer", "contact", "building")
    for f in ("name", "prefix", "suffix", "address1", "address2", "address3", "postcode", "town")
)

SCHEMAS: dict[str, str] = {
    "parties": _PARTY,
    "phones": "owner_id long, type_id long, country_id long, seq long, area_code string, number string, memo string",
    "staff": "staff_id long, kind long, last_name string, first_name string, initials string, employed boolean, "
    "takes_requests boolean",
    "requests": "request_id long, customer_number long, contact_pos long, building_pos long, way_of_entry_id long, "
    "origin_intervention_id long, visitor string, clerk string, description string, remark string, "
    "cancellation_reason string, has_visit boolean, requested_at timestamp_ntz, cancelled_at timestamp_ntz, "
    "visit_id long, visit_at timestamp_ntz, visit_customer_number long, visit_building_pos long, "
    "visit_calendar_id string, visit_subject string, visit_remark string",
    "offers": "offer_id long, request_id long, customer_number long, building_pos long, vat_rate_id long, "
    "offer_number string, offer_currency string, order_currency string, intro string, outro string, "
    "doc_version string, reference string, remark string, close_reason string, planning_calendar_id string, "
    "expected_date string, required_date string, fixed_date string, offer_amount decimal(19,4), "
    "order_total decimal(19,4), planned_hours double, planned_men double, ordered boolean, "
    "deposit_needed boolean, placement boolean, to_deliver boolean, product_ready boolean, "
    "order_closed boolean, production_slip boolean, offered_at timestamp_ntz, ordered_at timestamp_ntz, "
    "technician_ids array<long>",
    "offer_lines": "line_id long, offer_id long, vat_rate_id long, seq long, currency string, description string, "
    "amount decimal(19,4)",
    "interventions": "intervention_id long, customer_number long, contact_pos long, building_pos long, "
    "employee_id long, way_of_entry_id long, origin_order_id long, description string, comment string, "
    "cancellation_reason string, persons double, reported_at timestamp_ntz, cancelled_at timestamp_ntz, "
    "technician_ids array<long>",
    "appointments": "appointment_id long, intervention_id long, calendar_id string, subject string, "
    "starts_at timestamp_ntz",
    "invoices": "invoice_id long, number long, offer_id long, intervention_id long, customer_number long, "
    "contact_pos long, building_pos long, vat_rate_id long, currency string, origin string, outro string, "
    "reference string, remark string, net_amount decimal(19,4), base_amount decimal(19,4), "
    "vat_amount decimal(19,4), is_credit_note boolean, production_slip boolean, certificate boolean, "
    "certificate_returned boolean, invoiced_at timestamp_ntz, due_at timestamp_ntz, booked_at timestamp_ntz, "
    "paid_at timestamp_ntz, closed_at timestamp_ntz, " + _SNAPSHOT + ", buyer_country_id long, "
    "contact_country_id long, building_country_id long, buyer_language_id long, contact_language_id long, "
    "buyer_vat_number string, buyer_is_company boolean, worked_by array<string>",
    "invoice_lines": "line_id long, order_id long, invoice_id long, vat_rate_id long, seq long, currency string, "
    "description string, amount decimal(19,4)",
    "invoice_extras": "extra_id long, invoice_id long, seq long, unit_code string, description string, "
    "quantity double, net_amount decimal(19,4)",
    "deposits": "deposit_id long, offer_id long, amount decimal(19,4), is_deposit boolean, invoice_id long",
}

# Row key of each table (phones have none).
KEYS: dict[str, str | None] = {
    "parties": "data_id",
    "phones": None,
    "staff": "staff_id",
    "requests": "request_id",
    "offers": "offer_id",
    "offer_lines": "line_id",
    "interventions": "intervention_id",
    "appointments": "appointment_id",
    "invoices": "invoice_id",
    "invoice_lines": "line_id",
    "invoice_extras": "extra_id",
    "deposits": "deposit_id",
}

# Columns that split a table for a parallel read; phones have no key of their own.
SLICED_BY = {**KEYS, "phones": "owner_id"}


def schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one legacy table exported as ``{root}/{name}.parquet`` with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.schema(schema(name)).parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str,
    properties: dict,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a legacy table from the operational database in parallel slices.

    The table is split on its ``SLICED_BY`` column between ``bounds`` (looked up with
    one MIN/MAX query when not given), so each executor pulls one range.  The
    result is cast to the declared schema.
    """
    key = SLICED_BY.get(name)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if key is not None:
        if bounds is None:
            lo_hi = (
                spark.read.format("jdbc").option("url", url)
                .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {dbtable}")
                .options(**properties).load().first()
            )
            bounds = (int(lo_hi["lo"] or 0), int(lo_hi["hi"] or 0) + 1)
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    sch = schema(name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in sch.fields])


@dataclass
class LegacyTables:
    """Lazy handle on the legacy tables of one export folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def tables(spark: SparkSession, root: str) -> LegacyTables:
    return LegacyTables(spark, root)
