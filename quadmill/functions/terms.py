"""Column builders for RDF terms: minted identities, IRIs and typed literals.

All builders return native Spark ``Column`` expressions, so term construction
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadmill import config as V


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*parts) -> Column:
    """Join key parts with '|', spelling a NULL part as '\\N'.

    Backslashes and bars inside a part are escaped, so different keys never give one text.

    A ``str`` part is a fixed role name; a ``Column`` part is a key column.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", *[F.coalesce(F.regexp_replace(c.cast("string"), r"([\\|])", r"\\$1"), F.lit("\\N")) for c in cols])


def mint_uuid(namespace: str, resource: str, *key_parts) -> Column:
    """Deterministic uuid: md5 of namespace, resource and key, laid out 8-4-4-4-12.

    The version and variant digits are set to '8', so the value reads as a
    name-based uuid and is equal in every run that sees the same legacy key.
    """
    h = F.md5(F.concat_ws("|", F.lit(namespace), F.lit(resource), key_text(*key_parts)))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-8"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def entity_iri(cfg: V.MigrationConfig, resource: str, uuid_col) -> Column:
    """IRI of a minted entity: ``{base}/{resource}/{uuid}``."""
    return F.concat(F.lit(cfg.iri(resource)), _col(uuid_col))


def stub_iri(cfg: V.MigrationConfig, resource: str, key) -> Column:
    """IRI of a legacy stub, ``{base}/{resource}/{legacy id}``; NULL if the key is NULL."""
    k = _col(key)
    return F.when(k.isNotNull(), F.concat(F.lit(cfg.iri(resource)), k.cast("string")))


def decimal_text(c) -> Column:
    """Canonical decimal text: trailing zeros dropped but one fraction digit kept.

    12.5000 gives '12.5' and 100.0000 gives '100.0'.
    """
    s = _col(c).cast("decimal(38,4)").cast("string")
    return F.when(s.contains("."), F.regexp_replace(s, r"(\.\d+?)0+$", "$1")).otherwise(F.concat(s, F.lit(".0")))


def date_text(c) -> Column:
    return F.date_format(_col(c).cast("date"), "yyyy-MM-dd")


def datetime_text(c) -> Column:
    """xsd:dateTime text of a timestamp without zone; fraction only when non-zero."""
    ts = _col(c)
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
    )


def bool_text(c, null_as_false: bool = True) -> Column:
    b = _col(c)
    if null_as_false:
        b = F.coalesce(b, F.lit(False))
    return F.when(b, F.lit("true")).when(~b, F.lit("false"))


def int_text(c) -> Column:
    """Integer text; fractional values are truncated toward zero."""
    return _col(c).cast("long").cast("string")
