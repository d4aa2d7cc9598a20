"""Column cleaners for legacy CRM text: phones, e-mails, VAT numbers, names,
addresses, time phrases, request numbers and localized amounts.

Each cleaner is a ``Column -> Column`` builder over native Spark functions, so
it runs vectorized inside the scan stage of whichever job uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadmill import config as V

# Whitespace as the legacy export understood it: space, tab, line feed,
# carriage return, form feed and vertical tab.
_WS = r"[ \t\n\r\f\x0B]"

# Leading time phrase of a calendar subject: a day part (GD, NM, VM), "vanaf"/"rond"
# followed by a time and "uur", a time with "uur" and an optional "(stipt)", or a
# range like "10-12".  It must start a line.
TIME_PHRASE = r"(?md)^(?:GD|NM|VM|(?:vanaf|rond)[\d:.\s]*uur|[\d:.\s]*uur\s(?:\(stipt\))?|[\d:.\s]*-\S*)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove all leading and trailing whitespace (including tabs and line breaks)."""
    return F.regexp_replace(_c(c), r"^[\s\x00]+|[\s\x00]+$", "")


def nullif_empty(c) -> Column:
    c = _c(c)
    return F.when(c != "", c)


def clean_phone(area, number) -> Column:
    """Area code and number joined, keeping digits 0-9 only; both NULL give ''."""
    return F.regexp_replace(F.concat(F.coalesce(_c(area), F.lit("")), F.coalesce(_c(number), F.lit(""))), "[^0-9]", "")


def clean_email(c) -> Column:
    """``mailto:`` IRI of an address with every whitespace character removed."""
    return F.concat(F.lit("mailto:"), F.regexp_replace(_c(c), _WS, ""))


def clean_vat_number(c) -> Column:
    """Keep ASCII letters, digits and '_' only."""
    return F.regexp_replace(_c(c), "[^A-Za-z0-9_]", "")


def join_non_null(sep: str, *cols) -> Column:
    """Join the non-NULL values with ``sep``; '' when all are NULL."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def display_name(prefix, name, suffix, honorific=None, honorific_first=None) -> Column:
    """Prefix, name and suffix joined by spaces, with the honorific first or last."""
    parts = [_c(prefix), _c(name), _c(suffix)]
    if honorific is None:
        return F.concat_ws(" ", *parts)
    h = _c(honorific)
    first = F.coalesce(_c(honorific_first), F.lit(False)) if honorific_first is not None else F.lit(False)
    return F.when(first, F.concat_ws(" ", h, *parts)).otherwise(F.concat_ws(" ", *parts, h))


def street_block(a1, a2, a3) -> Column:
    """Non-NULL address lines joined by line breaks; '' when all are NULL."""
    return F.concat_ws("\n", _c(a1), _c(a2), _c(a3))


def location(address, town) -> Column:
    """'street, town' with NULL parts skipped; NULL when nothing is left."""
    return nullif_empty(strip(F.concat_ws(", ", _c(address), _c(town))))


def time_phrase(subject) -> Column:
    """The leading time phrase of a subject, or NULL when there is none."""
    return nullif_empty(F.regexp_extract(_c(subject), TIME_PHRASE, 0))


def request_number(c) -> Column:
    """Digits grouped in threes with dots (1234567 -> '1.234.567'); NULL stays NULL."""
    return F.translate(F.format_number(_c(c), 0), ",", ".")


def localized_decimal(c) -> Column:
    """Two decimals (half to even), spaces between thousands, decimal comma; NULL gives ''."""
    return F.coalesce(F.translate(F.format_number(_c(c), 2), ",.", " ,"), F.lit(""))


def quantity_text(q) -> Column:
    """'' unless positive; the integer when whole; otherwise a localized decimal."""
    q = _c(q)
    whole = F.format_string("%.0f", q)
    return F.when(q.isNull() | (q <= 0), F.lit("")).when(q == F.floor(q), whole).otherwise(localized_decimal(q))


def unit_part(code, language_id, field: str) -> Column:
    """Dutch or French unit label (French for language 2), or the unit separator."""
    code = _c(code)
    fr = _c(language_id) == 2
    expr = None
    for unit, (nl_label, fr_label, sep) in V.PRODUCT_UNITS.items():
        if field == "sep":
            value = F.lit(sep)
        else:
            value = F.when(fr.isNotNull() & fr, F.lit(fr_label)).otherwise(F.lit(nl_label))
        expr = F.when(code == unit, value) if expr is None else expr.when(code == unit, value)
    none_nl, none_fr, none_sep = V.PRODUCT_UNITS["NONE"]
    default = F.lit(none_sep) if field == "sep" else F.lit(none_nl)
    return expr.otherwise(default)


def quantity_description(quantity, unit_code, language_id, text) -> Column:
    """Generated supplement text: quantity, separator, unit label, a space, the text; stripped."""
    return strip(
        F.concat(
            quantity_text(quantity),
            unit_part(unit_code, language_id, "sep"),
            unit_part(unit_code, language_id, "label"),
            F.lit(" "),
            F.coalesce(_c(text), F.lit("")),
        )
    )


def language_tag(c) -> Column:
    """Label language tag of a language id (1 nl, 2 fr, 4 du, 5 en); NULL otherwise."""
    c = _c(c)
    expr = None
    for k, tag in V.LANGUAGE_TAGS.items():
        expr = F.when(c == k, F.lit(tag)) if expr is None else expr.when(c == k, F.lit(tag))
    return expr


def split_labels(labels) -> Column:
    """Split a list of ';'-joined labels into distinct pieces, ascending.

    Empty trailing pieces are dropped (as the legacy list encoding did); other
    pieces keep their case and spaces.  NULL or empty lists give [].
    """
    empty = F.array().cast("array<string>")
    labels = F.filter(F.coalesce(_c(labels), empty), lambda x: x.isNotNull())

    def pieces(label):
        trimmed = F.regexp_replace(label, ";+$", "")
        return F.when(trimmed == "", empty).otherwise(F.split(trimmed, ";", -1))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(labels, pieces))))
