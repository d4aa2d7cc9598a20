"""Column cleaners on hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quadmill.functions import cleaning as C
from quadmill.functions import terms


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_phone_keeps_digits_only(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame(
        [("03", "/123.45.67"), (None, "+32 (0)3 123 45 67"), (None, None), ("0475", "bel na 18u")], "a string, n string"
    )
    got = [r[0] for r in df.select(C.clean_phone("a", "n")).collect()]
    assert got == ["031234567", "32031234567", "", "047518"]


def test_email_removes_all_whitespace_and_keeps_case(spark):
    # Made-up addresses for the test.
    got = one_col(spark, [" Jan.Peeters@Example.be ", "a\tb\nc\x0bd\x0ce@x", "   "], C.clean_email)
    assert got == ["mailto:Jan.Peeters@Example.be", "mailto:abcde@x", "mailto:"]


def test_vat_number_keeps_ascii_word_characters(spark):
    # Made-up VAT numbers for the test.
    got = one_col(spark, ["be 0123.456.789", "BE_01-23", "ßé12", None], C.clean_vat_number)
    assert got == ["be0123456789", "BE_0123", "12", None]


def test_street_block_skips_null_lines(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None), ("", "b", None)], "x string, y string, z string")
    got = [r[0] for r in df.select(C.street_block("x", "y", "z")).collect()]
    assert got == ["a\nc", "", "\nb"]


def test_time_phrase_at_line_start(spark):
    subjects = [
        "vanaf 10:30 uur bij klant",
        "rond 9 uur plaatsing",
        "10-12 herstelling",
        "GD volledige dag",
        "9.30 uur (stipt) levering",
        "geen tijd hier",
        "eerst tekst\nVM tweede lijn",
        "",
        None,
    ]
    got = one_col(spark, subjects, C.time_phrase)
    assert got == ["vanaf 10:30 uur", "rond 9 uur", "10-12", "GD", "9.30 uur (stipt)", None, "VM", None, None]


def test_request_numbers_and_localized_decimals(spark):
    assert one_col(spark, [1, 1234, 1234567, None], C.request_number, "bigint") == ["1", "1.234", "1.234.567", None]
    got = one_col(spark, [1234567.5, 0.125, 2.0, None], C.localized_decimal, "double")
    assert got == ["1 234 567,50", "0,12", "2,00", ""]


def test_quantity_descriptions(spark):
    rows = [
        (2.0, "PIECE", 2, "volet"),
        (2.5, "M2", 1, "doek"),
        (None, "PIECE", 1, None),
        (-1.0, "piece", 1, "  tekst  "),
        (3.0, "PAIR", 2, ""),
        (0.0, None, None, "niets"),
    ]
    df = spark.createDataFrame(rows, "q double, u string, l bigint, t string")
    got = [r[0] for r in df.select(C.quantity_description("q", "u", "l", "t")).collect()]
    assert got == ["2 pièce(s) volet", "2,50m² doek", "stuk(s)", "tekst", "3 paire(s)", "niets"]


def test_keyword_pieces(spark):
    df = spark.createDataFrame(
        [(["b;a", "a;", "C"],), (None,), ([],), (["x;;y;;"],), ([None, ";"],)], "k array<string>"
    )
    got = [r[0] for r in df.select(C.split_labels("k")).collect()]
    assert got == [["C", "a", "b"], [], [], ["", "x", "y"], []]


def test_uuid_is_stable_and_shaped(spark):
    got = spark.range(1).select(terms.mint_uuid("v1", "offerlines", F.lit(1))).first()[0]
    assert got == "9f5a3892-de7a-83fc-82ba-c36f95d3ee87"
    null_key = spark.range(1).select(terms.mint_uuid("v1", "offerlines", F.lit(None).cast("long"))).first()[0]
    assert null_key != got and len(null_key) == 36


def test_decimal_and_datetime_text(spark):
    df = spark.createDataFrame([("12.5000",), ("100.0000",), ("-0.0100",)], "v string").select(
        F.col("v").cast("decimal(19,4)").alias("v"))
    assert [r[0] for r in df.select(terms.decimal_text("v")).collect()] == ["12.5", "100.0", "-0.01"]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5),), (dt.datetime(2020, 1, 2, 3, 4, 5, 120000),)],
                               "t timestamp_ntz")
    assert [r[0] for r in ts.select(terms.datetime_text("t")).collect()] == [
        "2020-01-02T03:04:05", "2020-01-02T03:04:05.12"]
