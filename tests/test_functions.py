"""Scalar column functions on hand-worked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside import functions as K


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("01/05/2021", dt.date(2021, 1, 5)), ("1/5/2021", dt.date(2021, 1, 5)), (None, None),
    ("02/30/2021", None), ("13/01/2023", None), ("00/00/0000", None), ("2023-05-01", None),
    (" 1/5/2021", None), ("1/5/21", None),
])
def test_parse_us_date(spark, text, expected):
    assert one(spark, K.parse_us_date, text) == expected


def test_invalid_us_date_flags_only_present_bad_text(spark):
    df = spark.createDataFrame([("1/5/2021",), (None,), ("02/30/2021",)], "v string")
    assert [r[0] for r in df.select(K.invalid_us_date("v")).collect()] == [False, False, True]


@pytest.mark.parametrize("text,expected", [
    ("2023-01-02T03:04:05+02:00", dt.datetime(2023, 1, 2, 3, 4, 5)),
    (None, dt.datetime(1900, 1, 1)),
    ("2023-01-02T03:04:05Z", dt.datetime(2023, 1, 2, 3, 4, 5)),
])
def test_wall_clock_or_default(spark, text, expected):
    assert one(spark, K.wall_clock_or, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T10:00:00-05:00", dt.datetime(2026, 3, 1, 15, 0)),
    ("2026-03-01T12:00:00Z", dt.datetime(2026, 3, 1, 12, 0)),
    ("2026-03-01T12:00:00+00:00", dt.datetime(2026, 3, 1, 12, 0)),
    ("2026-03-01T12:00:00", dt.datetime(2026, 3, 1, 12, 0)),
    ("2026-03-01T01:30:00+02:30", dt.datetime(2026, 2, 28, 23, 0)),
    (None, None),
])
def test_utc_instant(spark, text, expected):
    assert one(spark, K.utc_instant, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Tue Jan 01 00:00:00 EST 2013", dt.datetime(2013, 1, 1, 5, 0)),
    ("Mon Jul 01 10:00:00 EDT 2019", dt.datetime(2019, 7, 1, 14, 0)),
    ("not a date", None), ("Tue Foo 01 00:00:00 EST 2013", None),
])
def test_service_time_utc(spark, text, expected):
    assert one(spark, K.service_time_utc, text) == expected


@pytest.mark.parametrize("value,expected", [(10.0, 10), (None, 0), (2.7, 2)])
def test_clean_count(spark, value, expected):
    assert one(spark, K.clean_count, value, "v double") == expected


@pytest.mark.parametrize("value,expected", [(True, True), (False, False), (None, False)])
def test_to_flag(spark, value, expected):
    assert one(spark, K.to_flag, value, "v boolean") is expected


@pytest.mark.parametrize("url,expected", [
    ("https://example.com/a", "www.example.com"), ("http://www.example.com", "www.example.com"),
    ("https://awww.example.com/", "awww.example.com"), ("https://example.com:80?x=1", "www.example.com:80?x=1"),
    ("example.com", "N/D"), (None, "N/D"),
])
def test_network_web_host(spark, url, expected):
    assert one(spark, lambda c: K.prefix_www(K.url_host(c)), url) == expected


@pytest.mark.parametrize("phone,expected", [
    ("(202) 555-0100", "202-555-0100"), ("+1 202 555 0100", "120-255-5010"), ("800-GO-SOLAR", "800-GOS-OLAR"),
    ("555", "555--"), ("", "--"), (None, "000-000-0000"),
])
def test_format_phone(spark, phone, expected):
    assert one(spark, K.format_phone, phone) == expected


@pytest.mark.parametrize("text,expected", [
    ("  ENGINE\t", "ENGINE"), (" SEATS　", "SEATS"), ("FUEL SYSTEM", "FUEL SYSTEM"), ("", ""),
    ("  A B  ", "A B"),
])
def test_strip_whitespace(spark, text, expected):
    assert one(spark, K.strip_whitespace, text) == expected == text.strip()


@pytest.mark.parametrize("text,expected", [("A, B", ["A", " B"]), ("A,", ["A", ""]), ("", [""])])
def test_split_keeps_empty_pieces(spark, text, expected):
    assert one(spark, K.split_to_array, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("27", 27), ("27.0", 27), (" 27 ", 27), ("", None), ("27.5", None), ("abc", None), (None, None),
])
def test_whole_number(spark, text, expected):
    assert one(spark, K.whole_number, text) == expected


def test_name_key_folds_case_form_and_space(spark):
    decomposed = "Montréal"
    composed = "  MONTRÉAL  "
    df = spark.createDataFrame([(decomposed,), (composed,), ("Straße",), (None,)], "v string")
    keys = [r[0] for r in df.select(K.name_key("v")).collect()]
    assert keys[0] == keys[1] == "montréal"
    assert keys[2] == "strasse"
    assert keys[3] is None
