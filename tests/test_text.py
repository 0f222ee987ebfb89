"""Text expressions on the documented examples and odd values."""

import pytest
from pyspark.sql import functions as F

from darna.functions import text as X


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("1 400 000 DH", 1400000.0), ("1,400,000 MAD", 1400000.0), ("12 500,50 DH", 1250050.0),
    ("9 999 DH", None), ("1.400.000 DH", None), ("Prix à consulter", None), ("", None), (None, None),
    ("1 400 000 DH", 1400000.0), ("1 400 000 DH", 1400000.0), ("0 DH", None),
])
def test_strict_price(spark, text, want):
    assert _one(spark, X.parse_price_strict, text) == want


@pytest.mark.parametrize("text,want", [
    ("1 400 000 DH", 1400000.0), ("12 500,50 DH", 1250050.0), ("9 999 DH", 9999.0),
    ("1,400,000 MAD", None), ("1.400.000 DH", None), ("Prix à consulter", None), ("", None),
    ("1 400 000 DH", None), ("1 400 DH", 1400.0), (".", None), ("12.5 DH", 12.5),
])
def test_plain_price(spark, text, want):
    assert _one(spark, X.parse_price_plain, text) == want


@pytest.mark.parametrize("text,want", [
    ("85 m²", 85.0), ("85.9 m²", 85.0), ("1 200 m²", 1200.0), ("85,5 m²", None), ("1 200 m²", None),
    ("", None), (None, None), ("m²", None),
])
def test_surface(spark, text, want):
    assert _one(spark, X.parse_surface, text) == want


@pytest.mark.parametrize("text,want", [
    ("Maarif, Grand Casablanca", "Casablanca"), ("Rabat", "Rabat"), ("", ""), (None, None),
    ("a, b ,  Grand Tanger ", "Tanger"),
])
def test_city_after_comma(spark, text, want):
    assert _one(spark, X.city_after_comma, text) == want


@pytest.mark.parametrize("text,want", [
    ("Guéliz à Marrakech", "Marrakech"), ("Agdal, Rabat", "Rabat"), ("Rabat", "Rabat"),
    ("a à b à Fès", "Fès"), ("Plateau", "Plateau"), (None, None),
])
def test_city_after_preposition(spark, text, want):
    assert _one(spark, X.city_after_preposition, text) == want


@pytest.mark.parametrize("text,want", [
    (" el-jadida ", "El-Jadida"), ("FÈS", "Fès"), ("route d'imouzzer", "Route D'Imouzzer"),
    ("1er étage", "1Er Étage"), (None, None), ("", ""),
])
def test_title_case(spark, text, want):
    assert _one(spark, lambda c: X.title_case(X.strip_unicode(c)), text) == want


@pytest.mark.parametrize("text,want", [
    ("7+", 7), ("Étage 3", 3), ("RDC", None), ("-1", 1), ("1er étage", 1), ("10+", 10), (None, None),
    ("99999999999", None),
])
def test_first_int(spark, text, want):
    assert _one(spark, X.first_int, text) == want


@pytest.mark.parametrize("text,want", [
    ("Villa avec appartement", "Appartement"), ("Bonne localisation", "Local Commercial"),
    ("RIAD rénové", "Riad"), ("rien", "Appartement"), ("Studio meublé", "Studio"),
])
def test_keyword_type(spark, text, want):
    assert _one(spark, X.keyword_type, text) == want


def test_amenity_flags_ignore_negation(spark):
    df = spark.createDataFrame([("Sans ascenseur, avec garage et terrasse",)], "t string")
    row = df.select(*[X.amenity_flag(F.col("t"), f).alias(f) for f in X.AMENITY_KEYWORDS]).first()
    assert row.asDict() == {"parking": 1, "ascenseur": 1, "balcon": 1, "piscine": 0, "jardin": 0}


def test_listing_id(spark):
    df = spark.createDataFrame([("https://www.avito.example/fr/a/b/bien_à_vendre_100.htm", "Avito"),
                                ("https://www.mubawab.example/fr/a/10020474/appartement-de-60m2", "Mubawab"),
                                ("https://x.example/" + "z" * 80 + ".htm", "Avito")], "url string, source string")
    got = [r[0] for r in df.select(X.listing_id(F.col("url"), F.col("source"))).collect()]
    assert got == ["bien_à_vendre_100", "appartement", "z" * 50]
