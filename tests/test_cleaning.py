"""Edge cases of the clean-snapshot steps, on small hand-built rows."""

import math

from pyspark.sql import functions as F

from darna.operators import cleaning as C
from tests.rows import raw_df, raw_row


def test_dedup_keeps_avito_first_and_groups_nulls(spark):
    rows = [raw_row(5, source="Mubawab", titre="A", ville="Rabat"),
            raw_row(9, source="Avito", titre="A", ville="Rabat"),
            raw_row(1, source="Other", titre="A", ville="Rabat"),
            raw_row(2, titre=None, ville=None), raw_row(3, titre=None, ville=None),
            raw_row(4, titre="A", ville="Rabat ")]
    got = {(r.titre, r.ville): r.row_id for r in C.dedup_listings(raw_df(spark, rows)).collect()}
    assert got == {("A", "Rabat"): 9, (None, None): 2, ("A", "Rabat "): 4}


def test_invalid_first_row_hides_valid_second(spark):
    rows = [raw_row(1, prix=10.0, surface=None), raw_row(2, prix=900_000.0)]
    assert C.combine_listings(raw_df(spark, rows)).count() == 0


def test_validity_bounds(spark):
    rows = [raw_row(1, titre="a", prix=49_999.0), raw_row(2, titre="b", prix=50_000_000.0),
            raw_row(3, titre="c", prix=None, surface=None), raw_row(4, titre="d", surface=10_001.0),
            raw_row(5, titre="e", ville=" "), raw_row(6, titre="f", ville=""), raw_row(7, titre="g", ville=None),
            raw_row(8, titre="h", prix=None, surface=10.0), raw_row(9, titre="i", prix=float("nan"))]
    kept = sorted(r.row_id for r in C.filter_valid_listings(raw_df(spark, rows)).collect())
    assert kept == [2, 5, 8]


def test_type_rules(spark):
    vals = ["VILLA", "STUDIO", "Local Commercial", None, " villa", "duplex"]
    rows = [raw_row(i, titre=str(i), type_bien=v) for i, v in enumerate(vals)]
    df = raw_df(spark, rows).select("row_id", C.standard_type(F.col("type_bien")).alias("s"),
                                    C.capitalized_type(F.col("type_bien")).alias("c"))
    got = {r.row_id: (r.s, r.c) for r in df.collect()}
    assert got == {0: ("Villa", "Villa"), 1: ("Appartement", "Studio"), 2: ("Appartement", "Local commercial"),
                   3: ("Appartement", "Appartement"), 4: ("Appartement", " villa"), 5: ("Duplex", "Duplex")}


def test_price_per_m2_rounds_the_binary_double(spark):
    rows = [raw_row(1, prix=101.5, surface=100.0), raw_row(2, prix=5.0, surface=0.0),
            raw_row(3, prix=None, surface=5.0)]
    got = {r.row_id: r.p for r in raw_df(spark, rows).select("row_id", C.price_per_m2_expr().alias("p")).collect()}
    assert got[1] == round(101.5 / 100.0, 2) and got[2] is None and got[3] is None


def test_scores(spark):
    rows = [raw_row(1, flags=(1, 1, 1, 1, 1)), raw_row(2, flags=(1, None, 0, 0, 0))]
    df = raw_df(spark, rows).select("row_id", C.amenity_score_expr(False).alias("s"), C.amenity_score_expr(True).alias("l"))
    assert {r.row_id: (r.s, r.l) for r in df.collect()} == {1: (5, 5), 2: (None, 1)}


def test_conform_defaults_and_empty_input(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, titre string")
    out = C.conform_schema(df)
    row = out.first()
    assert row.parking == 0 and row.prix is None and row.titre == "x" and len(out.columns) == 19
    empty = C.combine_listings(df.limit(0))
    assert empty.count() == 0 and "prix_m2" in empty.columns


def test_validate_batch_warnings(spark):
    rows = [raw_row(i, batch_id="b1", prix=None if i > 0 else 1e6) for i in range(5)]
    rows += [raw_row(10 + i, batch_id="b2", source="Mubawab") for i in range(12)]
    got = {(r.batch_id, r.source): r.warnings for r in C.validate_batch(raw_df(spark, rows)).collect()}
    assert got == {("b1", "Avito"): ["few_rows", "low_price_share"], ("b1", "Mubawab"): ["missing"],
                   ("b2", "Avito"): ["missing"], ("b2", "Mubawab"): []}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/annonces_raw.parquet")
    a = sorted(C.combine_listings(raw.repartition(1)).select("row_id").collect())
    b = sorted(C.combine_listings(raw.repartition(13, "url")).select("row_id").collect())
    assert a == b and len(a) > 0


def test_nan_price_is_not_a_valid_price(spark):
    rows = [raw_row(1, prix=float("nan"), surface=None)]
    assert C.filter_valid_listings(raw_df(spark, rows)).count() == 0
    assert math.isnan(raw_df(spark, rows).first().prix)
