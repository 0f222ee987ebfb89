"""Warehouse merges: sequential equivalence, idempotent reloads, stable ids, constraint checks."""

import datetime as dt

from pyspark.sql import functions as F
from darna.operators import warehouse as W
from darna.schema import FACT_COLUMNS
from darna.sources.snapshots import batch_time
from tests.rows import raw_df, raw_row

T1 = dt.datetime(2024, 3, 1, 10, 0)


def _state(spark):
    fact = spark.createDataFrame([(1, "a", "u1", "t", 1e6, 80.0, "2", "1", "3", 1, 0, 0, 0, 0, "d", dt.date(2024, 1, 1),
                                   1, 1, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))],
                                 "id long, id_annonce string, url string, titre string, prix double, surface_m2 double, "
                                 "nb_chambres string, nb_salles_bain string, etage string, parking int, ascenseur int, "
                                 "balcon int, piscine int, jardin int, description string, date_scraping date, "
                                 "id_loc long, id_type long, id_source long, created_at timestamp_ntz, "
                                 "updated_at timestamp_ntz")
    loc = spark.createDataFrame([(1, "Rabat", "Inconnu"), (2, "Rabat", "Agdal")], "id_loc long, ville string, quartier string")
    typ = spark.createDataFrame([(1, "Appartement"), (2, "Villa")], "id_type long, type_bien string")
    src = spark.createDataFrame([(1, "Avito"), (2, "Mubawab")], "id_source long, site_source string")
    return {"fact_annonces": fact, "dim_localisation": loc, "dim_type_bien": typ, "dim_source": src}


def _batches(spark):
    # Three landed cycles; u1 is known, u2 appears twice, u3 once, one row has no url.
    rows = [raw_row(10, url="u1", titre="x1", prix=2e6, batch_id="20240301_100000"),
            raw_row(11, url="u2", titre="x2", ville="Fès", batch_id="20240301_100000", type_bien="riad"),
            raw_row(12, url="u2", titre="x2b", ville="Fès", prix=7e5, batch_id="20240301_101500"),
            raw_row(13, url="u3", titre="x3", ville="Oujda", source="Mubawab", batch_id="20240301_101500"),
            raw_row(14, url="u1", titre="x4", prix=None, surface=90.0, batch_id="20240301_103000")]
    return raw_df(spark, rows)


def _facts(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_reload_changes_only_updated_at(spark):
    state = _state(spark)
    batch = W.resolve_keys(W.latest_row_per_url(_batches(spark).where("batch_id = '20240301_100000'")),
                           state["dim_localisation"], state["dim_type_bien"], state["dim_source"])
    once = W.upsert_facts(state["fact_annonces"], batch, T1)
    twice = W.upsert_facts(once, batch, T1 + dt.timedelta(hours=1))
    a = {r.url: r.asDict() for r in once.collect()}
    b = {r.url: r.asDict() for r in twice.collect()}
    assert a.keys() == b.keys()
    for url in a:
        diff = {k for k in a[url] if a[url][k] != b[url][k]}
        assert diff <= {"updated_at"}


def test_dimension_ids_never_change(spark):
    state = _state(spark)
    values = spark.createDataFrame([("Avito",), ("Nouveau",), (None,)], "site_source string")
    out = W.upsert_dimension(state["dim_source"], values, "id_source", "site_source")
    got = {r.site_source: (r.id_source, r.is_new) for r in out.collect()}
    assert got == {"Avito": (1, False), "Mubawab": (2, False), "Nouveau": (3, True)}


def test_check_constraints_finds_made_up_violations(spark):
    state = _state(spark)
    bad = state["fact_annonces"].unionByName(state["fact_annonces"].withColumn("id", F.lit(2).cast("long"))
                                             .withColumn("id_loc", F.lit(99).cast("long"))
                                             .withColumn("etage", F.lit("x" * 51)))
    out = {(r.table_name, r.rule, r.row_id) for r in W.check_constraints(bad, state["dim_localisation"],
                                                                          state["dim_type_bien"],
                                                                          state["dim_source"]).collect()}
    assert out == {("fact_annonces", "url_unique", 1), ("fact_annonces", "url_unique", 2),
                   ("fact_annonces", "fk_loc", 2), ("fact_annonces", "len_etage", 2)}
