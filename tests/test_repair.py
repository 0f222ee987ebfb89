"""Gap filling, districts and merged city spellings, against plain-Python readings of the rules."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from darna.operators import extract as E
from darna.operators import repair as R
from darna.session import run_dir
from darna.sources.tables import read_table
from tests.conftest import data_root


def _missing(v):
    return v is None or math.isnan(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_take_the_page_nearest_in_time(spark, folder):
    base = os.path.join(data_root(), folder)
    raw, pages = read_table(spark, base, "annonces_raw"), read_table(spark, base, "pages_detail")
    fetched = {r.page_id: r.fetched_at for r in pages.select("page_id", "fetched_at").collect()}
    offers = defaultdict(set)
    for extract in (E.extract_avito, E.extract_mubawab):
        for r in extract(pages).select("page_id", "url", "prix", "surface_m2").collect():
            for c in ("prix", "surface_m2"):
                if r[c] is not None:
                    offers[c, r.url].add((fetched[r.page_id], r.page_id, r[c]))

    def expected(row):
        values, sources = [], []
        landed = dt.datetime.strptime(row.batch_id, "%Y%m%d_%H%M%S")
        for c in ("prix", "surface_m2"):
            best = min(offers[c, row.url], key=lambda o: (abs(o[0] - landed), o), default=(None, None, None)) if _missing(row[c]) else None
            values.append(best[2] if best else row[c])
            sources.append(best[1] if best else None)
        return (row.row_id, row.url, *values, *sources)

    result = R.backfill_missing_values(raw, pages)
    got = sorted(map(tuple, result.collect()))
    assert got == sorted({expected(r) for r in raw.collect()})
    assert any(r[4] for r in got) and any(r[5] for r in got)

    # Only batches that gained a value are written, each with all of its rows; a second run fills nothing more.
    path = f"{run_dir(spark, 'test-batches')}/raw"
    R.rewrite_filled_batches(raw, result, path)
    gained = {r[0] for r in got if r[4] or r[5]}
    batches = {r.batch_id for r in raw.collect() if r.row_id in gained}
    written = spark.read.schema(raw.schema).parquet(path)
    assert {r[0] for r in written.select("batch_id").distinct().collect()} == batches
    assert written.count() == raw.where(raw.batch_id.isin(list(batches))).count()
    assert not R.backfill_missing_values(written, pages).where("page_prix is not null or page_surface is not null").take(1)


def test_named_districts():
    names = ["Sidi Maarouf", "Maârif", "L'Oasis", "Maarif"]
    assert R.first_named("Villa à SIDI -  MAAROUF, Casa", names) == 0
    assert R.first_named("proche maárif.", names) == 1
    assert R.first_named("Maarifa, 2maarif, xl'oasis", names) is None
    assert R.first_named("Maarifa ou l'oasis", names) == 2
    assert R.first_named(None, names) is None and R.first_named("a", ["", "-"]) is None


def test_facts_take_the_district_of_page_then_title(spark):
    places = [(1, "Casablanca", "Maarif"), (2, "Casablanca", "Hay"), (3, "Casablanca", "Hay Hassani"), (4, "Casablanca", "Inconnu"),
              (5, "Rabat", None), (6, "Rabat", "Agdal"), (7, "Fès", "Inconnu"), (8, "Casablanca", "Maarif")]
    locations = spark.createDataFrame(places, "id_loc long, ville string, quartier string")
    cases = [  # id, url, id_loc, titre, id_loc afterwards
        (1, "a", 4, "Studio Maarif", 3), (2, "b", 4, "Studio à Hay Hassani", 3), (3, "c", 1, "Hay", 1), (4, "d", None, "Maarif", None),
        (5, "e", 5, "AGDAL", 6), (6, "f", 4, "Agdal", 4), (7, "g", 7, "Maarif", 7), (8, "h", 4, None, 1), (9, "i", 99, "Maarif", 99)]
    facts = spark.createDataFrame([c[:4] for c in cases], "id long, url string, id_loc long, titre string")
    # Pages made up for the test: the newest one of "a" has no location line.
    avito, mubawab = '<span class="sc-16573058-17">%s</span>', '<h3 class="greyTit">%s</h3>'
    pages = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 1), avito % "Maarif, Casablanca"), (2, "a", dt.datetime(2024, 1, 2), avito % "Hay  hassani, Casablanca"),
         (3, "a", dt.datetime(2024, 1, 3), "<p>Maarif</p>"), (4, "h", dt.datetime(2024, 1, 1), mubawab % "Appartement à Maarif"), (5, "b", None, None)],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    placed = R.assign_districts(facts, locations, pages)
    assert placed.columns == facts.columns
    assert {r.id: r.id_loc for r in placed.collect()} == {c[0]: c[4] for c in cases}


def test_spellings_merge_into_one_location(spark):
    places = [(1, "Casablanca", "Inconnu"), (2, "casa", "Inconnu"), (3, "CASABLANCA", None), (4, "Casa", None), (5, "Azrou", "Inconnu"),
              (6, "azrou", "Inconnu"), (7, None, None)]
    locations = spark.createDataFrame(places, "id_loc long, ville string, quartier string")
    names = spark.createDataFrame([("casa", "Casablanca"), ("CASABLANCA", "Casablanca"), ("Casa", "Casablanca"), ("Casablanca", "Casablanca"),
                                   ("Azrou", "Inconnu"), ("azrou", "Inconnu"), (None, "Inconnu")], "ville string, ville_std string")
    got = {r.id_loc: (r.kept_id, r.ville, r.quartier) for r in R.merged_locations(locations, names).collect()}
    assert got == {1: (1, "Casablanca", "Inconnu"), 2: (1, "Casablanca", "Inconnu"), 3: (3, "Casablanca", None), 4: (3, "Casablanca", None),
                   5: (5, "Azrou", "Inconnu"), 6: (6, "azrou", "Inconnu"), 7: (7, None, None)}
