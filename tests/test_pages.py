"""Page jobs against the plain-Python reading of the same rules, on every stored page."""

import os

import pytest

from darna.plans import pages as P
from tests import brute_pages as B
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _pages(folder, source):
    import duckdb
    path = os.path.join(data_root(), folder, "pages_detail.parquet")
    return duckdb.sql(f"SELECT page_id, url, fetched_at, html FROM '{path}' WHERE source = '{source}'").fetchall()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _check(got_rows, want, cols):
    got = {r["page_id"]: r for r in got_rows}
    assert set(got) == set(want), (len(got), len(want))
    bad = []
    for pid, w in want.items():
        for c in cols:
            g = got[pid][c]
            if isinstance(g, list):
                g = dict(g)
            if not _same(g, w[c]):
                bad.append((pid, c, g, w[c]))
    assert not bad, bad[:5]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def _avito(folder):
    return {pid: B.avito(pid, url, ts, html) for pid, url, ts, html in _pages(folder, "Avito")}


def _mubawab(folder):
    return {pid: B.mubawab(pid, url, ts, html) for pid, url, ts, html in _pages(folder, "Mubawab")}


AVITO_JOBS = [
    (P.parse_price_strict_job, {"price_text": "price_text", "prix": "strict_prix"}),
    (P.jsonld_price_job, {"prix": "jsonld_prix"}),
    (P.jsonld_city_job, {"locality": "locality", "ville": "ville_ld"}),
    (P.panel_price_job, {"price_text": "panel_text"}),
    (P.meta_title_price_job, {"title": "og_title", "prix": "og_prix"}),
    (P.text_node_price_job, {"prix": "text_node_prix"}),
    (P.price_cascade_job, {"prix": "prix", "strategy": "strategy"}),
    (P.attribute_pairs_job, {"attributes": "attributes", "surface_m2": "surface_m2"}),
    (P.parse_surface_job, {"surface_text": "surface_text", "surface_m2": "surface_m2"}),
    (P.city_after_comma_job, {"location_text": "location_text", "ville": "ville_comma"}),
]


@pytest.mark.parametrize("job,cols", AVITO_JOBS, ids=[j.__name__ for j, _ in AVITO_JOBS])
def test_avito_fields(spark, folder, job, cols):
    want = _avito(folder)
    rows = [r.asDict() for r in job(spark, os.path.join(data_root(), folder)).collect()]
    renamed = [{**{"page_id": r["page_id"]}, **{w: r[g] for g, w in cols.items()}} for r in rows]
    _check(renamed, want, list(cols.values()))


MUBAWAB_JOBS = [
    (P.mubawab_price_job, {"price_text": "price_text", "prix": "prix"}),
    (P.city_after_preposition_job, {"location_text": "location_text", "ville": "ville_prep"}),
    (P.attribute_chips_job, {c: c for c in ["attributes", "surface_m2", "nb_chambres", "nb_salles_bain", "etage",
                                             "type_page"]}),
]


@pytest.mark.parametrize("job,cols", MUBAWAB_JOBS, ids=[j.__name__ for j, _ in MUBAWAB_JOBS])
def test_mubawab_fields(spark, folder, job, cols):
    want = _mubawab(folder)
    rows = [r.asDict() for r in job(spark, os.path.join(data_root(), folder)).collect()]
    renamed = [{**{"page_id": r["page_id"]}, **{w: r[g] for g, w in cols.items()}} for r in rows]
    _check(renamed, want, list(cols.values()))


LISTING_COLS = ["id_annonce", "titre", "prix", "ville", "surface_m2", "description", "type_bien", "parking",
                "ascenseur", "balcon", "piscine", "jardin", "date_scraping"]


def test_extract_avito(spark, folder):
    want = {k: v for k, v in _avito(folder).items() if v["has_title"]}
    rows = [r.asDict() for r in P.extract_avito_listings_job(spark, os.path.join(data_root(), folder)).collect()]
    _check(rows, want, LISTING_COLS)


def test_extract_mubawab(spark, folder):
    want = {k: v for k, v in _mubawab(folder).items() if v["has_title"]}
    rows = [r.asDict() for r in P.extract_mubawab_listings_job(spark, os.path.join(data_root(), folder)).collect()]
    _check(rows, want, LISTING_COLS + ["nb_chambres", "nb_salles_bain", "etage"])


def test_classify_and_flags(spark, folder):
    want = {**_avito(folder), **_mubawab(folder)}
    base = os.path.join(data_root(), folder)
    _check([r.asDict() for r in P.classify_type_job(spark, base).collect()], want, ["type_bien"])
    _check([r.asDict() for r in P.amenity_flags_job(spark, base).collect()], want,
           ["parking", "ascenseur", "balcon", "piscine", "jardin"])


def test_links(spark, folder):
    import duckdb
    path = os.path.join(data_root(), folder, "pages_results.parquet")
    want = set()
    for pid, url, source, html in duckdb.sql(f"SELECT page_id, url, source, html FROM '{path}'").fetchall():
        want |= {(pid, link) for link in B.links(url, source, html)}
    got = [(r.page_id, r.link) for r in P.harvest_listing_links_job(spark, os.path.join(data_root(), folder)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
