"""Portal matches, links to fetch, rejection counts and the price backtest."""

import datetime as dt

from darna.operators import cleaning as C
from darna.operators import extract as E
from darna.operators import matching as M
from darna.plans.backtest import backtest_price_model, backtest_price_model_job
from tests.oracle import duck
from tests.rows import raw_df, raw_row


def test_nearest_adverts_of_two_portals_are_one_property(spark):
    same = ("fes", "villa", 100.0, 3)
    rows = [("a1", "Avito", 1e6, *same), ("m1", "Mubawab", 1.01e6, *same), ("m2", "Mubawab", 1.015e6, *same),
            ("a2", "Avito", 3e6, *same), ("m3", "Mubawab", 3.2e6, *same),  # too far apart
            ("a3", "Avito", 5e6, "fes", "villa", 100.0, None), ("m4", "Mubawab", 5e6, "fes", "villa", 100.0, None),  # bedrooms unknown
            ("a4", "Avito", 7e6, "rabat", "villa", 90.0, 2), ("a5", "Avito", 7e6, "rabat", "villa", 90.0, 2), ("m5", "Mubawab", 7e6, "rabat", "villa", 90.0, 2),
            ("a6", "Avito", None, *same), ("x", None, 1e6, *same)]
    listings = spark.createDataFrame(rows, "url string, source string, prix double, ville string, type_bien string, surface_m2 double, chambres int")
    got = {r.url: (r.propriete, r.url_partenaire) for r in M.match_across_portals(listings).collect()}
    pairs = {"a1": ("a1", "m1"), "m1": ("a1", "a1"), "a5": ("a5", "m5"), "m5": ("a5", "a5")}
    assert got == {r[0]: pairs.get(r[0], (r[0], None)) for r in rows}


def test_comparables_of_odd_listings(spark):
    schema = "id long, url string, ville string, type_bien string, prix double, surface_m2 double, parking int, ascenseur int, balcon int, piscine int, jardin int"
    # Twenty equal listings, then one that isn't priced, one without surface, an unknown city and one all alone.
    rows = [(n, f"u{n}", "fes", "villa", 1e6, 80.0, 1, 0, None, 0, 0) for n in range(20)]
    rows += [(20, "u20", "fes", "villa", None, 81.0, 0, 0, 0, 0, 0), (21, "u21", "fes", "villa", 1e6, float("nan"), 0, 0, 0, 0, 0),
             (22, "u22", "Inconnu", "villa", 1e6, 80.0, 0, 0, 0, 0, 0), (23, "u23", "rabat", "villa", 1e6, 80.0, 0, 0, 0, 0, 0)]
    got = {}
    for r in M.comparable_listings(spark.createDataFrame(rows, schema)).orderBy("id", "rang").collect():
        got.setdefault(r.id, []).append(r.id_comparable)
    assert got == {n: [m for m in range(6) if m != n][:5] for n in range(21)}


def test_links_not_fetched_yet(spark):
    # Result pages made up for the test.
    def page(*hrefs):
        return "".join(f'<a href="{h}">x</a>' for h in hrefs)

    site, times = "https://www.avito.example", [dt.datetime(2024, 1, d) for d in (1, 2)]
    results = spark.createDataFrame(
        [(1, f"{site}/l", "Avito", times[0], page("/fr/x/appartements/1", "/fr/x/appartements/1#photos", "/fr/x/appartements/2?a=1")),
         (2, f"{site}/l", "Avito", times[1], page("/fr/x/appartements/1#a#b", "/fr/x/appartements/3#photos")), (2, f"{site}/l", "Avito", times[1], page("/fr/x/appartements/1"))],
        "page_id long, url string, source string, fetched_at timestamp_ntz, html string")
    fetched = spark.createDataFrame([(f"{site}/fr/x/appartements/3#top",), (f"{site}/fr/x/appartements/2",), (None,)], "url string")
    got = {r.link.removeprefix(f"{site}/fr/x/appartements/"): (r.n_pages, r.vu_le) for r in E.links_to_fetch(results, fetched).collect()}
    assert got == {"1": (2, times[1]), "2?a=1": (1, times[0])}


def test_each_step_reports_what_it_drops(spark):
    rows = [raw_row(1, prix=1.0), raw_row(2), raw_row(3, titre="b", ville=""), raw_row(4, titre="c", prix=None, surface=None)]
    rejected = C.rejected_listings(raw_df(spark, rows + rows[:2]))
    assert {r.row_id: (r.raison, r.row_id_garde, r.perdue) for r in rejected.collect()} == {
        1: ("prix", None, False), 2: ("doublon", 1, True), 3: ("ville", None, False), 4: ("incomplet", None, False)}
    counts = [(r.raison, r.n, r.n_perdues) for r in C.rejection_counts(rejected).orderBy("etape").collect()]
    assert counts == [("doublon", 1, 1), ("incomplet", 1, 0), ("prix", 1, 0), ("surface", 0, 0), ("ville", 1, 0)]


MONTHS_SQL = """
WITH v AS (SELECT url, date_trunc('month', date_scraping)::DATE AS mois, prix FROM annonces_raw
           WHERE prix BETWEEN 100000 AND 20000000 AND (surface_m2 IS NULL OR surface_m2 BETWEEN 10 AND 10000) AND length(ville) > 0
           QUALIFY row_number() OVER (PARTITION BY url, date_trunc('month', date_scraping) ORDER BY row_id DESC) = 1),
t AS (SELECT *, mois = min(mois) OVER (PARTITION BY url) AS nouveau FROM v),
m AS (SELECT mois, (SELECT count(*) FROM t x WHERE x.mois < t.mois) AS n_train, count(*) AS n_test,
             (SELECT quantile_cont(prix, 0.5) FROM t x WHERE x.mois < t.mois) AS middle FROM t WHERE nouveau GROUP BY mois)
SELECT m.mois, n_train, n_test, avg(abs(t.prix - middle)) AS mae_reference
FROM m JOIN t ON t.mois = m.mois AND nouveau WHERE n_train > 0 GROUP BY ALL ORDER BY m.mois
"""


def test_past_prices_tell_new_ones(spark, sf001):
    got = backtest_price_model_job(spark, sf001).orderBy("mois").toPandas()
    want = duck(MONTHS_SQL, sf001)
    assert got[["n_train", "n_test"]].values.tolist() == want[["n_train", "n_test"]].values.tolist()
    assert (abs(got.mae_reference - want.mae_reference) < 1).all()
    sure = got[got.n_train >= 1000]
    assert (sure.n_test * sure.mae).sum() <= 0.8 * (sure.n_test * sure.mae_reference).sum()


def test_backtest_of_few_and_equal_rows(spark):
    rows = [raw_row(n, ville=" ", type_bien=None, surface=None, date_scraping=dt.date(2024, n, 1)) for n in (1, 2)]
    assert [(r.n_train, r.n_test, r.r2, r.mae_reference) for r in backtest_price_model(raw_df(spark, rows)).collect()] == [(1, 1, None, 0.0)]
    assert backtest_price_model(raw_df(spark, rows[:1])).collect() == []
