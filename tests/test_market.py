"""City names, price trends and value estimates on rows made up for the tests."""

import datetime as dt

from darna.operators import cleaning as C
from darna.plans import market as M
from darna.plans.models import value_listings
from tests.rows import raw_df, raw_row


def _locations(spark):
    return spark.createDataFrame([(1, "Casablanca"), (2, "Fès"), (3, "El Jadida"), (4, "Inconnu"), (5, None)], "id_loc long, ville string")


def test_spellings_of_a_city_are_one(spark):
    names = {" EL-JADIDA": "El Jadida", "Grand Casablanca": "Casablanca", "Casa": "Casablanca", "fes": "Fès",
             "Fès": "Fès", "Casablanca Anfa": "Inconnu", "": "Inconnu", " ": "Inconnu", None: "Inconnu"}
    rows = raw_df(spark, [raw_row(n, ville=v) for n, v in enumerate([*names, "fes"])])
    got = {r.ville: (r.n_rows, r.ville_std) for r in M.unify_city_names(rows, _locations(spark)).collect()}
    assert got == {v: (2 if v == "fes" else 1, std) for v, std in names.items()}


def test_trend_compares_neighbouring_months_only(spark):
    def row(n, month, prix, ville="fes", url=None):
        return raw_row(n, ville=ville, prix=prix, surface=100.0, url=url, date_scraping=dt.date(2024, month, 9))

    rows = [row(1, 1, 1e6), row(2, 1, 2e6, "Fès"), row(3, 2, 9e6, url="u"), row(4, 2, 3e6, url="u"), row(5, 4, 1e6), row(6, 4, 1e6, "?")]
    got = {r.mois.month: tuple(r)[2:] for r in M.city_price_trend(raw_df(spark, rows), _locations(spark)).collect()}
    assert got == {1: (2, 15_000.0, None), 2: (1, 30_000.0, 100.0), 4: (1, 10_000.0, None)}


def test_a_listings_own_price_does_not_change_its_estimate(spark):
    def estimates(price_of_first):
        rows = [raw_row(n, titre=f"t{n}", surface=40.0 + n, prix=1e4 * (40 + n) if n else price_of_first) for n in range(60)]
        rows.append(raw_row(99, titre="unpriced", prix=None))
        clean = C.combine_listings(raw_df(spark, rows))
        return {r.row_id: r.prix_estime for r in value_listings(clean, trees=3, depth=3).collect()}

    low, high = estimates(2e5), estimates(5e6)
    assert low[0] == high[0] and len(low) == 61 and min(low.values()) > 0
