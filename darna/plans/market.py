"""Market analysis over time and across spellings: city names, price trends, price history, model bias by city."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darna.functions.numeric import nan_to_null, quantile
from darna.functions.text import first_int, plain_text
from darna.operators import cleaning as C
from darna.operators import matching as MA
from darna.operators.warehouse import latest_row_per_url
from darna.plans.inputs import ANNONCES_SQL, PREDICTIONS_SQL, annonces, predictions, raw
from darna.schema import UNKNOWN
from darna.session import materialize
from darna.sources.snapshots import batch_time
from darna.sources.tables import read_table


def plain_city(name: str) -> str:
    """A city's name without accents, case, doubled blanks, hyphens or a leading "grand"."""
    plain = plain_text(name).removeprefix("grand ")
    return "casablanca" if plain == "casa" else plain


def city_key(name: Column) -> Column:
    """The plain name that all spellings of a city share."""
    @F.arrow_udf("string")
    def plain_cities(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else plain_city(n) for n in names.to_pylist()], pa.string())

    return plain_cities(name)


def unify_city_names(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Each distinct ``ville`` of the listings with its row count and the warehouse's name for the city.

    Names are compared once per spelling, not once per row.  A name that the
    warehouse lacks, or a blank one, becomes ``Inconnu``.
    """
    spellings = listings.groupBy("ville").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_key", city_key(F.col("ville")))
    known = (locations.select("ville").distinct().withColumn("_key", city_key(F.col("ville")))
             .where("_key <> ''").groupBy("_key").agg(F.min("ville").alias("ville_std")))
    return spellings.join(known, "_key", "left").select("ville", "n_rows", F.coalesce("ville_std", F.lit(UNKNOWN)).alias("ville_std"))


def unify_city_names_job(spark: SparkSession, base: str) -> DataFrame:
    return unify_city_names(raw(spark, base), read_table(spark, base, "dim_localisation"))


def city_price_trend(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Median price per m² of each city and month, with its change from the month before in percent.

    A listing counts once a month, with its last row.
    """
    names = unify_city_names(listings, locations).where(F.col("ville_std") != UNKNOWN).select("ville", "ville_std")
    valid = (C.filter_valid_listings(listings).where("prix is not null and surface_m2 is not null").join(names, "ville")
             .withColumn("mois", F.trunc("date_scraping", "month")))
    last = Window.partitionBy("url", "mois").orderBy(F.desc("row_id"))
    once = valid.withColumn("_n", F.row_number().over(last)).where("_n = 1")
    months = once.groupBy(F.col("ville_std").alias("ville"), "mois").agg(
        F.count(F.lit(1)).alias("n_annonces"), quantile(F.col("prix") / F.col("surface_m2"), 0.5).alias("prix_m2_median"))
    earlier = Window.partitionBy("ville").orderBy("mois")
    before = F.when(F.lag("mois").over(earlier) == F.add_months("mois", -1), F.lag("prix_m2_median").over(earlier))
    return months.withColumn("evolution_pct", 100 * (F.col("prix_m2_median") - before) / before)


def city_price_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return city_price_trend(raw(spark, base), read_table(spark, base, "dim_localisation"))


def price_history(listings: DataFrame) -> DataFrame:
    """Every price a url has had, from when to when, and its change from the price before in percent."""
    priced = listings.where(F.col("prix").between(50_000, 50_000_000))
    each = priced.groupBy("url", "batch_id").agg(F.max_by("prix", "row_id").alias("prix"))
    in_time = Window.partitionBy("url").orderBy("batch_id")
    new = F.coalesce(F.lag("prix").over(in_time) != F.col("prix"), F.lit(True)).cast("int")
    runs = each.withColumn("_new", new).withColumn("_run", F.sum("_new").over(in_time))
    periods = runs.groupBy("url", "_run").agg(F.min("batch_id").alias("batch_id"), F.first("prix").alias("prix"),
                                              F.count(F.lit(1)).alias("n_batches"))
    by_run = Window.partitionBy("url").orderBy("_run")
    out = periods.withColumn("valid_from", batch_time()).withColumns({
        "valid_to": F.lead("valid_from").over(by_run), "prix_precedent": F.lag("prix").over(by_run)})
    change = 100 * (F.col("prix") - F.col("prix_precedent")) / F.col("prix_precedent")
    return out.select("url", "valid_from", "valid_to", "prix", "n_batches", "prix_precedent", change.alias("variation_pct"))


def price_history_job(spark: SparkSession, base: str) -> DataFrame:
    return price_history(raw(spark, base))


PRICE_HISTORY_SQL = """
WITH e AS (SELECT url, batch_id, prix FROM annonces_raw WHERE prix BETWEEN 50000 AND 50000000
           QUALIFY row_number() OVER (PARTITION BY url, batch_id ORDER BY row_id DESC) = 1),
s AS (SELECT *, lag(prix) OVER (PARTITION BY url ORDER BY batch_id) AS prix_precedent,
             row_number() OVER (PARTITION BY url ORDER BY batch_id) AS n FROM e),
p AS (SELECT * FROM s WHERE prix_precedent IS NULL OR prix_precedent <> prix)
SELECT url, strptime(batch_id, '%Y%m%d_%H%M%S') AS valid_from,
       lead(strptime(batch_id, '%Y%m%d_%H%M%S')) OVER w AS valid_to, prix,
       coalesce(lead(n) OVER w, (SELECT count(*) + 1 FROM e WHERE e.url IS NOT DISTINCT FROM p.url)) - n AS n_batches,
       prix_precedent, 100 * (prix - prix_precedent) / prix_precedent AS variation_pct
FROM p WINDOW w AS (PARTITION BY url ORDER BY batch_id)
"""


def residual_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and spread of the forest's test residuals per city; a positive mean says it prices the city too low."""
    tests = predictions(spark, base).where((F.col("modele") == "RandomForest") & (F.col("split") == "test"))
    residual = F.col("prix_reel") - F.col("prix_predit")
    return tests.groupBy("ville").agg(F.count(F.lit(1)).alias("n"), F.avg(residual).alias("mean_residual"),
                                      F.stddev_samp(residual).alias("std_residual"))


RESIDUAL_BY_CITY_SQL = f"""
SELECT ville, count(*) AS n, avg(prix_reel - prix_predit) AS mean_residual,
       stddev_samp(prix_reel - prix_predit) AS std_residual
FROM ({PREDICTIONS_SQL}) WHERE modele = 'RandomForest' AND split = 'test' GROUP BY ville
"""


def comparable_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """The five comparables by which each warehouse listing can be valued."""
    return MA.comparable_listings(annonces(spark, base))


COMPARABLE_LISTINGS_SQL = f"""
WITH a AS (SELECT id, url, prix, ville, type_bien, CASE WHEN isnan(surface_m2) THEN NULL ELSE surface_m2 END AS s,
                  [coalesce(parking, 0), coalesce(ascenseur, 0), coalesce(balcon, 0), coalesce(piscine, 0), coalesce(jardin, 0)] AS f
           FROM ({ANNONCES_SQL}))
SELECT x.id, (row_number() OVER w)::INTEGER AS rang, y.id AS id_comparable, y.url, y.prix, y.s AS surface_m2
FROM a x JOIN a y ON x.ville = y.ville AND x.type_bien = y.type_bien AND x.id <> y.id
WHERE x.ville <> 'Inconnu' AND x.s IS NOT NULL AND y.s IS NOT NULL AND y.prix > 0
WINDOW w AS (PARTITION BY x.id ORDER BY abs(x.s - y.s), len(list_filter(list_zip(x.f, y.f), lambda p: p[1] <> p[2])), y.id)
QUALIFY row_number() OVER w <= 5
"""


def match_across_portals_job(spark: SparkSession, base: str) -> DataFrame:
    """Each url's latest listing, with the url under which reports should count its property."""
    latest = latest_row_per_url(raw(spark, base))
    cities = latest.select("ville").distinct().withColumn("_city", city_key(F.col("ville"))).where("_city <> ''")
    alike = latest.join(cities, "ville", "left").select(
        "url", "source", nan_to_null(F.col("prix")).alias("prix"), F.col("_city").alias("ville"), F.lower("type_bien").alias("type_bien"),
        "surface_m2", first_int(F.col("nb_chambres")).alias("chambres"))
    return MA.match_across_portals(materialize(alike, "latest-listings"))
