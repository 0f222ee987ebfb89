"""Market report jobs over the warehouse listing view and the clean snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import reports as R
from darna.operators import warehouse as W
from darna.operators.cleaning import combine_listings
from darna.operators.evaluate import regression_metrics
from darna.plans.inputs import ANNONCES_SQL, CLEAN_SQL, PREDICTIONS_SQL, annonces, clean, dims, predictions, raw
from darna.session import run_dir
from darna.sources import snapshots as S
from darna.sources.tables import read_table

_A = f"({ANNONCES_SQL}) a"
_PM2 = "prix / CASE WHEN surface_m2 <> 0 THEN surface_m2 END"


def annonces_view_job(spark: SparkSession, base: str) -> DataFrame:
    """Facts with their dimension values, unfiltered."""
    return annonces(spark, base).select(*W.ANNONCES_COLUMNS)


ANNONCES_VIEW_SQL = f"""
SELECT id, url, ville, quartier, type_bien, source, prix, surface_m2, parking, ascenseur, balcon, piscine,
       jardin, date_scraping, created_at FROM {_A}
"""


def star_view_job(spark: SparkSession, base: str) -> DataFrame:
    """The star view: facts with dimensions, price per m² and lenient score."""
    return W.star_view(read_table(spark, base, "fact_annonces"), *dims(spark, base))


STAR_VIEW_SQL = f"""
SELECT id, url, titre, prix, surface_m2, nb_chambres, nb_salles_bain, date_scraping, ville, quartier, type_bien,
       source AS site_source, CASE WHEN surface_m2 > 0 THEN round(prix / surface_m2, 2) END AS prix_m2,
       (coalesce(parking, 0) + coalesce(ascenseur, 0) + coalesce(balcon, 0) + coalesce(piscine, 0)
        + coalesce(jardin, 0))::INTEGER AS score_equipements
FROM {_A}
"""


def dashboard_view_job(spark: SparkSession, base: str) -> DataFrame:
    """Priced listings with price per m² and strict score."""
    return W.dashboard_view(annonces(spark, base))


DASHBOARD_VIEW_SQL = f"""
SELECT id, ville, type_bien, source, prix, surface_m2, round({_PM2}, 0) AS prix_m2,
       parking, ascenseur, balcon, piscine, jardin,
       (parking + ascenseur + balcon + piscine + jardin)::INTEGER AS score_equipements, date_scraping, created_at
FROM {_A} WHERE prix > 0
"""


def market_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return R.market_summary(annonces(spark, base))


MARKET_SUMMARY_SQL = f"""
SELECT count(*) AS total_annonces, count(DISTINCT ville) AS nb_villes, count(DISTINCT source) AS nb_sources,
       round(avg(prix), 0) AS prix_moyen, round(quantile_cont(prix, 0.5), 0) AS prix_median,
       round(min(prix), 0) AS prix_min, round(max(prix), 0) AS prix_max,
       round(avg(surface_m2), 1) AS surface_moy_m2, round(avg({_PM2}), 0) AS prix_moy_par_m2,
       max(date_scraping) AS derniere_maj
FROM {_A} WHERE prix > 0
"""


def price_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return R.price_by_city(annonces(spark, base))


PRICE_BY_CITY_SQL = f"""
SELECT ville, count(*) AS nb_annonces, round(avg(prix), 0) AS prix_moyen,
       round(quantile_cont(prix, 0.5), 0) AS prix_median, round(min(prix), 0) AS prix_min,
       round(max(prix), 0) AS prix_max, round(avg(surface_m2), 1) AS surface_moy,
       round(avg({_PM2}), 0) AS prix_m2_moy
FROM {_A} WHERE prix IS NOT NULL AND ville IS NOT NULL GROUP BY ville
"""


def approx_price_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_price_by_city(annonces(spark, base))


def price_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    return R.price_by_type(annonces(spark, base))


PRICE_BY_TYPE_SQL = f"""
SELECT type_bien, count(*) AS nb_annonces, round(avg(prix), 0) AS prix_moyen, round(avg(surface_m2), 1) AS surface_moy,
       round(avg({_PM2}), 0) AS prix_m2_moy, sum(parking)::BIGINT AS avec_parking,
       sum(ascenseur)::BIGINT AS avec_ascenseur, sum(piscine)::BIGINT AS avec_piscine
FROM {_A} WHERE prix IS NOT NULL AND type_bien IS NOT NULL GROUP BY type_bien
"""


def source_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return R.source_comparison(annonces(spark, base))


SOURCE_COMPARISON_SQL = f"""
SELECT source, count(*) AS nb_annonces, round(avg(prix), 0) AS prix_moyen,
       round(quantile_cont(prix, 0.5), 0) AS prix_median, round(avg(surface_m2), 1) AS surface_moy,
       count(prix) AS avec_prix, count(*) FILTER (WHERE parking = 1) AS avec_parking
FROM {_A} GROUP BY source
"""


def daily_volume_job(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_volume(annonces(spark, base))


DAILY_VOLUME_SQL = f"""
SELECT date_scraping, source, count(*) AS nb_annonces, round(avg(prix), 0) AS prix_moyen
FROM {_A} GROUP BY date_scraping, source
"""


def amenity_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return R.amenity_rates(annonces(spark, base))


AMENITY_RATES_SQL = f"""
SELECT round(avg(parking) * 100, 1) AS pct_parking, round(avg(ascenseur) * 100, 1) AS pct_ascenseur,
       round(avg(balcon) * 100, 1) AS pct_balcon, round(avg(piscine) * 100, 1) AS pct_piscine,
       round(avg(jardin) * 100, 1) AS pct_jardin
FROM {_A}
"""


def parking_price_impact_job(spark: SparkSession, base: str) -> DataFrame:
    return R.parking_price_impact(annonces(spark, base))


PARKING_PRICE_IMPACT_SQL = f"""
SELECT parking AS parking_value, CASE WHEN parking = 1 THEN 'Avec parking' ELSE 'Sans parking' END AS statut,
       count(*) AS nb, round(avg(prix), 0) AS prix_moyen
FROM {_A} WHERE prix IS NOT NULL GROUP BY parking
"""


def price_bands_job(spark: SparkSession, base: str) -> DataFrame:
    return R.price_bands(annonces(spark, base))


PRICE_BANDS_SQL = f"""
SELECT CASE WHEN prix < 500000 THEN '< 500k MAD' WHEN prix < 1000000 THEN '500k - 1M MAD'
            WHEN prix < 2000000 THEN '1M - 2M MAD' WHEN prix < 3000000 THEN '2M - 3M MAD'
            WHEN prix < 5000000 THEN '3M - 5M MAD' ELSE '> 5M MAD' END AS tranche_prix,
       count(*) AS nb_annonces, round(avg(prix), 0) AS prix_moy_tranche
FROM {_A} WHERE prix IS NOT NULL GROUP BY tranche_prix
"""


def value_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return R.value_counts(annonces(spark, base))


VALUE_COUNTS_SQL = f"""
SELECT 'source' AS column_name, source AS value, count(*) AS n FROM {_A} WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'type_bien', type_bien, count(*) FROM {_A} WHERE type_bien IS NOT NULL GROUP BY type_bien
UNION ALL
SELECT 'ville', ville, count(*) FROM {_A} WHERE ville IS NOT NULL GROUP BY ville
"""


def top_cities_job(spark: SparkSession, base: str) -> DataFrame:
    return R.top_cities(annonces(spark, base), k=10)


TOP_CITIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, ville))::INTEGER AS rank, ville, n
FROM (SELECT ville, count(*) AS n FROM {_A} WHERE ville IS NOT NULL GROUP BY ville)
QUALIFY rank <= 10
"""


def category_share_job(spark: SparkSession, base: str) -> DataFrame:
    return R.category_share(clean(spark, base))


CATEGORY_SHARE_SQL = f"""
WITH c AS ({CLEAN_SQL}),
l AS (SELECT 'source' AS column_name, source AS value FROM c UNION ALL SELECT 'type_bien', type_bien FROM c)
SELECT column_name, value, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM l GROUP BY column_name, value
"""


def snapshot_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return R.snapshot_summary(clean(spark, base))


SNAPSHOT_SUMMARY_SQL = f"""
SELECT avg(prix) AS prix_mean, quantile_cont(prix, 0.5) AS prix_median, min(prix) AS prix_min, max(prix) AS prix_max,
       avg(surface_m2) AS surface_mean, quantile_cont(surface_m2, 0.5) AS surface_median,
       avg(prix_m2) AS prix_m2_mean, quantile_cont(prix_m2, 0.5) AS prix_m2_median
FROM ({CLEAN_SQL})
"""


def price_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return R.price_coverage(raw(spark, base))


PRICE_COVERAGE_SQL = """
SELECT source, count(*) AS total, count(prix) AS priced, count(*) - count(prix) AS unpriced,
       avg(prix) AS prix_mean, quantile_cont(prix, 0.5) AS prix_median, min(prix) AS prix_min, max(prix) AS prix_max
FROM annonces_raw GROUP BY source
"""

DASHBOARD_AS_OF = dt.date(2024, 7, 1)


def dashboard_measures_job(spark: SparkSession, base: str) -> DataFrame:
    """Headline dashboard measures; the best R² comes from the logged predictions."""
    metrics = regression_metrics(predictions(spark, base)).where(F.col("split") == "test")
    return R.dashboard_measures(W.dashboard_view(annonces(spark, base)), metrics, DASHBOARD_AS_OF)


DASHBOARD_MEASURES_SQL = f"""
WITH d AS ({DASHBOARD_VIEW_SQL}),
p AS ({PREDICTIONS_SQL}),
m AS (SELECT run_id, modele,
             1 - sum((prix_reel - prix_predit) ^ 2) / nullif(sum((prix_reel - m) ^ 2), 0) AS r2
      FROM (SELECT *, avg(prix_reel) OVER (PARTITION BY run_id, modele) AS m FROM p WHERE split = 'test')
      GROUP BY run_id, modele)
SELECT (SELECT count(*) FROM d) AS total_listings, (SELECT avg(prix_m2) FROM d) AS mean_prix_m2,
       (SELECT max(r2) FROM m) AS best_r2,
       (SELECT count(*) FROM d WHERE date_scraping >= DATE '2024-06-24') AS recent_listings
"""


def daily_batch_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """One statistics record per day from that day's last cycle, written as JSON.

    The day's last batch is found with a small aggregate; only its rows are
    cleaned (dedup per batch), and the record is written into the day's
    partition, replacing any earlier record of that day.
    """
    r = raw(spark, base)
    day = F.to_date(S.batch_time())
    last = r.groupBy(day.alias("day")).agg(F.max("batch_id").alias("batch_id"))
    rows = r.join(last, "batch_id", "left_semi")
    cleaned = combine_listings(rows, partition_by=("batch_id",))
    stats = R.batch_stats(cleaned, group_cols=("batch_id",))
    out = last.join(stats, "batch_id", "left").select(
        "day", "batch_id",
        F.coalesce("total_annonces", F.lit(0)).cast("long").alias("total_annonces"),
        F.coalesce("avito", F.lit(0)).cast("long").alias("avito"),
        F.coalesce("mubawab", F.lit(0)).cast("long").alias("mubawab"),
        F.coalesce("types_biens", F.create_map().cast("map<string,bigint>")).alias("types_biens"),
        F.coalesce("villes_top5", F.create_map().cast("map<string,bigint>")).alias("villes_top5"),
        "prix_moyen", "prix_median")
    path = f"{run_dir(spark, 'daily-stats')}/stats"
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").json(path))
    back = spark.read.schema(out.select("batch_id", "total_annonces", "avito", "mubawab", "types_biens",
                                        "villes_top5", "prix_moyen", "prix_median", "day").schema).json(path)
    return back.select(*out.columns)


DAILY_BATCH_STATS_SQL = """
WITH last AS (SELECT strptime(batch_id, '%Y%m%d_%H%M%S')::DATE AS day, max(batch_id) AS batch_id
              FROM annonces_raw GROUP BY 1),
r AS (SELECT * FROM annonces_raw WHERE batch_id IN (SELECT batch_id FROM last)),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY batch_id, titre, ville
        ORDER BY CASE source WHEN 'Avito' THEN 0 WHEN 'Mubawab' THEN 1 ELSE 2 END, row_id) = 1),
c AS (SELECT batch_id, source, ville, prix,
             CASE lower(type_bien) WHEN 'appartement' THEN 'Appartement' WHEN 'villa' THEN 'Villa'
                  WHEN 'maison' THEN 'Maison' WHEN 'riad' THEN 'Riad' WHEN 'duplex' THEN 'Duplex'
                  ELSE 'Appartement' END AS type_bien
      FROM d WHERE (prix IS NOT NULL OR surface_m2 IS NOT NULL) AND (prix IS NULL OR prix BETWEEN 50000 AND 50000000)
        AND (surface_m2 IS NULL OR surface_m2 BETWEEN 10 AND 10000) AND length(ville) > 0),
t AS (SELECT batch_id, map_from_entries(list((type_bien, n))) AS types_biens
      FROM (SELECT batch_id, type_bien, count(*) AS n FROM c GROUP BY ALL) GROUP BY batch_id),
v AS (SELECT batch_id, map_from_entries(list((ville, n))) AS villes_top5
      FROM (SELECT * FROM (SELECT batch_id, ville, count(*) AS n FROM c GROUP BY batch_id, ville)
            QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, ville) <= 5) GROUP BY batch_id),
s AS (SELECT batch_id, count(*) AS total_annonces, count(*) FILTER (WHERE source = 'Avito') AS avito,
             count(*) FILTER (WHERE source = 'Mubawab') AS mubawab, avg(prix) AS prix_moyen,
             quantile_cont(prix, 0.5) AS prix_median FROM c GROUP BY batch_id)
SELECT last.day, last.batch_id, coalesce(s.total_annonces, 0) AS total_annonces, coalesce(s.avito, 0) AS avito,
       coalesce(s.mubawab, 0) AS mubawab, coalesce(t.types_biens, MAP {}) AS types_biens,
       coalesce(v.villes_top5, MAP {}) AS villes_top5, s.prix_moyen, s.prix_median
FROM last LEFT JOIN s USING (batch_id) LEFT JOIN t USING (batch_id) LEFT JOIN v USING (batch_id)
"""
