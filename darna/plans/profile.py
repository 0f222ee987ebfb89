"""Profiling jobs over the clean snapshot and the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import profile as PR
from darna.plans.inputs import CLEAN_SQL, clean, raw

_C = f"({CLEAN_SQL}) c"


def preview_listings_job(spark: SparkSession, base: str) -> DataFrame:
    order = [("source", True), ("ville", True), ("prix", True), ("row_id", True)]
    return PR.preview(clean(spark, base), order).select("part", "pos", "row_id", "source", "ville", "prix")


PREVIEW_LISTINGS_SQL = f"""
WITH o AS (SELECT row_id, source, ville, prix,
                  row_number() OVER (ORDER BY source NULLS LAST, ville NULLS LAST, prix NULLS LAST, row_id) AS pos,
                  count(*) OVER () AS n FROM {_C})
SELECT 'head' AS part, pos, row_id, source, ville, prix FROM o WHERE pos <= 10
UNION ALL
SELECT 'tail', pos, row_id, source, ville, prix FROM o WHERE pos > n - 5
"""


def describe_numeric_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.describe_numeric(clean(spark, base))


def _describe_sql(cols, src, approx=False):
    parts = []
    for c in cols:
        q = "quantile_cont"
        parts.append(f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
            CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
            {q}({c}, 0.25) AS q1, {q}({c}, 0.5) AS q2, {q}({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM {src}""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql(PR.DESCRIBE_COLUMNS, _C)


def approx_describe_numeric_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.approx_describe_numeric(raw(spark, base))


def missing_values_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.missing_values(clean(spark, base))


def _missing_sql():
    text = {"id_annonce", "source", "type_bien", "ville", "nb_chambres", "nb_salles_bain", "etage", "titre",
            "description", "url"}
    cols = ["id_annonce", "source", "type_bien", "ville", "prix", "surface_m2", "nb_chambres", "nb_salles_bain",
            "etage", "parking", "ascenseur", "balcon", "piscine", "jardin", "titre", "description", "url",
            "date_scraping", "prix_m2", "score_equipements"]
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
             + (f" OR {c} = ''" if c in text else "") + ") AS n_missing, count(*) AS total FROM c" for c in cols]
    return (f"WITH c AS ({CLEAN_SQL}), m AS ({' UNION ALL '.join(parts)}) "
            "SELECT column_name, n_missing, round_even(n_missing * 100.0 / total, 1) AS pct_missing "
            "FROM m WHERE n_missing > 0")


MISSING_VALUES_SQL = _missing_sql()


def dataset_overview_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.dataset_overview(clean(spark, base))


DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, 20 AS n_columns, count(DISTINCT date_scraping) AS n_dates,
       CASE WHEN count(*) > 0 THEN round_even(count(prix) * 100.0 / count(*), 1) END AS pct_prix,
       CASE WHEN count(*) > 0 THEN round_even(count(surface_m2) * 100.0 / count(*), 1) END AS pct_surface
FROM {_C}
"""


def market_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.market_kpis(clean(spark, base))


MARKET_KPIS_SQL = f"""
SELECT count(*) AS n_rows, avg(prix) AS prix_mean, quantile_cont(prix, 0.5) AS prix_median,
       avg(surface_m2) AS surface_mean, avg(prix_m2) AS prix_m2_mean, count(DISTINCT ville) AS n_villes,
       count(DISTINCT source) AS n_sources, count(DISTINCT type_bien) AS n_types
FROM {_C}
"""


def source_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.source_profile(clean(spark, base))


SOURCE_PROFILE_SQL = f"""
SELECT source, count(id_annonce) AS n_ids, round_even(avg(prix), 0) AS prix_mean,
       round_even(avg(surface_m2), 0) AS surface_mean
FROM {_C} GROUP BY source
"""


def city_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.city_profile(clean(spark, base))


CITY_PROFILE_SQL = f"""
SELECT ville, avg(prix) AS prix_mean, quantile_cont(prix, 0.5) AS prix_median, count(id_annonce) AS n_ids,
       avg(surface_m2) AS surface_mean
FROM {_C} WHERE prix IS NOT NULL GROUP BY ville
"""


def type_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.type_profile(clean(spark, base))


TYPE_PROFILE_SQL = f"""
SELECT type_bien, count(id_annonce) AS n_ids, avg(prix) AS prix_mean, avg(surface_m2) AS surface_mean,
       avg(prix_m2) AS prix_m2_mean
FROM {_C} GROUP BY type_bien
"""


def price_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.histogram(clean(spark, base), "prix", 30)


PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT prix AS x FROM {_C} WHERE prix IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN 30 ELSE 1 END AS nb FROM v HAVING count(*) > 0),
e AS (SELECT s.bin, CASE WHEN s.bin - 1 >= nb THEN hi ELSE lo + (s.bin - 1) * (hi - lo) / nb END AS lo,
             CASE WHEN s.bin >= nb THEN hi ELSE lo + s.bin * (hi - lo) / nb END AS hi, nb
      FROM b, generate_series(1, b.nb) s(bin))
SELECT e.bin::INTEGER AS bin, e.lo, e.hi,
       (SELECT count(*) FROM v WHERE v.x >= e.lo AND (v.x < e.hi OR (e.bin = e.nb AND v.x <= e.hi))) AS n
FROM e
"""


def box_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.box_stats(clean(spark, base))


BOX_STATS_SQL = f"""
WITH v AS (SELECT source, prix FROM {_C} WHERE prix IS NOT NULL),
q AS (SELECT source, quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.5) AS median,
             quantile_cont(prix, 0.75) AS q3 FROM v GROUP BY source)
SELECT q.source, q1, median, q3, q3 - q1 AS iqr,
       min(prix) FILTER (WHERE prix >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(prix) FILTER (WHERE prix <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE prix < q1 - 1.5 * (q3 - q1) OR prix > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q ON v.source IS NOT DISTINCT FROM q.source GROUP BY q.source, q1, median, q3
"""


def price_surface_corr_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.price_surface_corr(clean(spark, base))


PRICE_SURFACE_CORR_SQL = f"""
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) > 2 AND stddev_samp(prix) > 0 AND stddev_samp(surface_m2) > 0
            THEN covar_samp(prix, surface_m2) / (stddev_samp(prix) * stddev_samp(surface_m2)) END AS r
FROM {_C} WHERE prix IS NOT NULL AND surface_m2 IS NOT NULL
"""


def price_surface_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.price_surface_trend(clean(spark, base))


PRICE_SURFACE_TREND_SQL = f"""
SELECT type_bien, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(surface_m2) > 0 THEN regr_slope(prix, surface_m2) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(surface_m2) > 0 THEN regr_intercept(prix, surface_m2) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(surface_m2) > 0 AND var_pop(prix) > 0 THEN corr(prix, surface_m2) ^ 2 END AS r2
FROM {_C} WHERE prix IS NOT NULL AND surface_m2 IS NOT NULL GROUP BY type_bien
"""


def amenity_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.amenity_profile(clean(spark, base))


AMENITY_PROFILE_SQL = f"""
UNPIVOT (SELECT avg(parking) * 100 AS parking, avg(ascenseur) * 100 AS ascenseur, avg(balcon) * 100 AS balcon,
                avg(piscine) * 100 AS piscine, avg(jardin) * 100 AS jardin,
                avg(score_equipements) AS score_equipements FROM {_C})
ON parking, ascenseur, balcon, piscine, jardin, score_equipements INTO NAME item VALUE value
"""


def price_by_amenity_score_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.price_by_amenity_score(clean(spark, base))


PRICE_BY_AMENITY_SCORE_SQL = f"""
SELECT score_equipements, count(*) AS n, avg(prix) AS prix_mean FROM {_C} WHERE prix IS NOT NULL GROUP BY score_equipements
"""


def correlation_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.correlation_matrix(clean(spark, base))


def _corr_sql():
    cols = PR.CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            cond = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {cond}) AS n_pairs,
                CASE WHEN count(*) FILTER (WHERE {cond}) >= 2
                      AND stddev_samp({a}) FILTER (WHERE {cond}) > 0 AND stddev_samp({b}) FILTER (WHERE {cond}) > 0
                THEN covar_samp({a}, {b}) FILTER (WHERE {cond})
                     / (stddev_samp({a}) FILTER (WHERE {cond}) * stddev_samp({b}) FILTER (WHERE {cond})) END AS r
                FROM {_C}""")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def target_skewness_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.target_skewness(clean(spark, base))


TARGET_SKEWNESS_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(prix) > 0 THEN skewness(prix) END AS skew_prix,
       CASE WHEN count(*) >= 3 AND stddev_pop(ln(1 + prix)) > 0 THEN skewness(ln(1 + prix)) END AS skew_log_prix,
       abs(CASE WHEN count(*) >= 3 AND stddev_pop(prix) > 0 THEN skewness(prix) END) > 1 AS skewed
FROM {_C} WHERE prix IS NOT NULL
"""
