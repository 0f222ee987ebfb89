"""Jobs over landed raw listings: conforming, dedup, validity, types, clean snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import cleaning as C
from darna.plans.inputs import CLEAN_SQL, clean, raw
from darna.schema import FLAGS
from darna.session import run_dir
from darna.sources import snapshots as S


def conform_schema_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows projected onto the 18-column listing schema, with row_id."""
    return C.conform_schema(raw(spark, base))


CONFORM_SCHEMA_SQL = """
SELECT row_id, id_annonce, source, type_bien, ville, prix, surface_m2, nb_chambres, nb_salles_bain, etage,
       parking, ascenseur, balcon, piscine, jardin, titre, description, url, date_scraping
FROM annonces_raw
"""


def dedup_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """First raw row per (titre, ville), Avito before Mubawab, then by row_id."""
    return C.dedup_listings(raw(spark, base)).select("titre", "ville", "row_id", "source")


DEDUP_LISTINGS_SQL = """
SELECT titre, ville, row_id, source FROM annonces_raw
QUALIFY row_number() OVER (PARTITION BY titre, ville
        ORDER BY CASE source WHEN 'Avito' THEN 0 WHEN 'Mubawab' THEN 1 ELSE 2 END, row_id) = 1
"""


def filter_valid_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows passing the price, surface and city rules, copies kept."""
    return C.filter_valid_listings(raw(spark, base)).select("row_id", "source", "prix", "surface_m2", "ville")


FILTER_VALID_LISTINGS_SQL = """
SELECT row_id, source, prix, surface_m2, ville FROM annonces_raw
WHERE (prix IS NOT NULL OR surface_m2 IS NOT NULL)
  AND (prix IS NULL OR prix BETWEEN 50000 AND 50000000)
  AND (surface_m2 IS NULL OR surface_m2 BETWEEN 10 AND 10000)
  AND length(ville) > 0
"""


def standardize_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw type with its row count and standard warehouse type."""
    counts = raw(spark, base).groupBy("type_bien").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("type_std", C.standard_type(F.col("type_bien")))


STANDARDIZE_TYPE_SQL = """
SELECT type_bien, count(*) AS n_rows,
       CASE lower(type_bien) WHEN 'appartement' THEN 'Appartement' WHEN 'villa' THEN 'Villa'
            WHEN 'maison' THEN 'Maison' WHEN 'riad' THEN 'Riad' WHEN 'duplex' THEN 'Duplex'
            ELSE 'Appartement' END AS type_std
FROM annonces_raw GROUP BY type_bien
"""


def capitalize_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw type with its row count and re-cased type."""
    counts = raw(spark, base).groupBy("type_bien").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("type_cap", C.capitalized_type(F.col("type_bien")))


CAPITALIZE_TYPE_SQL = """
SELECT type_bien, count(*) AS n_rows,
       coalesce(upper(substr(type_bien, 1, 1)) || lower(substr(type_bien, 2)), 'Appartement') AS type_cap
FROM annonces_raw GROUP BY type_bien
"""


def price_per_m2_job(spark: SparkSession, base: str) -> DataFrame:
    """Price per m² of each raw row (copies collapse to one row per row_id)."""
    return (raw(spark, base).dropDuplicates(["row_id"])
            .select("row_id", C.price_per_m2_expr().alias("prix_m2")))


PRICE_PER_M2_SQL = """
SELECT DISTINCT row_id, CASE WHEN prix IS NOT NULL AND surface_m2 > 0 THEN round_even(prix / surface_m2, 2) END AS prix_m2
FROM annonces_raw
"""


def amenity_score_job(spark: SparkSession, base: str) -> DataFrame:
    """Strict and lenient amenity score of each raw row."""
    return (raw(spark, base).dropDuplicates(["row_id"])
            .select("row_id", C.amenity_score_expr(False).alias("score_strict"),
                    C.amenity_score_expr(True).alias("score_lenient")))


AMENITY_SCORE_SQL = """
SELECT DISTINCT row_id, (parking + ascenseur + balcon + piscine + jardin)::INTEGER AS score_strict,
       (coalesce(parking, 0) + coalesce(ascenseur, 0) + coalesce(balcon, 0) + coalesce(piscine, 0)
        + coalesce(jardin, 0))::INTEGER AS score_lenient
FROM annonces_raw
"""


def combine_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the clean snapshot, write it and its sorted export, return the snapshot."""
    out = run_dir(spark, "clean-snapshot")
    snap = S.write_snapshot(clean(spark, base), f"{out}/snapshot")
    S.write_sorted(snap, f"{out}/export", [F.asc_nulls_last("source"), F.asc_nulls_last("ville"),
                                           F.asc_nulls_last("prix")])
    return snap


COMBINE_LISTINGS_SQL = CLEAN_SQL


def sorted_listing_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean snapshot written as one ordered file set and read back in that order."""
    out = run_dir(spark, "sorted-export")
    return S.write_sorted(clean(spark, base), f"{out}/export",
                          [F.asc_nulls_last("source"), F.asc_nulls_last("ville"), F.asc_nulls_last("prix")])


SORTED_LISTING_EXPORT_SQL = CLEAN_SQL


def prepare_load_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean snapshot coerced for the warehouse, with dimension defaults filled."""
    b = C.fill_dimension_defaults(C.coerce_for_load(clean(spark, base)))
    return b.select("titre", "ville", "quartier", "source", "type_bien", "url", "prix", "surface_m2",
                    *FLAGS, "row_id")


PREPARE_LOAD_BATCH_SQL = f"""
SELECT titre, coalesce(ville, 'Inconnu') AS ville, 'Inconnu' AS quartier, coalesce(source, 'Inconnu') AS source,
       coalesce(type_bien, 'Appartement') AS type_bien, url, prix,
       CASE WHEN surface_m2 <= 50000 THEN surface_m2 END AS surface_m2,
       coalesce(parking, 0) AS parking, coalesce(ascenseur, 0) AS ascenseur, coalesce(balcon, 0) AS balcon,
       coalesce(piscine, 0) AS piscine, coalesce(jardin, 0) AS jardin, row_id
FROM ({CLEAN_SQL})
"""


def latest_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each source's newest landed batch."""
    return S.latest_snapshot(raw(spark, base))


LATEST_SNAPSHOT_SQL = """
SELECT r.* FROM annonces_raw r
JOIN (SELECT source, max(batch_id) AS b FROM annonces_raw GROUP BY source) m
  ON r.source IS NOT DISTINCT FROM m.source AND r.batch_id = m.b
"""



def validate_raw_batches_job(spark: SparkSession, base: str) -> DataFrame:
    """Per landed batch and expected source: counts and warnings."""
    return C.validate_batch(raw(spark, base))


VALIDATE_RAW_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM annonces_raw),
g AS (SELECT b.batch_id, s.source FROM b, (VALUES ('Avito'), ('Mubawab')) s(source)),
c AS (SELECT batch_id, source, count(*) AS n, count(prix) AS p FROM annonces_raw GROUP BY ALL)
SELECT g.batch_id, g.source, coalesce(c.n, 0) AS n_rows, coalesce(c.p, 0) AS n_priced,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.p * 100.0 / c.n END AS pct_priced,
       list_filter([CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' END,
                    CASE WHEN c.n > 0 AND c.n < 10 THEN 'few_rows' END,
                    CASE WHEN c.n > 0 AND c.p * 100.0 / c.n < 50 THEN 'low_price_share' END], lambda x: x IS NOT NULL) AS warnings
FROM g LEFT JOIN c USING (batch_id, source)
"""


def rejected_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """What cleaning drops and why; the number of rows that each step drops is written beside it."""
    path = run_dir(spark, "rejected-listings")
    rejected = S.write_snapshot(C.rejected_listings(raw(spark, base)), f"{path}/rows")
    C.rejection_counts(rejected).coalesce(1).write.json(f"{path}/steps")
    return rejected


REJECTED_LISTINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (row_id) * FROM annonces_raw),
k AS (SELECT *, first_value(row_id) OVER (PARTITION BY titre, ville
             ORDER BY CASE source WHEN 'Avito' THEN 0 WHEN 'Mubawab' THEN 1 ELSE 2 END, row_id) AS kept,
             (prix IS NOT NULL OR surface_m2 IS NOT NULL) AND (prix IS NULL OR prix BETWEEN 50000 AND 50000000)
             AND (surface_m2 IS NULL OR surface_m2 BETWEEN 10 AND 10000) AND coalesce(length(ville) > 0, false) AS valid FROM r)
SELECT k.row_id, k.source, k.url,
       CASE WHEN k.row_id <> k.kept THEN 'doublon' WHEN k.prix IS NULL AND k.surface_m2 IS NULL THEN 'incomplet'
            WHEN k.prix NOT BETWEEN 50000 AND 50000000 THEN 'prix' WHEN k.surface_m2 NOT BETWEEN 10 AND 10000 THEN 'surface'
            ELSE 'ville' END AS raison,
       CASE WHEN k.row_id <> k.kept THEN k.kept END AS row_id_garde, k.row_id <> k.kept AND k.valid AND NOT g.valid AS perdue
FROM k JOIN k g ON g.row_id = k.kept
WHERE k.row_id NOT IN (SELECT row_id FROM ({CLEAN_SQL}))
"""
