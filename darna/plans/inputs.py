"""Inputs shared by the jobs: raw rows, the clean snapshot, the listing view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators.cleaning import combine_listings
from darna.operators.warehouse import annonces_view
from darna.sources.tables import read_table


def raw(spark: SparkSession, base: str) -> DataFrame:
    """Landed raw listing rows of both sources."""
    return read_table(spark, base, "annonces_raw")


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean listing snapshot built from all landed raw rows."""
    return combine_listings(raw(spark, base))


def dims(spark: SparkSession, base: str):
    """The three warehouse dimensions: locations, types, sources."""
    return (read_table(spark, base, "dim_localisation"), read_table(spark, base, "dim_type_bien"),
            read_table(spark, base, "dim_source"))


def annonces(spark: SparkSession, base: str) -> DataFrame:
    """Facts joined to their dimension values."""
    return annonces_view(read_table(spark, base, "fact_annonces"), *dims(spark, base))


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """Logged predictions with replayed copies (same prediction_id) counted once."""
    return read_table(spark, base, "predictions").dropDuplicates(["prediction_id"])


# SQL fragments of the shared inputs, reused by the SQL statements of the jobs.
ANNONCES_SQL = """
    SELECT f.id, f.url, l.ville, l.quartier, t.type_bien, s.site_source AS source,
           CASE WHEN isnan(f.prix) THEN NULL ELSE f.prix END AS prix, f.surface_m2,
           f.parking, f.ascenseur, f.balcon, f.piscine, f.jardin, f.date_scraping, f.created_at,
           f.titre, f.nb_chambres, f.nb_salles_bain, f.etage, f.description, f.id_annonce
    FROM fact_annonces f
    LEFT JOIN dim_localisation l ON f.id_loc = l.id_loc
    LEFT JOIN dim_type_bien t ON f.id_type = t.id_type
    LEFT JOIN dim_source s ON f.id_source = s.id_source
"""

CLEAN_SQL = """
    SELECT id_annonce, source,
           CASE lower(type_bien) WHEN 'appartement' THEN 'Appartement' WHEN 'villa' THEN 'Villa'
                WHEN 'maison' THEN 'Maison' WHEN 'riad' THEN 'Riad' WHEN 'duplex' THEN 'Duplex'
                ELSE 'Appartement' END AS type_bien,
           ville, prix, surface_m2, nb_chambres, nb_salles_bain, etage,
           parking, ascenseur, balcon, piscine, jardin, titre, description, url, date_scraping,
           CASE WHEN prix IS NOT NULL AND surface_m2 > 0 THEN round_even(prix / surface_m2, 2) END AS prix_m2,
           (parking + ascenseur + balcon + piscine + jardin)::INTEGER AS score_equipements, row_id
    FROM (SELECT * FROM annonces_raw
          QUALIFY row_number() OVER (PARTITION BY titre, ville
                  ORDER BY CASE source WHEN 'Avito' THEN 0 WHEN 'Mubawab' THEN 1 ELSE 2 END, row_id) = 1)
    WHERE (prix IS NOT NULL OR surface_m2 IS NOT NULL)
      AND (prix IS NULL OR prix BETWEEN 50000 AND 50000000)
      AND (surface_m2 IS NULL OR surface_m2 BETWEEN 10 AND 10000)
      AND length(ville) > 0
"""

PREDICTIONS_SQL = "SELECT DISTINCT ON (prediction_id) * FROM predictions"
