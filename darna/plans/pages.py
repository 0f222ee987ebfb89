"""Jobs over stored pages: field extraction, price strategies, listing rows, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.functions import text as X
from darna.operators import extract as E
from darna.operators import reports as R
from darna.operators.cleaning import combine_listings
from darna.session import run_dir
from darna.sources.snapshots import write_raw_batch
from darna.sources.tables import read_table


def _pages(spark, base):
    return read_table(spark, base, "pages_detail")


def _listing_pages(spark, base):
    return _pages(spark, base).where(F.col("source").isin("Avito", "Mubawab"))


def listing_id_job(spark: SparkSession, base: str) -> DataFrame:
    p = _listing_pages(spark, base)
    return p.select("page_id", "source", X.listing_id(F.col("url"), F.col("source")).alias("id_annonce"))


LISTING_ID_SQL = """
SELECT page_id, source,
       left(CASE source WHEN 'Avito' THEN split_part(regexp_extract(url, '[^/]*$'), '.', 1)
                        ELSE split_part(regexp_extract(url, '[^/]*$'), '-', 1) END, 50) AS id_annonce
FROM pages_detail WHERE source IN ('Avito', 'Mubawab')
"""


def parse_price_strict_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    return f.select("page_id", "price_text", X.parse_price_strict(F.col("price_text")).alias("prix"))


def mubawab_price_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.mubawab_fields(_pages(spark, base))
    return f.select("page_id", "price_text", X.parse_price_plain(F.col("price_text")).alias("prix"))


def parse_surface_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    t = E.avito_surface_text(F.col("attributes"))
    return f.select("page_id", t.alias("surface_text"), X.parse_surface(t).alias("surface_m2"))


def city_after_comma_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    return f.select("page_id", "location_text", X.city_after_comma(F.col("location_text")).alias("ville"))


def city_after_preposition_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.mubawab_fields(_pages(spark, base))
    return f.select("page_id", "location_text", X.city_after_preposition(F.col("location_text")).alias("ville"))


def jsonld_price_job(spark: SparkSession, base: str) -> DataFrame:
    return E.avito_fields(_pages(spark, base)).select("page_id", F.col("jsonld_prix").alias("prix"))


def jsonld_city_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    return f.select("page_id", "locality", X.city_after_comma(F.col("locality")).alias("ville"))


def panel_price_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    return f.select("page_id", F.col("panel_text").alias("price_text"),
                    X.parse_price_strict(F.col("panel_text")).alias("prix"))


def meta_title_price_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    return f.select("page_id", F.col("og_title").alias("title"), E.meta_title_price(F.col("og_title")).alias("prix"))


def text_node_price_job(spark: SparkSession, base: str) -> DataFrame:
    return E.avito_fields(_pages(spark, base)).select("page_id", F.col("text_node_prix").alias("prix"))


def price_cascade_job(spark: SparkSession, base: str) -> DataFrame:
    return E.price_cascade(E.avito_fields(_pages(spark, base))).select("page_id", "prix", "strategy")


def attribute_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.avito_fields(_pages(spark, base))
    a = F.col("attributes")
    return f.select("page_id", "attributes", X.parse_surface(E.avito_surface_text(a)).alias("surface_m2"),
                    E._get_or_empty(a, "Chambres").alias("nb_chambres"),
                    E._get_or_empty(a, "Salle de bain").alias("nb_salles_bain"),
                    E._get_or_empty(a, "Étage").alias("etage"))


def attribute_chips_job(spark: SparkSession, base: str) -> DataFrame:
    f = E.mubawab_fields(_pages(spark, base))
    a = F.col("attributes")
    return f.select("page_id", "attributes", X.parse_surface(F.try_element_at(a, F.lit("Surface"))).alias("surface_m2"),
                    E._get_or_empty(a, "Chambres").alias("nb_chambres"),
                    E._get_or_empty(a, "Salles de bain").alias("nb_salles_bain"),
                    E._get_or_empty(a, "Étage du bien").alias("etage"),
                    E._get_or_empty(a, "Type de bien").alias("type_page"))


def _both_sources(spark, base, cols):
    pages = _pages(spark, base)
    av = E.avito_fields(pages)
    mu = E.mubawab_fields(pages)
    return av, mu


def classify_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Property type of each listing page from its title and description or type value."""
    pages = _pages(spark, base)
    av = E.avito_fields(pages).select(
        "page_id", X.keyword_type(F.concat_ws(" ", F.coalesce("titre", F.lit("")),
                                              F.coalesce("description_full", F.lit("")))).alias("type_bien"))
    mu = E.mubawab_fields(pages).select(
        "page_id", X.keyword_type(F.concat_ws(" ", F.coalesce("titre_el", F.lit("")),
                                              E._get_or_empty(F.col("attributes"), "Type de bien"))).alias("type_bien"))
    return av.unionByName(mu)


def amenity_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Five amenity flags of each listing page from its texts and attributes."""
    pages = _pages(spark, base)
    av = E.avito_fields(pages)
    av = av.select("page_id", *E.amenity_columns(E._search_text(F.col("titre"), F.col("description_full"),
                                                                F.col("attributes"))))
    mu = E.mubawab_fields(pages)
    mu = mu.select("page_id", *E.amenity_columns(E._search_text(F.col("titre_el"), F.col("description_full"),
                                                                F.col("attributes"))))
    return av.unionByName(mu)


def _write_batch(spark, rows: DataFrame, name: str) -> DataFrame:
    """Write extracted rows as one raw batch and return them read back."""
    path = f"{run_dir(spark, name)}/raw"
    n = write_raw_batch(rows, path, "extract")
    if n == 0:
        return rows.limit(0)
    return spark.read.parquet(path).drop("batch_id").select(*rows.columns)


def extract_avito_listings_job(spark: SparkSession, base: str) -> DataFrame:
    return _write_batch(spark, E.extract_avito(_pages(spark, base)), "avito-batch")


def extract_mubawab_listings_job(spark: SparkSession, base: str) -> DataFrame:
    return _write_batch(spark, E.extract_mubawab(_pages(spark, base)), "mubawab-batch")


def harvest_listing_links_job(spark: SparkSession, base: str) -> DataFrame:
    return E.harvest_links(read_table(spark, base, "pages_results"))


def links_to_fetch_job(spark: SparkSession, base: str) -> DataFrame:
    """Listing links seen on result pages but never fetched: the work list of the next crawl."""
    return E.links_to_fetch(read_table(spark, base, "pages_results"), read_table(spark, base, "annonces_raw"), _pages(spark, base))


def pages_to_city_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages of both sources extracted, cleaned and reported as price by city."""
    pages = _pages(spark, base)
    rows = E.extract_avito(pages).unionByName(E.extract_mubawab(pages)).withColumnRenamed("page_id", "row_id")
    return R.price_by_city(combine_listings(rows))
