"""Market reports over the flat listing relation.

Prices round half-up to 0 decimals, surfaces and percentages to 1.  Medians
are exact and interpolated unless ``exact=False``, which swaps in a bounded
approximate quantile for very large groups.  The mean price per m² is the
mean of per-row ratios over rows with a non-zero surface.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.numeric import quantile, round_half_up, safe_ratio
from darna.schema import FLAGS



def _ppm2():
    return safe_ratio(F.col("prix"), F.col("surface_m2"))


def market_summary(annonces: DataFrame, exact: bool = True) -> DataFrame:
    """One row over priced listings (prix > 0); no priced row gives 0 counts and NULLs."""
    a = annonces.where(F.col("prix") > 0)
    return a.agg(
        F.count(F.lit(1)).alias("total_annonces"),
        F.countDistinct("ville").alias("nb_villes"),
        F.countDistinct("source").alias("nb_sources"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
        round_half_up(quantile(F.col("prix"), 0.5, exact), 0).alias("prix_median"),
        round_half_up(F.min(F.col("prix")), 0).alias("prix_min"),
        round_half_up(F.max(F.col("prix")), 0).alias("prix_max"),
        round_half_up(F.avg(F.col("surface_m2")), 1).alias("surface_moy_m2"),
        round_half_up(F.avg(_ppm2()), 0).alias("prix_moy_par_m2"),
        F.max("date_scraping").alias("derniere_maj"),
    )


def price_by_city(annonces: DataFrame, exact: bool = True) -> DataFrame:
    """Price statistics per city, highest mean price first (ties by city)."""
    a = annonces.where(F.col("prix").isNotNull() & F.col("ville").isNotNull())
    out = a.groupBy("ville").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
        round_half_up(quantile(F.col("prix"), 0.5, exact), 0).alias("prix_median"),
        round_half_up(F.min(F.col("prix")), 0).alias("prix_min"),
        round_half_up(F.max(F.col("prix")), 0).alias("prix_max"),
        round_half_up(F.avg(F.col("surface_m2")), 1).alias("surface_moy"),
        round_half_up(F.avg(_ppm2()), 0).alias("prix_m2_moy"),
    )
    return out.orderBy(F.desc_nulls_last("prix_moyen"), F.asc("ville"))


def approx_price_by_city(annonces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price by city with a sketch-based median, for very large groups."""
    a = annonces.where(F.col("prix").isNotNull() & F.col("ville").isNotNull())
    return a.groupBy("ville").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
        round_half_up(F.min(F.col("prix")), 0).alias("prix_min"),
        round_half_up(F.max(F.col("prix")), 0).alias("prix_max"),
        F.percentile_approx(F.col("prix"), F.lit(0.5), F.lit(accuracy)).alias("prix_median_approx"),
    )


def price_by_type(annonces: DataFrame) -> DataFrame:
    """Price, surface and amenity counts per type, most common type first."""
    a = annonces.where(F.col("prix").isNotNull() & F.col("type_bien").isNotNull())
    out = a.groupBy("type_bien").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
        round_half_up(F.avg(F.col("surface_m2")), 1).alias("surface_moy"),
        round_half_up(F.avg(_ppm2()), 0).alias("prix_m2_moy"),
        F.sum(F.col("parking").cast("long")).alias("avec_parking"),
        F.sum(F.col("ascenseur").cast("long")).alias("avec_ascenseur"),
        F.sum(F.col("piscine").cast("long")).alias("avec_piscine"),
    )
    return out.orderBy(F.desc("nb_annonces"), F.asc("type_bien"))


def source_comparison(annonces: DataFrame, exact: bool = True) -> DataFrame:
    """Volume, price, surface, priced and parking counts per source (NULL its own group)."""
    out = annonces.groupBy("source").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
        round_half_up(quantile(F.col("prix"), 0.5, exact), 0).alias("prix_median"),
        round_half_up(F.avg(F.col("surface_m2")), 1).alias("surface_moy"),
        F.count(F.col("prix")).alias("avec_prix"),
        F.count_if(F.col("parking") == 1).alias("avec_parking"),
    )
    return out.orderBy(F.desc("nb_annonces"), F.asc_nulls_last("source"))


def daily_volume(annonces: DataFrame) -> DataFrame:
    """Listings and mean price per (scrape date, source), newest date first, NULL dates first."""
    out = annonces.groupBy("date_scraping", "source").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"),
    )
    return out.orderBy(F.desc_nulls_first("date_scraping"), F.asc_nulls_last("source"))


def amenity_rates(annonces: DataFrame) -> DataFrame:
    """Percentage of rows with each flag, NULL flags left out of each mean."""
    return annonces.agg(*[round_half_up(F.avg(F.col(f)) * 100, 1).alias(f"pct_{f}") for f in FLAGS])


def parking_price_impact(annonces: DataFrame) -> DataFrame:
    """Mean price of priced rows grouped by the raw parking value, with its label."""
    a = annonces.where(F.col("prix").isNotNull())
    out = a.groupBy(F.col("parking").alias("parking_value")).agg(
        F.count(F.lit(1)).alias("nb"), round_half_up(F.avg(F.col("prix")), 0).alias("prix_moyen"))
    statut = F.when(F.col("parking_value") == 1, "Avec parking").otherwise("Sans parking")
    return out.select("parking_value", statut.alias("statut"), "nb", "prix_moyen")


# Price bands: (label, upper bound excluded), the last band open-ended.
PRICE_BANDS = [
    ("< 500k MAD", 500_000),
    ("500k - 1M MAD", 1_000_000),
    ("1M - 2M MAD", 2_000_000),
    ("2M - 3M MAD", 3_000_000),
    ("3M - 5M MAD", 5_000_000),
    ("> 5M MAD", None),
]


def price_band(c=None):
    c = F.col("prix") if c is None else c
    expr = None
    for label, upper in PRICE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(c < upper, F.lit(label))
        else:
            expr = expr.when(c < upper, F.lit(label))
    return expr


def price_bands(annonces: DataFrame) -> DataFrame:
    """Priced rows per price band, ordered by the band's lowest price; empty bands absent."""
    a = annonces.where(F.col("prix").isNotNull()).withColumn("tranche_prix", price_band())
    out = a.groupBy("tranche_prix").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        round_half_up(F.avg(F.col("prix")), 0).alias("prix_moy_tranche"),
        F.min(F.col("prix")).alias("_lo"))
    return out.orderBy("_lo").drop("_lo")


def value_counts(df: DataFrame, cols=("source", "type_bien", "ville")) -> DataFrame:
    """Frequency of each non-null value of each column, long form, most frequent first.

    All columns are counted in one pass: each row is expanded to one
    (column, value) pair per column before a single grouped count.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    long = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
    out = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return out.orderBy("column_name", F.desc("n"), "value")


def top_cities(annonces: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with most rows, ties by name, ranked 1..k."""
    counts = (annonces.where(F.col("ville").isNotNull()).groupBy("ville")
              .agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("ville")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("ville"))
    return top.select(F.row_number().over(w).alias("rank"), "ville", "n")


def category_share(df: DataFrame, cols=("source", "type_bien")) -> DataFrame:
    """Count and percentage share of each value (NULL included) per column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    long = df.select(pairs.alias("p")).select("p.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("pct", F.col("n") * 100.0 / total)


def snapshot_summary(clean: DataFrame, exact: bool = True) -> DataFrame:
    """Mean, median, min and max of price; mean and median of surface and of price per m²."""
    pm = F.col("prix_m2")
    return clean.agg(
        F.avg(F.col("prix")).alias("prix_mean"), quantile(F.col("prix"), 0.5, exact).alias("prix_median"),
        F.min(F.col("prix")).alias("prix_min"), F.max(F.col("prix")).alias("prix_max"),
        F.avg(F.col("surface_m2")).alias("surface_mean"), quantile(F.col("surface_m2"), 0.5, exact).alias("surface_median"),
        F.avg(pm).alias("prix_m2_mean"), quantile(pm, 0.5, exact).alias("prix_m2_median"),
    )


def price_coverage(raw: DataFrame, exact: bool = True) -> DataFrame:
    """Per source: total, priced and unpriced rows with price statistics."""
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.col("prix")).alias("priced"),
        F.count_if(F.col("prix").isNull()).alias("unpriced"),
        F.avg(F.col("prix")).alias("prix_mean"), quantile(F.col("prix"), 0.5, exact).alias("prix_median"),
        F.min(F.col("prix")).alias("prix_min"), F.max(F.col("prix")).alias("prix_max"),
    )


def _map_of_counts(df: DataFrame, group_cols, key_col, top: int | None = None) -> DataFrame:
    """Per group, a map of key -> count, optionally only the ``top`` most frequent keys."""
    counts = (df.where(F.col(key_col).isNotNull()).groupBy(*group_cols, key_col)
              .agg(F.count(F.lit(1)).alias("_n")))
    if top is not None:
        w = Window.partitionBy(*group_cols).orderBy(F.desc("_n"), F.asc(key_col))
        counts = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    return counts.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key_col), F.col("_n")))).alias(key_col))


def batch_stats(clean: DataFrame, group_cols=("batch_id",), exact: bool = True) -> DataFrame:
    """Per landed cycle: totals per source, type counts, top-5 cities, mean and median price.

    The maps are built from grouped counts, so no group ever collects raw rows.
    """
    g = list(group_cols)
    base = clean.groupBy(*g).agg(
        F.count(F.lit(1)).alias("total_annonces"),
        F.count_if(F.col("source") == "Avito").alias("avito"),
        F.count_if(F.col("source") == "Mubawab").alias("mubawab"),
        F.avg(F.col("prix")).alias("prix_moyen"),
        quantile(F.col("prix"), 0.5, exact).alias("prix_median"),
    )
    types = _map_of_counts(clean, g, "type_bien").withColumnRenamed("type_bien", "types_biens")
    cities = _map_of_counts(clean, g, "ville", top=5).withColumnRenamed("ville", "villes_top5")
    empty = F.create_map().cast("map<string,bigint>")
    return (base.join(types, g, "left").join(cities, g, "left")
            .withColumn("types_biens", F.coalesce("types_biens", empty))
            .withColumn("villes_top5", F.coalesce("villes_top5", empty)))


def dashboard_measures(dashboard: DataFrame, best_r2: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Total listings, mean price per m², best model R² and listings of the last ``days`` days."""
    since = F.date_sub(F.lit(as_of), days)
    listings = dashboard.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("prix_m2").alias("mean_prix_m2"),
        F.count_if(F.col("date_scraping") >= since).alias("recent_listings"))
    best = best_r2.agg(F.max("r2").alias("best_r2"))
    # Both sides are one-row aggregates, joined on a constant key.
    return (listings.withColumn("_k", F.lit(1)).join(best.withColumn("_k", F.lit(1)), "_k")
            .select("total_listings", "mean_prix_m2", "best_r2", "recent_listings"))
