"""Listings compared with each other: comparables of a property, and properties advertised on both portals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.numeric import nan_to_null
from darna.schema import FLAGS, SOURCES, UNKNOWN
from darna.session import materialize


def comparable_listings(annonces: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar priced listings of each listing, in the same city and of the same type.

    Similar means near in surface, then in the amenity flags, then a low id.
    Listings with equal city, type, surface and flags (a cell) have the same
    nearest listings, but for themselves.  So these are searched once for
    each cell, among the k + 1 first listings of the cells around it: those
    of the k next priced surfaces on either side always suffice.  A city
    that holds most listings so never gives pairs of all of them.
    """
    place, cell = ["ville", "type_bien"], ["ville", "type_bien", "surface_m2", "flags"]
    flags = reduce(lambda a, b: a + b, [F.when(F.col(f) == 1, 1 << n).otherwise(0) for n, f in enumerate(FLAGS)])
    listings = materialize(
        annonces.withColumns({"surface_m2": nan_to_null(F.col("surface_m2")), "flags": flags})
        .where((F.col("ville") != UNKNOWN) & F.col("type_bien").isNotNull() & F.col("surface_m2").isNotNull())
        .select("id", "url", "prix", *cell), "comparable-listings")

    first = F.row_number().over(Window.partitionBy(*cell).orderBy("id"))
    offers = listings.where("prix > 0").withColumn("_n", first).where(F.col("_n") <= k + 1).drop("_n")

    surfaces = listings.groupBy(*place, "surface_m2").agg(F.count_if(F.col("prix") > 0).alias("n"))
    upto = Window.partitionBy(*place).orderBy("surface_m2")
    surfaces = materialize(surfaces.withColumn("nth", F.sum((F.col("n") > 0).cast("long")).over(upto)), "surfaces")
    around = surfaces.select(*place, "surface_m2", F.explode(F.sequence(F.col("nth") - k, F.col("nth") + k)).alias("nth"))
    near = around.join(surfaces.where("n > 0").select(*place, "nth", "n", F.col("surface_m2").alias("offered")), [*place, "nth"])
    near = near.withColumn("distance", F.abs(F.col("surface_m2") - F.col("offered")))
    # At most two surfaces are equally far, so all but the last one before a surface are strictly nearer.
    nearer = Window.partitionBy(*place, "surface_m2").orderBy("distance", "offered").rowsBetween(Window.unboundedPreceding, -2)
    near = near.withColumn("_nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0))).where(F.col("_nearer") <= k)

    choice = offers.select(*place, F.col("surface_m2").alias("offered"), F.col("flags").alias("_flags"),
                           F.struct("id", "url", "prix", "surface_m2").alias("offer"))
    pairs = (listings.select(*cell).distinct().join(near.select(*place, "surface_m2", "offered", "distance"), [*place, "surface_m2"])
             .join(choice, [*place, "offered"]).withColumn("differing", F.bit_count(F.col("flags").bitwiseXOR(F.col("_flags")))))
    best = Window.partitionBy(*cell).orderBy("distance", "differing", "offer.id")
    ranked = pairs.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    nearest = ranked.groupBy(*cell).agg(F.sort_array(F.collect_list(F.struct("_n", "offer"))).alias("offers"))

    others = F.slice(F.filter("offers", lambda o: o["offer"]["id"] != F.col("id")), 1, k)
    out = listings.select("id", *cell).join(nearest, cell).select("id", F.posexplode(others).alias("_at", "o"))
    return out.select("id", (F.col("_at") + 1).alias("rang"), F.col("o.offer.id").alias("id_comparable"),
                      "o.offer.url", "o.offer.prix", "o.offer.surface_m2")


def match_across_portals(listings: DataFrame, portals=SOURCES, tolerance: float = 0.02) -> DataFrame:
    """Every listing with the url under which its property counts, and its advert on the other portal.

    ``listings`` holds one row per url.  Two adverts are one property if
    city, type, surface and bedrooms are known and equal, and each is the
    other's nearest in price, at most ``tolerance`` apart.  Adverts that
    share all this are sorted by price, so each only meets its neighbours.
    ``propriete`` is the first portal's url for both adverts of a pair, and
    the listing's own url without one.
    """
    shared, first, me = ["ville", "type_bien", "surface_m2", "chambres"], F.col("source") == portals[0], F.struct("prix", "url")
    full = listings.where(F.col("source").isin(*portals) & (F.col("prix") > 0)).dropna(subset=["url", *shared])
    before = Window.partitionBy(*shared).orderBy("prix", "url").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*shared).orderBy(F.desc("prix"), F.desc("url")).rowsBetween(Window.unboundedPreceding, -1)

    def neighbour(side):
        return (F.when(first, F.last(F.when(~first, me), True).over(side))
                .otherwise(F.last(F.when(first, me), True).over(side)))

    near = full.withColumns({"_before": neighbour(before), "_after": neighbour(after)})
    lower = F.col("_after").isNull() | (F.col("prix") - F.col("_before.prix") <= F.col("_after.prix") - F.col("prix"))
    near = near.withColumn("_other", F.when(F.col("_before").isNotNull() & lower, F.col("_before")).otherwise(F.col("_after")))
    gap = F.abs(F.col("prix") - F.col("_other.prix")) / F.greatest("prix", "_other.prix")
    chosen = near.where(gap <= tolerance).select(
        F.when(first, F.col("url")).otherwise(F.col("_other.url")).alias("propriete"),
        F.when(first, F.col("_other.url")).otherwise(F.col("url")).alias("_second"), (100 * gap).alias("ecart_pct"))
    pairs = chosen.groupBy("propriete", "_second").agg(F.count(F.lit(1)).alias("_n"), F.first("ecart_pct").alias("ecart_pct")).where("_n = 2")
    adverts = F.explode(F.array(F.struct(F.col("propriete").alias("url"), F.col("_second").alias("url_partenaire")),
                                F.struct(F.col("_second").alias("url"), F.col("propriete").alias("url_partenaire"))))
    matched = pairs.select("propriete", "ecart_pct", adverts.alias("a")).select("a.*", "propriete", "ecart_pct")
    return listings.select("url", "source").join(matched, "url", "left").select(
        "url", "source", F.coalesce("propriete", "url").alias("propriete"), "url_partenaire", "ecart_pct")
