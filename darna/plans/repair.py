"""Jobs that repair stored tables: gaps in raw listings, unknown districts, cities under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import repair as R
from darna.plans.inputs import clean, raw
from darna.plans.market import unify_city_names
from darna.plans.warehouse import LOAD_TS, initial_state, load_star
from darna.session import materialize, run_dir
from darna.sources.store import VersionedStore, bucket_of
from darna.sources.tables import read_table


def backfill_missing_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Landed prices and surfaces, with gaps filled from stored pages; batches that gained a value are written anew."""
    filled = materialize(R.backfill_missing_values(raw(spark, base), read_table(spark, base, "pages_detail")), "filled-values")
    R.rewrite_filled_batches(raw(spark, base), filled, f"{run_dir(spark, 'filled-batches')}/raw")
    return filled


def assign_districts_job(spark: SparkSession, base: str) -> DataFrame:
    """The fact table with the districts that listings name, as a new version of the warehouse; every fact's place."""
    facts, locations = (read_table(spark, base, t) for t in ("fact_annonces", "dim_localisation"))
    store = VersionedStore(spark, run_dir(spark, "warehouse"))
    placed = R.assign_districts(facts, locations, read_table(spark, base, "pages_detail"))
    store.write_version({"fact_annonces": placed, "dim_localisation": locations}, {"job": "districts"})
    return (store.read("fact_annonces").join(store.read("dim_localisation"), "id_loc", "left")
            .select("id", "url", "id_loc", "ville", "quartier"))


def merge_city_spellings(store: VersionedStore, known_cities: DataFrame) -> int:
    """Merge the warehouse's locations that are spellings of one city, and point their facts to the one that stays.

    ``known_cities`` (ville) holds the right names.  Facts and locations
    change in one version; of the facts, only the buckets with a merged
    location are written.  Returns the number of locations merged away: with
    none, and no name to correct, no version is written.
    """
    old = store.read("dim_localisation")
    merged = materialize(R.merged_locations(old, unify_city_names(old, known_cities)), "merged-locations")
    stay = merged.where("id_loc = kept_id").select("id_loc", "ville", "quartier")
    gone = merged.where("id_loc <> kept_id").select("id_loc", "kept_id")
    n = gone.count()
    if not n and not stay.exceptAll(old.select(stay.columns)).take(1):
        return 0
    info, version = store.commit_info(), store.begin()
    for table in ("dim_source", "dim_type_bien"):
        store.write_table(version, table, store.read(table))
    store.write_table(version, "dim_localisation", stay)
    bucket = bucket_of("url", info["buckets"])
    changed = {r["b"] for r in store.read("fact_annonces").join(gone, "id_loc", "left_semi").select(bucket.alias("b")).distinct().collect()}
    if changed:
        facts = store.read("fact_annonces", buckets=changed)
        moved = facts.join(gone, "id_loc", "left").withColumn("id_loc", F.coalesce("kept_id", "id_loc")).select(facts.columns)
        store.write_buckets(version, "fact_annonces", moved, bucket, changed)
    store.commit(version, info | {"batches": []})
    return n


def merge_city_spellings_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the warehouse, merge its spellings of cities, and return every fact's place."""
    store, state = VersionedStore(spark, run_dir(spark, "warehouse")), initial_state(spark, base)
    load_star(store, clean(spark, base), LOAD_TS, ["snapshot"], state)
    merge_city_spellings(store, state["dim_localisation"])
    return (store.read("fact_annonces").join(store.read("dim_localisation"), "id_loc", "left")
            .select("url", "id_loc", "ville", "quartier"))
