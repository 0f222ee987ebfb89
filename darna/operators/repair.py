"""Repairs of stored data: missing prices and surfaces, unknown districts, cities loaded under several spellings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.html import with_elements
from darna.functions.numeric import nan_to_null
from darna.functions.text import plain_text
from darna.operators.extract import avito_location, extract_avito, extract_mubawab, mubawab_location
from darna.schema import UNKNOWN
from darna.session import materialize
from darna.sources.snapshots import batch_time

# Values that stored pages can give back to a listing, with the column that says which page did.
RECOVERED = {"prix": "page_prix", "surface_m2": "page_surface"}


def _nearest_page(gaps: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """For each (url, batch_id) of ``gaps``: the page value of ``column`` fetched nearest to the batch's time.

    Batches and pages of a url are put in one order of time, where the page
    before and the page after a batch are found by running over it once each
    way.  So a url with many batches and many pages never gives all pairs.
    """
    page = F.struct("fetched_at", "page_id", F.col(column).alias("value"))
    pages = (values.where(F.col(column).isNotNull() & F.col("fetched_at").isNotNull())
             .groupBy("url", "fetched_at").agg(F.min(page).alias("page"))
             .select("url", F.lit(None).cast("string").alias("batch_id"), F.col("fetched_at").alias("at"), "page"))
    batches = gaps.where(batch_time().isNotNull()).select("url", "batch_id", batch_time().alias("at"))
    both = batches.unionByName(pages, allowMissingColumns=True)
    forth = Window.partitionBy("url").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy("url").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumns({"before": F.last("page", True).over(forth), "after": F.last("page", True).over(back)})
    earlier = F.col("after").isNull() | (F.col("at") - F.col("before.fetched_at") <= F.col("after.fetched_at") - F.col("at"))
    nearest = F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after"))
    return found.where("batch_id is not null").select("url", "batch_id", nearest.alias(f"_{column}")).where(f"_{column} is not null")


def backfill_missing_values(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Every landed row with a missing price or surface taken from a stored page of its url.

    The page fetched nearest to the row's batch counts (of two equally near
    ones the earlier, then the one with the lower page_id).  Known values
    stay.  ``page_prix`` and ``page_surface`` name the pages that filled a
    gap.  Only pages of urls with a gap are parsed.
    """
    rows = raw.dropDuplicates(["row_id"]).select(
        "row_id", "url", "batch_id", *[nan_to_null(F.col(c)).alias(c) for c in RECOVERED])
    rows = materialize(rows, "rows-with-gaps")
    gaps = rows.where("url is not null and (prix is null or surface_m2 is null)")
    wanted = pages.dropDuplicates(["page_id"]).join(gaps.select("url"), "url", "left_semi")
    read = extract_avito(wanted).select("page_id", *RECOVERED).unionByName(extract_mubawab(wanted).select("page_id", *RECOVERED))
    values = materialize(read.where("prix is not null or surface_m2 is not null")
                         .join(pages.select("page_id", "url", "fetched_at").dropDuplicates(["page_id"]), "page_id"), "page-values")
    for c in RECOVERED:
        batches = gaps.where(F.col(c).isNull()).select("url", "batch_id").distinct()
        rows = rows.join(_nearest_page(batches, values, c), ["url", "batch_id"], "left")
    return rows.select("row_id", "url", *[F.coalesce(c, f"_{c}.value").alias(c) for c in RECOVERED],
                       *[F.when(F.col(c).isNull(), F.col(f"_{c}.page_id")).alias(name) for c, name in RECOVERED.items()])


def rewrite_filled_batches(raw: DataFrame, filled: DataFrame, path: str) -> None:
    """Write the raw batches that gained a value whole, in place of their old folders under ``path``; other batches stay."""
    gained = filled.where("page_prix is not null or page_surface is not null").select("row_id")
    batches = raw.join(gained, "row_id", "left_semi").select("batch_id").distinct()
    changed = raw.join(batches, "batch_id", "left_semi").drop(*RECOVERED).join(filled.select("row_id", *RECOVERED), "row_id")
    (changed.select(raw.columns).repartition("batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def first_named(text: str | None, names: list[str]) -> int | None:
    """Position of the first of ``names`` that the text holds as whole words, whatever the accents and case."""
    text = plain_text(text or "")
    for n, name in enumerate(map(plain_text, names)):
        at = text.find(name) if name else -1
        while at >= 0:
            end = at + len(name)
            if not (text[at - 1:at].isalnum() or text[end:end + 1].isalnum()):
                return n
            at = text.find(name, at + 1)
    return None


def _named_district(line: Column, title: Column, names: Column) -> Column:
    @F.arrow_udf("int")
    def named_district(lines: pa.Array, titles: pa.Array, names: pa.Array) -> pa.Array:
        found = []
        for line, title, known in zip(lines.to_pylist(), titles.to_pylist(), names.to_pylist(), strict=True):
            at = first_named(line, known or [])
            found.append(first_named(title, known or []) if at is None else at)
        return pa.array(found, pa.int32())

    return named_district(line, title, names)


def assign_districts(facts: DataFrame, locations: DataFrame, pages: DataFrame) -> DataFrame:
    """The facts, where an unknown district is replaced by the one that the listing's texts name.

    The location line of the url's latest stored page is searched first, then
    the title, for the districts that ``locations`` lists for the fact's
    city.  Of several named ones the longest wins, then the smallest.  Facts
    with a district, without a location or naming none stay as they are.
    """
    unknown = F.col("quartier").isNull() | (F.col("quartier") == UNKNOWN)
    known = locations.where(~unknown).groupBy("ville", "quartier").agg(F.min("id_loc").alias("id_loc"))
    choice = F.struct((-F.char_length("quartier")).alias("order"), "quartier", "id_loc")
    by_city = known.groupBy("ville").agg(F.sort_array(F.collect_list(choice)).alias("_districts"))
    open_places = materialize(locations.where(unknown).join(by_city, "ville").select("id_loc", "_districts"), "places-without-district")

    wanted = facts.join(open_places, "id_loc", "left_semi").select("url")
    lines = (with_elements(pages.select("page_id", "url", "fetched_at", "html").join(wanted, "url", "left_semi"))
             .select("url", "fetched_at", "page_id", F.coalesce(avito_location(), mubawab_location()).alias("line"))
             .where("line is not null").groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "line")).alias("_page")))
    found = facts.join(open_places, "id_loc", "left").join(lines, "url", "left").withColumn(
        "_at", _named_district(F.col("_page.line"), F.col("titre"), F.col("_districts.quartier")))
    named = F.try_element_at("_districts", F.col("_at") + 1)["id_loc"]
    return found.withColumn("id_loc", F.coalesce(named, "id_loc")).select(facts.columns)


def merged_locations(locations: DataFrame, city_names: DataFrame) -> DataFrame:
    """Each id_loc with the location that stays in its place: ``kept_id``, ``ville`` and ``quartier``.

    ``city_names`` (ville, ville_std) gives the true name of each spelling.
    Locations of one true city and district become the one with the lowest
    id; a spelling whose city is unknown stays a city of its own.
    """
    names = city_names.where(F.col("ville_std") != UNKNOWN).select("ville", "ville_std")
    true = locations.join(names, "ville", "left").select("id_loc", F.coalesce("ville_std", "ville").alias("ville"), "quartier")
    kept = true.groupBy(F.col("ville").alias("_v"), F.col("quartier").alias("_q")).agg(F.min("id_loc").alias("kept_id"))
    return true.join(kept, F.col("ville").eqNullSafe(F.col("_v")) & F.col("quartier").eqNullSafe(F.col("_q"))).drop("_v", "_q")
