"""Star-schema warehouse: views, dimension and fact upserts, constraint checks.

The warehouse holds one fact row per listing URL (``fact_annonces``) and three
small dimensions: locations ``(ville, quartier)``, property types and sources.
Dimensions only grow; existing ids never change.  Facts are merged by URL: a
known URL takes the new price and surface, a new URL is inserted whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.numeric import nan_to_null, round_half_up, safe_ratio
from darna.operators.cleaning import amenity_score_expr
from darna.operators.common import dense_ids, scalar
from darna.schema import FACT_COLUMNS, FLAGS, UNKNOWN


def _unique_dim(dim: DataFrame, id_col: str, value_cols) -> DataFrame:
    """One id per dimension value (the smallest), so a lookup never fans out."""
    return dim.groupBy(*value_cols).agg(F.min(id_col).alias(id_col))


def annonces_view(fact: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame) -> DataFrame:
    """Flat listing relation read by the market reports.

    Facts left-joined to their dimensions, with ``site_source`` named
    ``source`` and a NaN price read as NULL.  Spark knows the dimensions'
    sizes and broadcasts small ones, so the fact table isn't shuffled.
    """
    f = fact.withColumn("prix", nan_to_null(F.col("prix")))
    loc_d = loc.select("id_loc", "ville", "quartier")
    typ_d = typ.select("id_type", "type_bien")
    src_d = src.select("id_source", F.col("site_source").alias("source"))
    return (f.join(loc_d, "id_loc", "left")
            .join(typ_d, "id_type", "left")
            .join(src_d, "id_source", "left"))


ANNONCES_COLUMNS = ["id", "url", "ville", "quartier", "type_bien", "source", "prix", "surface_m2",
                    *FLAGS, "date_scraping", "created_at"]


def star_view(fact: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame) -> DataFrame:
    """Every fact with its dimension values, price per m² (2 decimals) and lenient score."""
    a = annonces_view(fact, loc, typ, src)
    prix_m2 = F.when(F.col("surface_m2") > 0, round_half_up(F.col("prix") / F.col("surface_m2"), 2))
    return a.select("id", "url", "titre", "prix", "surface_m2", "nb_chambres", "nb_salles_bain",
                    "date_scraping", "ville", "quartier", "type_bien",
                    F.col("source").alias("site_source"), prix_m2.alias("prix_m2"),
                    amenity_score_expr(skip_nulls=True).alias("score_equipements"))


def dashboard_view(annonces: DataFrame) -> DataFrame:
    """Priced listings with price per m² (0 decimals) and the strict score."""
    a = annonces.filter(F.col("prix") > 0)
    prix_m2 = round_half_up(safe_ratio(F.col("prix"), F.col("surface_m2")), 0)
    return a.select("id", "ville", "type_bien", "source", "prix", "surface_m2", prix_m2.alias("prix_m2"),
                    *FLAGS, amenity_score_expr(skip_nulls=False).alias("score_equipements"),
                    "date_scraping", "created_at")


def upsert_dimension(dim: DataFrame, values: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Extend a one-column dimension with unseen values.

    Existing rows keep their ids; each distinct unseen non-null value gets a
    new id above the current maximum.  Returns the dimension with ``is_new``.
    """
    existing = dim.select(id_col, value_col)
    new_vals = (values.select(F.col(value_col)).where(F.col(value_col).isNotNull()).distinct()
                .join(existing.select(value_col), value_col, "left_anti"))
    start = scalar(existing, F.max(id_col), 0)
    new_rows = dense_ids(new_vals, [value_col], start, id_col)
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(new_rows.withColumn("is_new", F.lit(True))))


def upsert_location(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Extend the location dimension with unseen (ville, quartier) pairs, exact match."""
    existing = dim.select("id_loc", "ville", "quartier")
    pairs = batch.select("ville", "quartier").where(F.col("ville").isNotNull()).distinct()
    cond = (pairs["ville"].eqNullSafe(existing["ville"])) & (pairs["quartier"].eqNullSafe(existing["quartier"]))
    new_pairs = pairs.join(existing, cond, "left_anti")
    start = scalar(existing, F.max("id_loc"), 0)
    new_rows = dense_ids(new_pairs, ["ville", "quartier"], start, "id_loc")
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(new_rows.withColumn("is_new", F.lit(True))))


def resolve_keys(batch: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame) -> DataFrame:
    """Add ``id_source``, ``id_type`` and ``id_loc`` by exact value lookup.

    The location key is (ville, quartier), with quartier ``Inconnu`` when the
    batch has none.  No match or a NULL value gives a NULL id; rows are never
    dropped or repeated.
    """
    b = batch if "quartier" in batch.columns else batch.withColumn("quartier", F.lit(UNKNOWN))
    src_d = _unique_dim(src.withColumnRenamed("site_source", "source"), "id_source", ["source"])
    typ_d = _unique_dim(typ, "id_type", ["type_bien"])
    loc_d = _unique_dim(loc, "id_loc", ["ville", "quartier"])
    return (b.join(src_d, "source", "left")
            .join(typ_d, "type_bien", "left")
            .join(loc_d, ["ville", "quartier"], "left"))


def latest_row_per_url(batch: DataFrame) -> DataFrame:
    """The batch row with the highest row_id for each non-null url."""
    w = Window.partitionBy("url").orderBy(F.desc("row_id"))
    return (batch.where(F.col("url").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def upsert_facts(fact: DataFrame, batch: DataFrame, run_ts: dt.datetime, last_id: int | None = None) -> DataFrame:
    """Merge a keyed batch into the fact table, or into the part of it that can hold the batch's urls.

    ``batch`` must hold at most one row per url, with its dimension ids
    resolved.  A known url keeps every column but ``prix`` and
    ``surface_m2`` (taken from the batch, even when NULL) and gets
    ``updated_at = run_ts``.  A new url takes the batch row with NULL flags
    as 0, ``created_at = updated_at = run_ts`` and a fresh id above all
    existing ones: above ``last_id``, which a part of the table can't tell.
    Nothing is deleted.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    b = batch.select(
        "url", "row_id", "id_annonce", "titre", nan_to_null(F.col("prix")).alias("prix"), "surface_m2",
        "nb_chambres", "nb_salles_bain", "etage",
        *[F.coalesce(F.col(f).cast("int"), F.lit(0)).alias(f) for f in FLAGS],
        "description", "date_scraping", "id_loc", "id_type", "id_source")
    f = fact.select(*FACT_COLUMNS).withColumn("prix", nan_to_null(F.col("prix")))
    known = (f.join(b.select("url", F.col("prix").alias("_bp"), F.col("surface_m2").alias("_bs"),
                             F.lit(True).alias("_hit")), "url", "left"))
    kept = known.select(
        *[F.when(F.col("_hit"), F.col("_bp")).otherwise(F.col("prix")).alias("prix") if c == "prix"
          else F.when(F.col("_hit"), F.col("_bs")).otherwise(F.col("surface_m2")).alias("surface_m2") if c == "surface_m2"
          else F.when(F.col("_hit"), ts).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
          else F.col(c)
          for c in FACT_COLUMNS])
    new = b.join(f.select("url"), "url", "left_anti")
    start = scalar(f, F.max("id"), 0) if last_id is None else last_id
    new = dense_ids(new, ["row_id", "url"], start, "id")
    inserted = new.select(*[ts.alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in FACT_COLUMNS])
    return kept.unionByName(inserted)


def check_constraints(fact: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame) -> DataFrame:
    """Rows breaking the warehouse's not-null, unique, foreign-key and length rules.

    One row per (table, rule, row id).  Foreign keys are checked with
    anti joins against the dimension ids, uniqueness with a grouped count.
    """
    out = []

    def rows(df: DataFrame, table: str, rule: str, id_col: str | None) -> DataFrame:
        rid = F.col(id_col).cast("long") if id_col else F.lit(None).cast("long")
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), rid.alias("row_id"))

    out.append(rows(fact.where(F.col("url").isNull()), "fact_annonces", "url_null", None))
    dup_urls = fact.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    out.append(rows(fact.join(dup_urls.select("url"), "url", "left_semi"), "fact_annonces", "url_unique", "id"))
    for fk, dim, rule in (("id_loc", loc, "fk_loc"), ("id_type", typ, "fk_type"), ("id_source", src, "fk_source")):
        ids = dim.select(F.col(fk)).where(F.col(fk).isNotNull()).distinct()
        out.append(rows(fact.where(F.col(fk).isNotNull()).join(ids, fk, "left_anti"), "fact_annonces", rule, "id"))
    for c, limit in (("id_annonce", 100), ("nb_chambres", 20), ("nb_salles_bain", 20), ("etage", 50)):
        out.append(rows(fact.where(F.char_length(c) > limit), "fact_annonces", f"len_{c}", "id"))

    out.append(rows(loc.where(F.col("ville").isNull()), "dim_localisation", "ville_null", "id_loc"))
    out.append(rows(loc.where(F.char_length("ville") > 100), "dim_localisation", "len_ville", "id_loc"))
    out.append(rows(loc.where(F.char_length("quartier") > 150), "dim_localisation", "len_quartier", "id_loc"))
    dup_pairs = (loc.groupBy("ville", "quartier").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select(F.col("ville").alias("_v"), F.col("quartier").alias("_q")))
    same = loc["ville"].eqNullSafe(dup_pairs["_v"]) & loc["quartier"].eqNullSafe(dup_pairs["_q"])
    out.append(rows(loc.join(dup_pairs, same, "left_semi"), "dim_localisation", "pair_unique", "id_loc"))

    for dim, table, id_col, col, prefix in ((typ, "dim_type_bien", "id_type", "type_bien", "type"),
                                            (src, "dim_source", "id_source", "site_source", "source")):
        out.append(rows(dim.where(F.col(col).isNull()), table, f"{prefix}_null", id_col))
        out.append(rows(dim.where(F.char_length(col) > 50), table, f"len_{prefix}", id_col))
        dups = dim.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        out.append(rows(dim.join(dups.select(col), col, "left_semi"), table, f"{prefix}_unique", id_col))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def _extend_dimension(dim: DataFrame, rows: DataFrame, id_col: str, value_cols) -> DataFrame:
    """Add values first seen in ``rows`` (with their first batch ``_fb``) in batch order."""
    value_cols = list(value_cols)
    firsts = rows.groupBy(*value_cols).agg(F.min("batch_id").alias("_fb"))
    existing = dim.select(id_col, *value_cols)
    cond = None
    for c in value_cols:
        part = firsts[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    new = firsts.where(F.col(value_cols[0]).isNotNull()).join(existing, cond, "left_anti")
    start = scalar(existing, F.max(id_col), 0)
    new = dense_ids(new, ["_fb", *value_cols], start, id_col).drop("_fb")
    return existing.unionByName(new)


def row_per_batch(rows: DataFrame) -> DataFrame:
    """The row with the highest row_id of each url in each batch."""
    w = Window.partitionBy("batch_id", "url").orderBy(F.desc("row_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def extend_dimensions(loc: DataFrame, typ: DataFrame, src: DataFrame, rows: DataFrame, keep=None):
    """The three dimensions with the values that ``rows`` add, numbered in batch order.

    ``keep(name, dim)`` may store each extended dimension and return it read back.
    """
    keep = keep or (lambda name, dim: dim)
    src2 = keep("dim_source", _extend_dimension(src.select("id_source", "site_source"),
                                                rows.select("batch_id", F.col("source").alias("site_source")),
                                                "id_source", ["site_source"]))
    typ2 = keep("dim_type_bien", _extend_dimension(typ.select("id_type", "type_bien"), rows, "id_type", ["type_bien"]))
    loc2 = keep("dim_localisation", _extend_dimension(loc.select("id_loc", "ville", "quartier"), rows, "id_loc",
                                                      ["ville", "quartier"]))
    return loc2, typ2, src2


def number_new_urls(rows: DataFrame, known_urls: DataFrame, start: int) -> DataFrame:
    """(url, id) of the urls that aren't known yet, numbered by the row that brought them in."""
    first = rows.groupBy("url").agg(F.min_by(F.struct("batch_id", "row_id"), "batch_id").alias("f")).select("url", "f.*")
    new = first.join(known_urls.select("url"), "url", "left_anti")
    return dense_ids(new, ["batch_id", "row_id", "url"], start, "id").select("url", "id")


def facts_after(fact: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The fact table once all batches of ``rows`` (one row per batch and url) are loaded in their order.

    A url's price and surface come from the last batch holding it, with
    ``updated_at`` that batch's time; a new url's other columns come from its
    first batch, which also sets ``created_at``.  ``ids`` holds the ids of
    the new urls.
    """
    cols = ["row_id", "batch_id", "batch_ts", "id_annonce", "titre", "nb_chambres", "nb_salles_bain", "etage",
            *FLAGS, "description", "date_scraping", "source", "type_bien", "ville", "quartier"]
    by_url = rows.groupBy("url").agg(
        F.min_by(F.struct(*cols), "batch_id").alias("f"),
        F.max_by(F.struct(nan_to_null(F.col("prix")).alias("prix"), "surface_m2", "batch_ts"), "batch_id").alias("l"))
    ts_last = F.col("l.batch_ts").cast("timestamp_ntz")
    f = fact.select(*FACT_COLUMNS).withColumn("prix", nan_to_null(F.col("prix")))
    known = f.join(by_url.select("url", "l", F.lit(True).alias("_hit")), "url", "left")
    newest = {"prix": F.col("l.prix"), "surface_m2": F.col("l.surface_m2"), "updated_at": ts_last}
    kept = known.select(*[F.when(F.col("_hit"), newest[c]).otherwise(F.col(c)).alias(c) if c in newest else F.col(c)
                          for c in FACT_COLUMNS])
    new = by_url.join(ids, "url").select("url", "id", "f.*", *[v.alias(c) for c, v in newest.items()])
    inserted = (resolve_keys(new, loc, typ, src.select("id_source", "site_source"))
                .withColumn("created_at", F.col("batch_ts").cast("timestamp_ntz")).select(*FACT_COLUMNS))
    return kept.unionByName(inserted)


def merge_batches(fact: DataFrame, loc: DataFrame, typ: DataFrame, src: DataFrame, rows: DataFrame):
    """Apply several ordered batches to the warehouse at once, as if one after another.

    ``rows`` are load-ready clean rows with ``batch_id`` (ordering the
    batches), ``batch_ts`` and a non-null ``url``.  New dimension values and
    new fact ids are numbered in batch order, exactly as sequential loads
    would number them.  Returns (facts, loc, typ, src).
    """
    per = row_per_batch(rows)
    loc2, typ2, src2 = extend_dimensions(loc, typ, src, per)
    ids = number_new_urls(per, fact, scalar(fact, F.max("id"), 0))
    return facts_after(fact, loc2, typ2, src2, per, ids), loc2, typ2, src2
