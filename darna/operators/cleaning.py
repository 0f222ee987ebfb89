"""Conforming, merging, deduplicating and cleaning raw listing rows.

The clean snapshot is built as one lazy plan: conform both sources to the
listing schema, stack them with an explicit source precedence, keep the first
row per (titre, ville), drop invalid rows, normalise the type and derive the
price per square metre and the amenity score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darna.functions.numeric import round_half_even
from darna.schema import CLEAN_COLUMNS, FLAGS, LISTING_FIELDS, SOURCES

# Keyword map of the five warehouse property types (lower-case raw value -> type).
STANDARD_TYPES = {
    "appartement": "Appartement",
    "villa": "Villa",
    "maison": "Maison",
    "riad": "Riad",
    "duplex": "Duplex",
}
DEFAULT_TYPE = "Appartement"

# Validity ranges of the combiner, bounds included.
PRICE_RANGE = (50_000, 50_000_000)
SURFACE_RANGE = (10, 10_000)


def _default_for(dtype: T.DataType, name: str) -> Column:
    if name in FLAGS:
        return F.lit(0).cast(dtype)
    return F.lit(None).cast(dtype)


def conform_schema(df: DataFrame, keep=("row_id",)) -> DataFrame:
    """Project rows onto the 18 listing columns, in order, with fixed types.

    Columns bind by name.  A missing flag column becomes 0 and any other
    missing column NULL; a column of another type is converted with
    ``try_cast`` so an unparseable value becomes NULL.  The columns named in
    ``keep`` are carried in front when present.
    """
    present = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [F.col(k) for k in keep if k in present]
    for name, dtype in LISTING_FIELDS:
        if name not in present:
            cols.append(_default_for(dtype, name).alias(name))
        elif present[name] == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.expr(f"try_cast(`{name}` as {dtype.simpleString()})").alias(name))
    return df.select(*cols)


def source_rank(c: Column = None) -> Column:
    """Precedence of a source in keep-first dedup: Avito, Mubawab, then others."""
    c = F.col("source") if c is None else c
    expr = F.lit(len(SOURCES))
    for i, s in reversed(list(enumerate(SOURCES))):
        expr = F.when(c == s, F.lit(i)).otherwise(expr)
    return expr


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of per-source listing frames, by column name, with a source rank."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return stacked.withColumn("source_rank", source_rank())


def dedup_listings(df: DataFrame, keys=("titre", "ville"), order=("source_rank", "row_id"),
                   partition_by=()) -> DataFrame:
    """Keep the first row per key in (source rank, row_id) order.

    NULL keys are equal, text compares exactly.  ``partition_by`` adds outer
    keys, such as ``batch_id`` for a per-cycle dedup.  The ``row_number() = 1``
    filter lets Spark cut each task's rows to one per key before the shuffle,
    so a boilerplate title holding a large share of the rows does not pile
    onto one task.
    """
    if "source_rank" not in df.columns and "source_rank" in order:
        df = df.withColumn("source_rank", source_rank())
    w = Window.partitionBy(*partition_by, *keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def require_price_or_surface(df: DataFrame) -> DataFrame:
    """Drop rows whose price and surface are both NULL."""
    return df.filter(F.col("prix").isNotNull() | F.col("surface_m2").isNotNull())


def filter_price_range(df: DataFrame, lo: float = PRICE_RANGE[0], hi: float = PRICE_RANGE[1]) -> DataFrame:
    """Keep NULL prices or prices within [lo, hi]."""
    return df.filter(F.col("prix").isNull() | F.col("prix").between(lo, hi))


def filter_surface_range(df: DataFrame, lo: float = SURFACE_RANGE[0], hi: float = SURFACE_RANGE[1]) -> DataFrame:
    """Keep NULL surfaces or surfaces within [lo, hi]."""
    return df.filter(F.col("surface_m2").isNull() | F.col("surface_m2").between(lo, hi))


def require_city(df: DataFrame) -> DataFrame:
    """Drop rows whose city is NULL or empty; the text is not trimmed."""
    return df.filter(F.length("ville") > 0)


def filter_valid_listings(df: DataFrame) -> DataFrame:
    """The combiner's validity rules on price, surface and city."""
    return require_city(filter_surface_range(filter_price_range(require_price_or_surface(df))))


# Why cleaning drops a row, in the order of its steps.
REJECTIONS = ["doublon", "incomplet", "prix", "surface", "ville"]


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Every row that ``combine_listings`` drops, with the first step that drops it.

    A copy (``doublon``) names the row kept in its place.  It is a loss
    (``perdue``) if it is valid and that row isn't, so that no row of the
    two is left.  The kept rows are found by a grouped minimum, so copies of
    one boilerplate title are cut down before the shuffle.
    """
    prix, surface = F.col("prix"), F.col("surface_m2")
    fails = (F.when(prix.isNull() & surface.isNull(), "incomplet").when(~prix.between(*PRICE_RANGE), "prix")
             .when(~surface.between(*SURFACE_RANGE), "surface").when(F.coalesce(F.length("ville"), F.lit(0)) == 0, "ville"))
    rows = raw.select("row_id", "source", "url", "titre", "ville", fails.alias("_fails"))
    kept = rows.groupBy(F.col("titre").alias("_t"), F.col("ville").alias("_v")).agg(
        F.min(F.struct(source_rank().alias("rank"), "row_id", "_fails")).alias("_kept"))
    both = rows.join(kept, F.col("titre").eqNullSafe(F.col("_t")) & F.col("ville").eqNullSafe(F.col("_v")))
    copy = F.col("row_id") != F.col("_kept.row_id")
    out = both.where(copy | F.col("_fails").isNotNull()).select(
        "row_id", "source", "url", F.when(copy, "doublon").otherwise(F.col("_fails")).alias("raison"),
        F.when(copy, F.col("_kept.row_id")).alias("row_id_garde"),
        (copy & F.col("_fails").isNull() & F.col("_kept._fails").isNotNull()).alias("perdue"))
    return out.dropDuplicates(["row_id"])


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rows dropped by each cleaning step (``etape``), steps that drop none included."""
    steps = rejected.sparkSession.createDataFrame(list(enumerate(REJECTIONS, 1)), "etape int, raison string")
    return (steps.join(rejected.groupBy("raison").agg(F.count(F.lit(1)).alias("n"), F.count_if("perdue").alias("n_perdues")), "raison", "left")
            .select("etape", "raison", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_perdues", F.lit(0)).alias("n_perdues")))


def standard_type(c: Column) -> Column:
    """Lower-case raw type mapped onto the five warehouse types, else Appartement."""
    low = F.lower(c)
    expr = F.lit(DEFAULT_TYPE)
    for raw, std in reversed(list(STANDARD_TYPES.items())):
        expr = F.when(low == raw, F.lit(std)).otherwise(expr)
    return expr


def standardize_type(df: DataFrame, col: str = "type_bien") -> DataFrame:
    """Replace the type with its standard warehouse type."""
    return df.withColumn(col, standard_type(F.col(col)))


def capitalized_type(c: Column) -> Column:
    """First character upper case, the rest lower case; NULL becomes Appartement."""
    rest = F.substring(c, 2, 1 << 30)
    return F.coalesce(F.concat(F.upper(F.substring(c, 1, 1)), F.lower(rest)), F.lit(DEFAULT_TYPE))


def capitalize_type(df: DataFrame, col: str = "type_bien") -> DataFrame:
    """Alternative type cleaning that keeps every type, only re-cased."""
    return df.withColumn(col, capitalized_type(F.col(col)))


def price_per_m2_expr(prix: Column = None, surface: Column = None) -> Column:
    """prix / surface_m2, half-even to 2 decimals, when the surface is positive."""
    prix = F.col("prix") if prix is None else prix
    surface = F.col("surface_m2") if surface is None else surface
    return F.when(prix.isNotNull() & (surface > 0), round_half_even(prix / surface, 2))


def price_per_m2(df: DataFrame) -> DataFrame:
    return df.withColumn("prix_m2", price_per_m2_expr())


def amenity_score_expr(skip_nulls: bool = False) -> Column:
    """Sum of the five flags; NULL when one is NULL unless ``skip_nulls``."""
    parts = [F.coalesce(F.col(f), F.lit(0)) if skip_nulls else F.col(f) for f in FLAGS]
    return reduce(lambda a, b: a + b, parts).cast("int")


def amenity_score(df: DataFrame, skip_nulls: bool = False) -> DataFrame:
    return df.withColumn("score_equipements", amenity_score_expr(skip_nulls))


def sort_listings(df: DataFrame) -> DataFrame:
    """Export order: source, ville, prix ascending, NULLs last."""
    return df.orderBy(F.asc_nulls_last("source"), F.asc_nulls_last("ville"), F.asc_nulls_last("prix"))


def combine_listings(raw: DataFrame, capitalize: bool = False, partition_by=()) -> DataFrame:
    """Clean listing snapshot from raw rows of both sources.

    Conform, rank sources, keep the first row per (titre, ville), apply the
    validity filters, normalise the type and add ``prix_m2`` and
    ``score_equipements``.  ``capitalize`` selects the alternative type rule,
    which keeps all eight types.  ``partition_by`` runs the dedup inside each
    group of those columns, e.g. per landed cycle.
    """
    keep = ("row_id",) + tuple(partition_by)
    df = conform_schema(raw, keep=keep).withColumn("source_rank", source_rank())
    df = dedup_listings(df, partition_by=partition_by)
    df = filter_valid_listings(df)
    df = capitalize_type(df) if capitalize else standardize_type(df)
    df = df.withColumn("prix_m2", price_per_m2_expr()).withColumn("score_equipements", amenity_score_expr())
    return df.select(*partition_by, *CLEAN_COLUMNS)


def coerce_for_load(df: DataFrame) -> DataFrame:
    """Prepare clean rows for the warehouse.

    A surface above 50,000 becomes NULL (the row stays); NULL flags become 0.
    Numbers stay numbers: only text columns would be stripped of non-digits.
    """
    out = df.withColumn("surface_m2", F.when(F.col("surface_m2") <= 50_000, F.col("surface_m2")))
    for f in FLAGS:
        out = out.withColumn(f, F.coalesce(F.col(f).cast("int"), F.lit(0)))
    for c in ("prix", "surface_m2"):
        if dict(out.dtypes)[c] == "string":
            out = out.withColumn(c, F.expr(f"try_cast(regexp_replace({c}, '[^0-9.]', '') as double)"))
    return out


def fill_dimension_defaults(df: DataFrame) -> DataFrame:
    """Add ``quartier`` when absent; default unknown city, district, source and type."""
    if "quartier" not in df.columns:
        df = df.withColumn("quartier", F.lit(None).cast("string"))
    return df.fillna({"quartier": "Inconnu", "ville": "Inconnu", "source": "Inconnu",
                      "type_bien": DEFAULT_TYPE})


def batch_warnings(counts: DataFrame, sources=tuple(SOURCES), min_rows: int = 10,
                   min_priced_pct: float = 50.0) -> DataFrame:
    """Warnings from per (batch, source) counts, one row per batch and expected source.

    Expected sources are attached to every batch present, so a missing
    source shows up with ``n_rows = 0``.  Warnings never fail a run.
    """
    grid = (counts.select("batch_id").distinct()
            .withColumn("source", F.explode(F.array(*[F.lit(s) for s in sources]))))
    out = (grid.join(counts, ["batch_id", "source"], "left").fillna({"n_rows": 0, "n_priced": 0}))
    pct = F.when(F.col("n_rows") > 0, F.col("n_priced") * 100.0 / F.col("n_rows"))
    out = out.withColumn("pct_priced", pct)
    warnings = F.array_compact(F.array(
        F.when(F.col("n_rows") == 0, F.lit("missing")),
        F.when((F.col("n_rows") > 0) & (F.col("n_rows") < min_rows), F.lit("few_rows")),
        F.when((F.col("n_rows") > 0) & (F.col("pct_priced") < min_priced_pct), F.lit("low_price_share")),
    ))
    return out.select("batch_id", "source", F.col("n_rows").cast("long"), F.col("n_priced").cast("long"),
                      "pct_priced", warnings.alias("warnings"))


def batch_counts(df: DataFrame) -> DataFrame:
    """Rows and priced rows per (batch, source)."""
    return df.groupBy("batch_id", "source").agg(F.count(F.lit(1)).alias("n_rows"), F.count("prix").alias("n_priced"))


def validate_batch(df: DataFrame, sources=tuple(SOURCES), min_rows: int = 10,
                   min_priced_pct: float = 50.0) -> DataFrame:
    """Per landed batch and expected source: counts and quality warnings."""
    return batch_warnings(batch_counts(df), sources, min_rows, min_priced_pct)
