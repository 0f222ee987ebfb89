"""Statistical profiles of a listing table: the numbers behind the exploration charts.

Per-column statistics are computed in long form: the numeric columns are
unpivoted to (column_name, value) pairs so one grouped aggregation covers all
of them.  Rounding in this module is half-even, as in the notebooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.numeric import pearson, quantile, round_half_even, sample_skewness
from darna.operators.evaluate import equal_width_histogram
from darna.schema import CLEAN_COLUMNS, FLAGS
from darna.session import materialize


# Numeric columns of the clean snapshot described column by column.
DESCRIBE_COLUMNS = ["prix", "surface_m2", *FLAGS, "prix_m2", "score_equipements"]
# Columns of the listing correlation matrix.
CORRELATION_COLUMNS = ["prix", "surface_m2", "prix_m2", "score_equipements", *FLAGS]


def _long(df: DataFrame, cols) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def describe_numeric(df: DataFrame, cols=DESCRIBE_COLUMNS, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column's non-null values."""
    v = F.col("value")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    stats = _long(df, cols).where(v.isNotNull()).groupBy("column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"), F.min(v).alias("min"),
        quantile(v, 0.25, exact).alias("q1"), quantile(v, 0.5, exact).alias("q2"),
        quantile(v, 0.75, exact).alias("q3"), F.max(v).alias("max"))
    return (names.join(stats, "column_name", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def approx_describe_numeric(df: DataFrame, cols=("prix", "surface_m2"), accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric`` but with sketch-based quartiles for very large tables."""
    return describe_numeric(df, cols, exact=False)


def missing_values(df: DataFrame, cols=None, text_cols=None) -> DataFrame:
    """Per column with gaps: missing count (NULL, or '' in text) and percent, worst first."""
    cols = cols or [c for c in CLEAN_COLUMNS if c != "row_id"]
    types = dict(df.dtypes)
    text_cols = set(text_cols or [c for c in cols if types[c] == "string"])
    total = F.count(F.lit(1))
    aggs = [F.count_if(F.col(c).isNull() | (F.col(c) == "") if c in text_cols else F.col(c).isNull())
            .alias(c) for c in cols]
    wide = df.agg(total.alias("_rows"), *aggs)
    long = wide.unpivot(["_rows"], cols, "column_name", "n_missing")
    out = long.where(F.col("n_missing") > 0).select(
        "column_name", F.col("n_missing").cast("long"),
        round_half_even(F.col("n_missing") * 100.0 / F.col("_rows"), 1).alias("pct_missing"))
    return out.orderBy(F.desc("n_missing"), "column_name")


def dataset_overview(df: DataFrame, n_columns: int = 20) -> DataFrame:
    """Row and column counts, distinct scrape dates, completeness of price and surface."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("n_rows"), F.lit(n_columns).alias("n_columns"),
        F.countDistinct("date_scraping").alias("n_dates"),
        F.when(n > 0, round_half_even(F.count(F.col("prix")) * 100.0 / n, 1)).alias("pct_prix"),
        F.when(n > 0, round_half_even(F.count(F.col("surface_m2")) * 100.0 / n, 1)).alias("pct_surface"))


def market_kpis(df: DataFrame, exact: bool = True) -> DataFrame:
    """Headline figures over all rows, priced or not."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("prix")).alias("prix_mean"),
        quantile(F.col("prix"), 0.5, exact).alias("prix_median"), F.avg(F.col("surface_m2")).alias("surface_mean"),
        F.avg("prix_m2").alias("prix_m2_mean"), F.countDistinct("ville").alias("n_villes"),
        F.countDistinct("source").alias("n_sources"), F.countDistinct("type_bien").alias("n_types"))


def source_profile(df: DataFrame) -> DataFrame:
    """Per source: listings with an id, mean price and surface (0 decimals, half-even)."""
    return df.groupBy("source").agg(
        F.count("id_annonce").alias("n_ids"),
        round_half_even(F.avg(F.col("prix")), 0).alias("prix_mean"),
        round_half_even(F.avg(F.col("surface_m2")), 0).alias("surface_mean"))


def city_profile(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per city over priced rows: mean and median price, id count, mean surface."""
    out = df.where(F.col("prix").isNotNull()).groupBy("ville").agg(
        F.avg(F.col("prix")).alias("prix_mean"), quantile(F.col("prix"), 0.5, exact).alias("prix_median"),
        F.count("id_annonce").alias("n_ids"), F.avg(F.col("surface_m2")).alias("surface_mean"))
    return out.orderBy(F.desc("prix_mean"), "ville")


def type_profile(df: DataFrame) -> DataFrame:
    """Per type over all rows: id count, mean price, surface and price per m²."""
    out = df.groupBy("type_bien").agg(
        F.count("id_annonce").alias("n_ids"), F.avg(F.col("prix")).alias("prix_mean"),
        F.avg(F.col("surface_m2")).alias("surface_mean"), F.avg("prix_m2").alias("prix_m2_mean"))
    return out.orderBy(F.desc("n_ids"), F.asc_nulls_last("type_bien"))


def histogram(df: DataFrame, col: str, bins: int, keys=()) -> DataFrame:
    """Equal-width histogram of a column, empty bins included."""
    return equal_width_histogram(df, col, bins, keys)


def box_stats(df: DataFrame, value: str = "prix", by: str = "source", exact: bool = True) -> DataFrame:
    """Per group: quartiles, IQR, whiskers at the furthest values within 1.5 IQR, outliers.

    The quartiles are a small per-group table joined back to the values; the
    whiskers and the outlier count then come from one more grouped pass.  A
    value lies outside the whiskers exactly when it lies outside the fences.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(F.col(by), v)
    q = vals.groupBy(by).agg(quantile(v, 0.25, exact).alias("q1"), quantile(v, 0.5, exact).alias("median"),
                             quantile(v, 0.75, exact).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumnRenamed(by, "_g")
    q = materialize(q, "quartiles")
    keyed = vals.join(q, vals[by].eqNullSafe(q["_g"]))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    return keyed.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(v >= lo_f, v)).alias("whisker_lo"), F.max(F.when(v <= hi_f, v)).alias("whisker_hi"),
        F.count_if((v < lo_f) | (v > hi_f)).cast("long").alias("n_outliers"))


def price_surface_corr(df: DataFrame) -> DataFrame:
    """Pearson correlation of price and surface; NULL with at most 2 pairs or a constant column."""
    both = df.where(F.col("prix").isNotNull() & F.col("surface_m2").isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n_pairs"),
                    F.when(F.count(F.lit(1)) > 2, pearson(F.col("prix"), F.col("surface_m2"))).alias("r"))


def price_surface_trend(df: DataFrame, by: str = "type_bien") -> DataFrame:
    """Least-squares line of price on surface per group, with R²."""
    both = df.where(F.col("prix").isNotNull() & F.col("surface_m2").isNotNull())
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(F.col("surface_m2")) > 0)
    return both.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(F.col("prix"), F.col("surface_m2"))).alias("slope"),
        F.when(ok, F.regr_intercept(F.col("prix"), F.col("surface_m2"))).alias("intercept"),
        F.when(ok & (F.var_pop(F.col("prix")) > 0), F.pow(F.corr(F.col("prix"), F.col("surface_m2")), 2)).alias("r2"))


def amenity_profile(df: DataFrame) -> DataFrame:
    """Percent of rows with each flag (unrounded) and the mean amenity score, long form."""
    wide = df.agg(*[(F.avg(F.col(f)) * 100).alias(f) for f in FLAGS],
                  F.avg("score_equipements").cast("double").alias("score_equipements"))
    return wide.unpivot([], [*FLAGS, "score_equipements"], "item", "value")


def price_by_amenity_score(df: DataFrame) -> DataFrame:
    """Priced rows per amenity score (NULL its own group): count and mean price."""
    return df.where(F.col("prix").isNotNull()).groupBy("score_equipements").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("prix")).alias("prix_mean"))


def correlation_matrix(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson matrix with pairwise NULL deletion, long form, all ordered pairs.

    Each row is read once per column, next to which the sums with all other
    columns are kept side by side.  They add up inside each task, so what is
    shuffled is one small row per column and task.
    """
    cols = list(cols)
    x, others = F.col("_x"), [f"_{n}" for n in range(len(cols))]
    values = df.select(*[F.col(c).cast("double").alias(o) for c, o in zip(cols, others)])
    first = F.explode(F.array(*[F.struct(F.lit(c).alias("col_a"), F.col(o).alias("_x")) for c, o in zip(cols, others)]))
    sums = values.select(first.alias("_f"), *others).select("_f.*", *others).groupBy("col_a").agg(
        *[F.struct(F.lit(c).alias("col_b"), F.count_if(x.isNotNull() & F.col(o).isNotNull()).alias("n_pairs"), pearson(x, F.col(o)).alias("r")).alias(o) for c, o in zip(cols, others)])
    return sums.select("col_a", F.explode(F.array(*others)).alias("p")).select("col_a", "p.*")


def target_skewness(df: DataFrame, target: str = "prix") -> DataFrame:
    """Sample-adjusted skew of the target and of log(1 + target); flags |skew| > 1."""
    v = F.col(target)
    vals = df.where(v.isNotNull())
    out = vals.agg(F.count(F.lit(1)).alias("n"), sample_skewness(v).alias("skew_prix"),
                   sample_skewness(F.log1p(v)).alias("skew_log_prix"))
    return out.withColumn("skewed", F.abs("skew_prix") > 1)


def _forward(spec):
    name, nulls_last = spec
    return F.asc_nulls_last(name) if nulls_last else F.asc_nulls_first(name)


def _reverse(spec):
    name, nulls_last = spec
    return F.desc_nulls_first(name) if nulls_last else F.desc_nulls_last(name)


def preview(df: DataFrame, order, head: int = 10, tail: int = 5) -> DataFrame:
    """First ``head`` and last ``tail`` rows in ``order``, with 1-based positions.

    ``order`` is a list of (column, nulls_last) ascending keys.  Both parts
    are top-k sorts, so no task ever holds more than ``head`` or ``tail``
    rows; the row count for the tail positions is one aggregate.
    """
    n = df.count()
    fwd = [_forward(s) for s in order]
    rev = [_reverse(s) for s in order]
    first = (df.orderBy(*fwd).limit(head)
             .withColumn("pos", F.row_number().over(Window.orderBy(*fwd)).cast("long"))
             .withColumn("part", F.lit("head")))
    last = (df.orderBy(*rev).limit(tail)
            .withColumn("pos", (F.lit(n + 1) - F.row_number().over(Window.orderBy(*rev))).cast("long"))
            .withColumn("part", F.lit("tail")))
    return first.unionByName(last)
