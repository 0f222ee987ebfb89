"""Feature-preparation jobs: each step of the training input, and the whole matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.functions import text as X
from darna.functions.numeric import round_half_even
from darna.operators import features as FE
from darna.operators import profile as PR
from darna.operators.evaluate import equal_width_histogram
from darna.plans.inputs import CLEAN_SQL, clean, raw
from darna.schema import FLAGS
from darna.session import run_dir


def _coerced(spark, base):
    return FE.coerce_training_input(clean(spark, base))


def _engineered(spark, base):
    return FE.engineer_features(FE.title_case_categories(_coerced(spark, base)))


def _ranged(spark, base):
    kept, _ = FE.remove_iqr_outliers(_engineered(spark, base))
    return FE.filter_training_price(kept)


def coerce_training_input_job(spark: SparkSession, base: str) -> DataFrame:
    return _coerced(spark, base).select("row_id", "url", "prix", "surface_m2", *FLAGS, "type_bien", "ville", "source")


COERCE_TRAINING_INPUT_SQL = f"""
SELECT row_id, url, prix, surface_m2, coalesce(parking, 0) AS parking, coalesce(ascenseur, 0) AS ascenseur,
       coalesce(balcon, 0) AS balcon, coalesce(piscine, 0) AS piscine, coalesce(jardin, 0) AS jardin,
       type_bien, ville, source
FROM ({CLEAN_SQL}) WHERE prix IS NOT NULL
"""


def title_case_categories_job(spark: SparkSession, base: str) -> DataFrame:
    c = clean(spark, base)
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"))
                                for n in FE.CATEGORIES]))
    vals = c.select(pairs.alias("p")).select("p.*").distinct()
    return vals.withColumn("titled", X.title_case(X.strip_unicode(F.col("value"))))


def extract_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return FE.extract_counts(clean(spark, base)).select("row_id", *FE.COUNT_COLUMNS.values())


EXTRACT_COUNTS_SQL = f"""
SELECT row_id, TRY_CAST(nullif(regexp_extract(nb_chambres, '([0-9]+)', 1), '') AS INTEGER) AS chambres_num,
       TRY_CAST(nullif(regexp_extract(etage, '([0-9]+)', 1), '') AS INTEGER) AS etage_num,
       TRY_CAST(nullif(regexp_extract(nb_salles_bain, '([0-9]+)', 1), '') AS INTEGER) AS salles_bain_num
FROM ({CLEAN_SQL})
"""


def engineer_features_job(spark: SparkSession, base: str) -> DataFrame:
    return _engineered(spark, base).select("row_id", "url", "prix", "surface_m2", "prix_m2", "score_equipements",
                                           "chambres_num", "etage_num", "salles_bain_num", "type_bien", "ville",
                                           "source")


def remove_iqr_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    """The rows within all fences; each column's bounds and removed rows are written as a JSON report."""
    kept, steps = FE.remove_iqr_outliers(_engineered(spark, base))
    FE.outlier_report(spark, steps).coalesce(1).write.json(f"{run_dir(spark, 'outliers')}/report")
    return kept.select("row_id")


def training_missing_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the training rows, before imputation fills them."""
    columns = ["prix", "surface_m2", *FLAGS, "prix_m2", "score_equipements", *FE.COUNT_COLUMNS.values(), *FE.CATEGORIES]
    counts = _ranged(spark, base).agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns])).alias("c"))
    share = F.when(F.col("n_rows") > 0, round_half_even(F.col("c.n_missing") * 100.0 / F.col("n_rows"), 1))
    return (long.select("c.column_name", "n_rows", "c.n_missing", share.alias("pct_missing"))
            .orderBy(F.desc("n_missing"), "column_name"))


def filter_training_price_job(spark: SparkSession, base: str) -> DataFrame:
    return _ranged(spark, base).select("row_id", "prix")


def impute_median_job(spark: SparkSession, base: str) -> DataFrame:
    r = _ranged(spark, base)
    return FE.impute_median(r, FE.fit_medians(r)).select("row_id", *FE.IMPUTED)


def impute_mode_job(spark: SparkSession, base: str) -> DataFrame:
    r = _ranged(spark, base)
    return FE.impute_mode(r, FE.fit_modes(r)).select("row_id", *FE.CATEGORIES)


def category_vocabulary_job(spark: SparkSession, base: str) -> DataFrame:
    r = _ranged(spark, base)
    return FE.fit_vocabulary(FE.impute_mode(r, FE.fit_modes(r)))


def standard_scale_job(spark: SparkSession, base: str) -> DataFrame:
    r = _ranged(spark, base)
    imputed = FE.impute_median(r, FE.fit_medians(r))
    return FE.standard_scale(imputed, FE.fit_scaler(imputed)).select("row_id", *FE.SCALED)


def train_test_split_job(spark: SparkSession, base: str) -> DataFrame:
    return FE.train_test_split(_coerced(spark, base)).select("row_id", "url", "h", "split")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, url, h, CASE WHEN h < 858993459.2 THEN 'test' ELSE 'train' END AS split
FROM (SELECT row_id, url, ('0x' || left(md5('42:' || url), 8))::BIGINT AS h
      FROM ({CLEAN_SQL}) WHERE prix IS NOT NULL)
"""


def step_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return FE.step_funnel(clean(spark, base))


def prepare_training_features_job(spark: SparkSession, base: str) -> DataFrame:
    """The 14-feature matrix with its split, written partitioned by split and read back."""
    prep = FE.prepare_features(clean(spark, base))
    path = f"{run_dir(spark, 'ml-datasets')}/matrix"
    prep.matrix.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def split_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per split: rows, feature count, NULL cells and target range of the prepared matrix."""
    m = FE.prepare_features(clean(spark, base)).matrix
    nulls = sum((F.col(c).isNull().cast("long") for c in FE.FEATURES), F.lit(0))
    return m.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(FE.FEATURES)).alias("n_features"),
        F.sum(nulls).alias("null_cells"), F.min("prix").alias("prix_min"), F.max("prix").alias("prix_max"),
        F.avg("prix").alias("prix_mean"))


def target_correlations_job(spark: SparkSession, base: str) -> DataFrame:
    """Each feature's Pearson correlation with price on the training split, strongest first."""
    m = FE.prepare_features(clean(spark, base)).matrix.where(F.col("split") == "train")
    corr = PR.correlation_matrix(m, ["prix", *FE.FEATURES])
    return (corr.where((F.col("col_a") == "prix") & (F.col("col_b") != "prix"))
            .select(F.col("col_b").alias("feature"), "n_pairs", "r")
            .orderBy(F.desc_nulls_last("r"), "feature"))


def before_after_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """30-bin histograms of price and surface before preparation and of scaled surface after it."""
    c = clean(spark, base)
    m = FE.prepare_features(c).matrix
    before = c.select(F.col("prix").cast("double").alias("prix"), "surface_m2")
    parts = [
        equal_width_histogram(before, "prix", 30).withColumn("stage", F.lit("before")).withColumn("column_name", F.lit("prix")),
        equal_width_histogram(before, "surface_m2", 30).withColumn("stage", F.lit("before")).withColumn("column_name", F.lit("surface_m2")),
        equal_width_histogram(m, "surface_m2", 30).withColumn("stage", F.lit("after")).withColumn("column_name", F.lit("surface_m2")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    means = (before.agg(F.avg("prix").alias("prix"), F.avg("surface_m2").alias("surface_m2"))
             .unpivot([], ["prix", "surface_m2"], "column_name", "mean").withColumn("stage", F.lit("before"))
             .unionByName(m.agg(F.avg("surface_m2").alias("surface_m2")).unpivot([], ["surface_m2"], "column_name", "mean")
                          .withColumn("stage", F.lit("after"))))
    return out.join(means, ["stage", "column_name"], "left").select("stage", "column_name", "bin", "lo", "hi", "n", "mean")
