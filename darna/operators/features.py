"""Feature preparation for the price models.

Fitted statistics (outlier fences, medians, modes, vocabularies, means and
standard deviations) are small tables or scalars computed by aggregate jobs,
so the same transform can be applied to new rows later.  Rows themselves are
never collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darna.functions import text as X
from darna.functions.numeric import quantile, round_half_even
from darna.operators.cleaning import amenity_score_expr, price_per_m2_expr
from darna.operators.evaluate import seeded_hash
from darna.session import materialize
from darna.schema import FLAGS

CATEGORIES = ["type_bien", "ville", "source"]
COUNT_COLUMNS = {"nb_chambres": "chambres_num", "etage": "etage_num", "nb_salles_bain": "salles_bain_num"}
IMPUTED = ["surface_m2", "prix_m2", "chambres_num", "etage_num", "salles_bain_num"]
SCALED = IMPUTED
OUTLIER_COLUMNS = ["prix", "surface_m2", "prix_m2"]
TRAINING_PRICE_RANGE = (100_000, 20_000_000)
# The 14 model features in matrix order.
FEATURES = ["surface_m2", *FLAGS, "prix_m2", "score_equipements", "chambres_num", "etage_num",
            "salles_bain_num", "type_bien_enc", "ville_enc", "source_enc"]
# The same without the price-derived feature, for a model that must score unpriced listings.
FEATURES_NO_LEAK = [f for f in FEATURES if f != "prix_m2"]
TEST_SHARE = 0.2
SEED = 42
MIN_ROWS = 10


class TooFewRows(ValueError):
    """There are not enough complete rows to train on."""


def coerce_training_input(df: DataFrame) -> DataFrame:
    """Flags as integers (NULL -> 0), price and surface as numbers, unpriced rows dropped."""
    out = df
    for f in FLAGS:
        out = out.withColumn(f, F.coalesce(F.col(f).try_cast("int"), F.lit(0)))
    for c in ("prix", "surface_m2"):
        out = out.withColumn(c, F.col(c).try_cast("double"))
    return out.where(F.col("prix").isNotNull())


def title_case_categories(df: DataFrame, cols=CATEGORIES) -> DataFrame:
    """Trim and title-case the category columns."""
    for c in cols:
        df = df.withColumn(c, X.title_case(X.strip_unicode(F.col(c))))
    return df


def extract_counts(df: DataFrame) -> DataFrame:
    """First digit run of bedrooms, floor and bathrooms as integers."""
    for src, dst in COUNT_COLUMNS.items():
        df = df.withColumn(dst, X.first_int(F.col(src)))
    return df


def engineer_features(df: DataFrame) -> DataFrame:
    """Price per m², lenient amenity score and numeric counts; drops the free-text columns."""
    out = extract_counts(df).withColumn("prix_m2", price_per_m2_expr()) \
                            .withColumn("score_equipements", amenity_score_expr(skip_nulls=True))
    drop = [c for c in ("id_annonce", "titre", "description", "date_scraping", *COUNT_COLUMNS) if c in out.columns]
    return out.drop(*drop)


@dataclass
class OutlierStep:
    column: str
    q1: float | None
    q3: float | None
    lo: float | None
    hi: float | None
    rows_before: int
    rows_after: int


def remove_iqr_outliers(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 3.0, exact: bool = True):
    """Drop rows outside [q1 - k·IQR, q3 + k·IQR], column after column.

    Each column's quartiles come from the survivors of the previous column:
    one aggregate job per column returns the two quartiles and the row count,
    which is also the number of rows that the column before it left.
    Returns the surviving rows and the per-column report.
    """
    steps = []
    cur = df
    for c in cols:
        v = F.col(c)
        st = cur.agg(quantile(v, 0.25, exact).alias("q1"), quantile(v, 0.75, exact).alias("q3"),
                     F.count(F.lit(1)).alias("n"), F.count_if(v.isNotNull()).alias("nn")).first()
        q1, q3 = st["q1"], st["q3"]
        if q1 is None:
            lo = hi = None
            nxt = cur
        else:
            iqr = q3 - q1
            lo, hi = q1 - k * iqr, q3 + k * iqr
            nxt = cur.where(v.isNull() | v.between(lo, hi))
        if steps:
            steps[-1].rows_after = st["n"]
        steps.append(OutlierStep(c, q1, q3, lo, hi, st["n"], st["n"]))
        cur = nxt
    if steps:
        steps[-1].rows_after = cur.count()
    return cur, steps


def outlier_report(spark: SparkSession, steps: list[OutlierStep]) -> DataFrame:
    """Each column's quartiles, bounds and number of removed rows, in the order of the steps."""
    rows = [(n, s.column, s.q1, s.q3, s.lo, s.hi, s.rows_before - s.rows_after, s.rows_after) for n, s in enumerate(steps, 1)]
    return spark.createDataFrame(rows, "step int, column_name string, q1 double, q3 double, lo double, hi double, rows_removed long, rows_left long")


def filter_training_price(df: DataFrame, lo: float = TRAINING_PRICE_RANGE[0], hi: float = TRAINING_PRICE_RANGE[1]) -> DataFrame:
    return df.where(F.col("prix").between(lo, hi))


def fit_medians(df: DataFrame, cols=IMPUTED, exact: bool = True) -> dict:
    """Exact interpolated median of each column's non-null values."""
    row = df.agg(*[quantile(F.col(c), 0.5, exact).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_median(df: DataFrame, medians: dict) -> DataFrame:
    """Fill NULLs with the fitted medians; the filled columns become doubles."""
    for c, m in medians.items():
        col = F.col(c).cast("double")
        df = df.withColumn(c, col if m is None else F.coalesce(col, F.lit(float(m))))
    return df


def fit_modes(df: DataFrame, cols=CATEGORIES) -> dict:
    """Most frequent non-null value per column, ties to the smallest."""
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, modes: dict) -> DataFrame:
    for c, m in modes.items():
        if m is not None:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(m)))
    return df


def fit_vocabulary(df: DataFrame, cols=CATEGORIES) -> DataFrame:
    """(column_name, value, code): 0-based rank of each distinct value, sorted by code point.

    The distinct values are a small aggregate; the ranking window runs over
    that aggregate, never over the rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    distinct = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, vocab: DataFrame, cols=CATEGORIES, unseen_code: int | None = None) -> DataFrame:
    """Replace each category by ``<col>_enc`` from the vocabulary."""
    for c in cols:
        v = vocab.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_enc"))
        df = df.join(v, c, "left")
        if unseen_code is not None:
            df = df.withColumn(f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.lit(unseen_code)))
    return df


def label_decode(df: DataFrame, vocab: DataFrame, cols=("ville", "type_bien")) -> DataFrame:
    """Codes back to their category values."""
    for c in cols:
        v = vocab.where(F.col("column_name") == c).select(F.col("code").alias(f"{c}_enc"), F.col("value").alias(c))
        df = df.join(v, f"{c}_enc", "left")
    return df


def fit_scaler(df: DataFrame, cols=SCALED) -> dict:
    """Mean and population standard deviation of each column."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_scale(df: DataFrame, stats: dict) -> DataFrame:
    """Z-scores with the fitted statistics; a constant column scales to 0; NULL stays NULL."""
    for c, (m, s) in stats.items():
        col = F.col(c).cast("double")
        if m is None:
            df = df.withColumn(c, col)
        elif not s:
            df = df.withColumn(c, F.when(col.isNotNull(), F.lit(0.0)))
        else:
            df = df.withColumn(c, (col - F.lit(m)) / F.lit(s))
    return df


def split_column(key: Column = None, seed: int = SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' when the seeded hash of the key falls in the first ``test_share`` of its range."""
    key = F.col("url") if key is None else key
    return F.when(seeded_hash(key, seed) < F.lit(int(test_share * 2 ** 32)), "test").otherwise("train")


def train_test_split(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Stable split by a seeded hash of the url: rows sharing a url share a split."""
    return df.withColumn("h", seeded_hash(F.col("url"), seed)).withColumn("split", split_column(F.col("url"), seed, test_share))


def drop_incomplete(df: DataFrame, cols, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows with no NULL left among ``cols``; fails when fewer than ``min_rows`` remain."""
    out = df.dropna(subset=list(cols))
    n = out.count()
    if n < min_rows:
        raise TooFewRows(f"only {n} complete training rows, {min_rows} needed")
    return out


@dataclass
class Prepared:
    """A prepared feature matrix with the statistics fitted on the way."""
    matrix: DataFrame
    medians: dict
    modes: dict
    vocabulary: DataFrame
    scaler: dict
    outliers: list


def prepare_features(clean: DataFrame, min_rows: int = MIN_ROWS, exact: bool = True) -> Prepared:
    """Clean listings to the 14-feature matrix with a train/test split.

    Steps, in order: coerce, title-case categories, engineer features, three
    rounds of IQR fences, training price range, median and mode imputation,
    label encoding, scaling, dropping incomplete rows, hash split.  As in
    the original pipeline, the statistics are fitted before the split.  The
    engineered input is checkpointed once, since the fences scan it three
    times.
    """
    feats = materialize(engineer_features(title_case_categories(coerce_training_input(clean))), "features")
    kept, steps = remove_iqr_outliers(feats, exact=exact)
    ranged = filter_training_price(kept)
    medians = fit_medians(ranged, exact=exact)
    imputed = impute_median(ranged, medians)
    modes = fit_modes(imputed)
    imputed = impute_mode(imputed, modes)
    vocab = materialize(fit_vocabulary(imputed), "vocabulary")
    encoded = label_encode(imputed, vocab)
    scaler = fit_scaler(encoded)
    scaled = standard_scale(encoded, scaler)
    complete = drop_incomplete(scaled, FEATURES + ["prix"], min_rows)
    matrix = train_test_split(complete).select("row_id", "url", "split", *FEATURES, "prix")
    return Prepared(matrix, medians, modes, vocab, scaler, steps)


def step_funnel(clean: DataFrame, exact: bool = True) -> DataFrame:
    """Rows before and after each preparation step, with the share dropped.

    Each step's row count is one aggregate over that step's output.
    """
    spark = clean.sparkSession
    n_clean = clean.count()
    priced = title_case_categories(coerce_training_input(clean))
    feats = materialize(engineer_features(priced), "features")
    n_priced = feats.count()
    rows = [(1, "load", n_clean, n_clean), (2, "priced", n_clean, n_priced)]
    cur, before = feats, n_priced
    for i, c in enumerate(OUTLIER_COLUMNS):
        kept, _ = remove_iqr_outliers(cur, cols=[c], exact=exact)
        after = kept.count()
        rows.append((3 + i, f"iqr_{c}", before, after))
        cur, before = kept, after
    ranged = filter_training_price(cur)
    n_range = ranged.count()
    rows.append((6, "price_range", before, n_range))
    medians = fit_medians(ranged, exact=exact)
    imputed = impute_median(ranged, medians)
    imputed = impute_mode(imputed, fit_modes(imputed))
    n_complete = imputed.dropna(subset=IMPUTED + CATEGORIES + ["prix", *FLAGS]).count()
    rows.append((7, "complete", n_range, n_complete))
    if n_complete < MIN_ROWS:
        raise TooFewRows(f"only {n_complete} complete training rows, {MIN_ROWS} needed")
    df = spark.createDataFrame(rows, "step_no int, step string, rows_before long, rows_after long")
    dropped = F.col("rows_before") - F.col("rows_after")
    return df.select("step_no", "step", "rows_before", "rows_after", dropped.alias("dropped"),
                     F.when(F.col("rows_before") > 0,
                            round_half_even(dropped * 100.0 / F.col("rows_before"), 1)).alias("pct_dropped"))
