"""Model evaluation over logged predictions: metrics, leaderboard, residuals, samples.

Every metric is a grouped aggregate over (run, model[, split]); no group is
ever collected.  R² needs the group mean, so it is computed from running sums:
SST = sum(y²) - n·mean², which one aggregation pass provides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darna.functions.numeric import round_half_even
from darna.session import materialize



def _metric_aggs(y: Column = None, p: Column = None):
    y = F.col("prix_reel") if y is None else y
    p = F.col("prix_predit") if p is None else p
    err = y - p
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.avg(y).alias("_ybar"),
        F.var_pop(y).alias("_vary"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(y != 0, F.abs(err) / y)).alias("_mape"),
    ]


def _r2(n: Column = None) -> Column:
    n = F.col("n") if n is None else n
    sst = F.col("_vary") * n
    return F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst)


def regression_metrics(pred: DataFrame, keys=("run_id", "modele", "split")) -> DataFrame:
    """R², MAE, RMSE per group and MAPE (percent) on test rows only."""
    g = pred.groupBy(*keys).agg(*_metric_aggs())
    mape = F.col("_mape") * 100
    if "split" in keys:
        mape = F.when(F.col("split") == "test", mape)
    return g.select(*keys, "n", _r2().alias("r2"), "mae", "rmse", mape.alias("mape"))


def overfit_check(metrics: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per (run, model) with both splits: train and test R², gap and overfit flag."""
    wide = (metrics.groupBy("run_id", "modele")
            .agg(F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_train"),
                 F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("r2_test"),
                 F.count_if(F.col("split") == "train").alias("_ntr"),
                 F.count_if(F.col("split") == "test").alias("_nte"))
            .where((F.col("_ntr") > 0) & (F.col("_nte") > 0)))
    gap = F.col("r2_train") - F.col("r2_test")
    return wide.select("run_id", "modele", "r2_train", "r2_test", gap.alias("gap"), (gap > threshold).alias("overfit"))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Per run, models ranked by rounded test R² (NULL last, ties by name); rank 1 is best."""
    t = metrics.where(F.col("split") == "test").select(
        "run_id", "modele", round_half_even(F.col("r2"), 4).alias("r2"),
        round_half_even(F.col("mae"), 0).alias("mae"), round_half_even(F.col("rmse"), 0).alias("rmse"),
        round_half_even(F.col("mape"), 1).alias("mape"))
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("r2"), F.asc("modele"))
    ranked = t.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


def model_results(metrics: DataFrame, features: list[str]) -> DataFrame:
    """One record per run with test rows: its best model, and every model's figures in the order of their rank."""
    train = metrics.where(F.col("split") == "train").select("run_id", "modele", round_half_even(F.col("r2"), 4).alias("r2_train"))
    ranked = model_leaderboard(metrics).withColumnRenamed("r2", "r2_test").join(train, ["run_id", "modele"], "left")
    entry = F.struct("modele", "r2_train", "r2_test", "mae", "rmse", "mape")
    runs = ranked.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("model")))).alias("r"))
    best = F.col("r")[0]["model"]
    return runs.select("run_id", best["modele"].alias("best_model"), best["r2_test"].alias("r2_test"), best["mae"].alias("mae_test"),
                       F.array(*map(F.lit, features)).alias("features"), F.transform("r", lambda x: x["model"]).alias("all_results"))


def residual_analysis(pred: DataFrame) -> DataFrame:
    """Test residual statistics per (run, model)."""
    r = (F.col("prix_reel") - F.col("prix_predit"))
    return (pred.where(F.col("split") == "test").groupBy("run_id", "modele")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
                 F.min(r).alias("min"), F.max(r).alias("max")))


def equal_width_histogram(df: DataFrame, value: str, bins: int, keys=()) -> DataFrame:
    """Equal-width histogram of ``value`` per group, empty bins included.

    Bounds come from one grouped min/max.  Edge b is lo + b * (hi - lo) / bins
    (the last edge is hi itself); bin b holds [edge b-1, edge b), and the last
    bin is closed.  A value's bin is found arithmetically and then checked
    against those edges, so rounding never places it on the wrong side of an
    edge that is reported.  Every bin of every group is generated with
    ``sequence`` so empty bins appear with n = 0; min = max gives one bin.
    """
    keys = list(keys)
    whole = not keys
    if whole:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    v = F.col(value)
    vals = df.where(v.isNotNull() & ~F.isnan(v)).select(*keys, v.alias("_v"))
    bounds = (vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
              .where(F.col("_lo").isNotNull()))
    # Written once, so that Spark knows how small it is and needn't shuffle the values.
    bounds = materialize(bounds, "value-bounds")
    bounds = bounds.withColumn("_nb", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")

    def edge(b):
        return F.when(b >= F.col("_nb"), F.col("_hi")).otherwise(F.col("_lo") + b * width)

    joined = vals.join(bounds, keys)
    guess = F.when(F.col("_nb") == 1, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / width).cast("int") + 1, F.lit(1)), F.col("_nb")))
    joined = joined.withColumn("_g", guess)
    fixed = (F.when((F.col("_g") > 1) & (F.col("_v") < edge(F.col("_g") - 1)), F.col("_g") - 1)
             .when((F.col("_g") < F.col("_nb")) & (F.col("_v") >= edge(F.col("_g"))), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = joined.groupBy(*keys, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "_lo", "_hi", "_nb", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    if whole:
        keys = []
    return out.select(*keys, F.col("bin").cast("int"), edge(F.col("bin") - 1).alias("lo"),
                      edge(F.col("bin")).alias("hi"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def residual_histogram(pred: DataFrame, bins: int = 15) -> DataFrame:
    """Per (run, model), a histogram of test residuals."""
    t = pred.where(F.col("split") == "test").withColumn("_res", F.col("prix_reel") - F.col("prix_predit"))
    return equal_width_histogram(t, "_res", bins, keys=("run_id", "modele"))


def prediction_errors(pred: DataFrame) -> DataFrame:
    """Per prediction: signed error (0 decimals) and error percent of actual (1 decimal)."""
    err = F.col("prix_reel") - F.col("prix_predit")
    pct = F.when(F.col("prix_reel") != 0, round_half_even(err * 100 / F.col("prix_reel"), 1))
    return pred.select("prediction_id", "run_id", "modele", "prix_reel", "prix_predit",
                       round_half_even(err, 0).alias("erreur"), pct.alias("erreur_pct"))


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:' + key) as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("long")


def prediction_sample(pred: DataFrame, n: int = 500, model: str = "RandomForest", seed: int = 42) -> DataFrame:
    """Per run, the first ``n`` forest test predictions in seeded-hash order.

    A top-n per run: ``row_number() <= n`` lets Spark keep at most ``n`` rows
    per run in each task before the shuffle.
    """
    t = (pred.where((F.col("modele") == model) & (F.col("split") == "test"))
         .withColumn("_h", seeded_hash(F.col("url"), seed)))
    w = Window.partitionBy("run_id").orderBy("_h", "url", "prediction_id")
    top = t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.select("run_id", "prediction_id", "surface_m2", "ville", "type_bien", "prix_reel", "prix_predit",
                      F.abs(F.col("prix_reel") - F.col("prix_predit")).alias("erreur_abs"))


def training_log(pred: DataFrame) -> DataFrame:
    """One metrics-log row per (run, model): test metrics, run time and rows fitted."""
    test = regression_metrics(pred.where(F.col("split") == "test"), keys=("run_id", "modele"))
    runs = pred.groupBy("run_id", "modele").agg(
        F.max("predicted_at").alias("run_at"),
        F.count_if(F.col("split") == "train").alias("lignes_entrainement"))
    return runs.join(test, ["run_id", "modele"], "left").select(
        "run_id", "modele", "run_at", F.col("r2").alias("r2_score"), "rmse", "mae",
        F.col("lignes_entrainement").cast("long"))


# Documented quality targets of a price model: R² above 0.80 and MAE below 200,000 MAD.
R2_TARGET = 0.80
MAE_TARGET = 200_000


def model_quality_history(pred: DataFrame) -> DataFrame:
    """Per model and run: test R² and MAE, the previous run's R², drop and target checks."""
    test = pred.where(F.col("split") == "test")
    m = test.groupBy("modele", "run_id").agg(F.max("predicted_at").alias("run_at"), *_metric_aggs())
    m = m.select("modele", "run_id", "run_at", _r2().alias("r2"), "mae")
    w = Window.partitionBy("modele").orderBy("run_at", "run_id")
    prev = F.lag("r2").over(w)
    return (m.withColumn("prev_r2", prev)
            .withColumn("r2_drop", F.col("prev_r2") - F.col("r2"))
            .withColumn("meets_r2", F.col("r2") > R2_TARGET)
            .withColumn("meets_mae", F.col("mae") < MAE_TARGET))
