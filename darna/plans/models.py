"""Model jobs: training, comparison, learning curve, cross-validation, state, scoring."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import evaluate as EV
from darna.operators import features as FE
from darna.operators import models as MD
from darna.plans.evaluation import append_once
from darna.plans.inputs import clean
from darna.schema import FLAGS
from darna.session import materialize, run_dir

RUN_TS = dt.datetime(2024, 7, 15)


def prepared_splits(clean_rows: DataFrame, features=FE.FEATURES):
    """Prepared matrix with assembled ``features``, written once so every fit pass reads the table.

    Returns the fitted preparation and the train and test rows.
    """
    prep = FE.prepare_features(clean_rows)
    m = materialize(MD.assemble(prep.matrix, features), "matrix")
    return prep, m.where(F.col("split") == "train"), m.where(F.col("split") == "test")


def _prepared(spark: SparkSession, base: str, features=FE.FEATURES):
    return prepared_splits(clean(spark, base), features)


def _fit_and_evaluate(spark, base, names):
    _, train, test = _prepared(spark, base)
    models = {n: MD.fit(n, train) for n in names}
    return MD.evaluate(models, train, test)


def train_forest_job(spark: SparkSession, base: str) -> DataFrame:
    """The 100-tree forest's metrics on both splits."""
    return _fit_and_evaluate(spark, base, ["RandomForest"])


def train_linear_job(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_evaluate(spark, base, ["LinearRegression"])


def train_ridge_job(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_evaluate(spark, base, ["Ridge"])


def train_lasso_job(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_evaluate(spark, base, ["Lasso"])


def train_bounded_forest_job(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_evaluate(spark, base, ["RandomForestTuned"])


def train_boosted_trees_job(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_evaluate(spark, base, ["GradientBoosting"])


def learning_curve_job(spark: SparkSession, base: str) -> DataFrame:
    """Test R² and RMSE after each 10 added trees of the 100-tree forest."""
    _, train, test = _prepared(spark, base)
    return MD.learning_curve(MD.fit("RandomForest", train), test)


def cross_validate(train: DataFrame, names=tuple(MD.MODEL_FACTORIES), k: int = 5) -> DataFrame:
    """R² of each model on each of ``k`` folds, trained on the others, with its mean and spread.

    Small fits leave most cores idle, so the folds are fitted as concurrent
    Spark jobs.
    """
    spark, folded = train.sparkSession, train.withColumn("_fold", MD.fold_column(F.col("url"), k))

    def one(task):
        name, f = task
        model = MD.fit(name, folded.where(F.col("_fold") != f))
        s = MD.score(model, folded.where(F.col("_fold") == f), name)
        r2 = s.agg((1 - F.sum((F.col("prix_reel") - F.col("prix_predit")) ** 2)
                    / F.when(F.var_pop("prix_reel") > 0, F.var_pop("prix_reel") * F.count(F.lit(1)))).alias("r2")).first()["r2"]
        return name, f, r2

    tasks = [(n, f) for n in names for f in range(k)]
    workers = max(1, min(len(tasks), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(one, tasks))
    df = spark.createDataFrame(rows, "modele string, fold int, r2 double")
    stats = df.groupBy("modele").agg(F.avg("r2").alias("cv_mean"), F.stddev_pop("r2").alias("cv_std"))
    return df.join(stats, "modele")


def cross_validate_job(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold R² of each model on the training split."""
    return cross_validate(_prepared(spark, base)[1])


def fit_all(spark: SparkSession, names, train: DataFrame) -> dict:
    """Fit several models on the same rows as concurrent Spark jobs."""
    names = list(names)
    workers = max(1, min(len(names), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fitted = list(pool.map(lambda n: MD.fit(n, train), names))
    return dict(zip(names, fitted))


def _compare(spark, base, names=tuple(MD.MODEL_FACTORIES), features=FE.FEATURES):
    prep, train, test = _prepared(spark, base, features)
    models = fit_all(spark, names, train)
    metrics = MD.evaluate(models, train, test)
    return prep, train, test, models, metrics


def _best(metrics: DataFrame, names) -> str:
    t = metrics.where((F.col("split") == "test") & F.col("modele").isin(*names))
    return t.orderBy(F.desc_nulls_last("r2"), "modele").first()["modele"]


def feature_importance_job(spark: SparkSession, base: str) -> DataFrame:
    """Importances of the best tree model by test R², ranked, top five flagged."""
    _, _, _, models, metrics = _compare(spark, base, sorted(MD.TREE_MODELS))
    best = _best(metrics, MD.TREE_MODELS)
    return MD.feature_importance(spark, models[best]).withColumn("modele", F.lit(best))


def model_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """The six models trained on the prepared matrix, ranked by test R², best first."""
    _, _, _, _, metrics = _compare(spark, base)
    return EV.model_leaderboard(metrics.withColumn("run_id", F.lit("run")))


def prepare_new_listings(df: DataFrame, prep, features=FE.FEATURES_NO_LEAK) -> DataFrame:
    """Encode and scale listings with fitted statistics; unseen categories get code -1.

    By default the features hold nothing that follows from a listing's price.
    """
    rows = FE.title_case_categories(df)
    for f in FLAGS:
        rows = rows.withColumn(f, F.coalesce(F.col(f).try_cast("int"), F.lit(0)))
    rows = FE.engineer_features(rows)
    rows = FE.impute_median(rows, prep["medians"])
    rows = FE.impute_mode(rows, prep["modes"])
    rows = FE.label_encode(rows, prep["vocabulary"], unseen_code=-1)
    return MD.assemble(FE.standard_scale(rows, prep["scaler"]), features)


def score_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """Every clean listing, priced or not, scored by the best model that doesn't see prices."""
    prep, _, _, models, metrics = _compare(spark, base, features=FE.FEATURES_NO_LEAK)
    best = _best(metrics, list(models))
    path = run_dir(spark, "model-state")
    MD.save_state(spark, path, {best: models[best]}, prep)
    loaded, vocab, stats = MD.load_state(spark, path, [best])
    state = {"medians": stats["medians"], "modes": stats["modes"], "scaler": stats["scaler"], "vocabulary": vocab}
    scored = loaded[best].transform(prepare_new_listings(clean(spark, base), state))
    return scored.select("row_id", "url", F.lit(best).alias("modele"), F.col("prediction").alias("prix_predit"))


def value_listings(listings: DataFrame, folds: int = 2, trees: int = 20, depth: int = 7) -> DataFrame:
    """A market price for every clean listing, learnt from other listings only, and how far its own price is off.

    Urls are dealt into ``folds``; the listings of one are estimated by a
    forest, and with statistics, that come from the others alone.  Rows are
    put in a fixed order for the forest, whose samples depend on it.
    """
    parts = listings.sparkSession.sparkContext.defaultParallelism
    fold = MD.fold_column(F.coalesce("url", F.col("row_id").cast("string")), folds)
    dealt = materialize(listings.withColumn("_fold", fold), "valued-listings")
    out = None
    for n in range(folds):
        prep, train, test = prepared_splits(dealt.where(F.col("_fold") != n), FE.FEATURES_NO_LEAK)
        model = MD.forest(num_trees=trees, max_depth=depth).fit(
            train.unionByName(test).repartition(parts, "row_id").sortWithinPartitions("row_id", "url"))
        state = {"medians": prep.medians, "modes": prep.modes, "vocabulary": prep.vocabulary, "scaler": prep.scaler}
        asked = dealt.where(F.col("_fold") == n).withColumn("_asked", F.col("prix"))
        part = model.transform(prepare_new_listings(asked, state)).select(
            "row_id", "url", F.col("_asked").alias("prix"), F.col("prediction").alias("prix_estime"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("ecart_pct", 100 * (F.col("prix") - F.col("prix_estime")) / F.col("prix_estime"))


def value_listings_job(spark: SparkSession, base: str) -> DataFrame:
    return value_listings(clean(spark, base))


def save_and_reload_model_job(spark: SparkSession, base: str) -> DataFrame:
    """The forest's test predictions before saving and after reloading its state."""
    prep, train, test = _prepared(spark, base)
    model = MD.fit("RandomForest", train)
    path = run_dir(spark, "model-state")
    MD.save_state(spark, path, {"RandomForest": model}, prep)
    loaded, _, _ = MD.load_state(spark, path, ["RandomForest"])
    a = model.transform(test).select("row_id", F.col("prediction").alias("before"))
    b = loaded["RandomForest"].transform(test).select("row_id", F.col("prediction").alias("after"))
    return a.join(b, "row_id").withColumn("same", F.col("before") == F.col("after"))


def train_price_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Full training run: prepare, fit the forest, score epochs, log metrics and a sample, save state.

    Returns the epoch log of the run; the metrics log, the prediction log and
    the model state are written under the run's folder.
    """
    start = time.time()
    run_id = f"{RUN_TS:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
    prep, train, test = _prepared(spark, base)
    model = MD.fit("RandomForest", train)
    epochs = MD.learning_curve(model, test)
    scored = (MD.score(model, train, "RandomForest").withColumn("split", F.lit("train"))
              .unionByName(MD.score(model, test, "RandomForest").withColumn("split", F.lit("test"))))
    scored = scored.withColumn("run_id", F.lit(run_id)).withColumn("predicted_at", F.lit(RUN_TS).cast("timestamp_ntz")) \
                   .withColumn("prediction_id", F.col("row_id"))
    out = run_dir(spark, "training-run")
    log = EV.training_log(scored).withColumn("mode_entrainement", F.lit("COMPLET"))
    append_once(log, f"{out}/model_metrics")
    # The matrix holds scaled surfaces and category codes; the log takes the listings' own values.
    own = clean(spark, base).select("row_id", "surface_m2", "ville", "type_bien")
    sample = EV.prediction_sample(scored.drop("surface_m2", "ville", "type_bien").join(own, "row_id"))
    append_once(sample, f"{out}/predictions")
    MD.save_state(spark, f"{out}/state", {"RandomForest": model}, prep)
    ep = epochs.select(F.lit(run_id).alias("run_id"), F.lit("RandomForest").alias("modele"),
                       F.lit("COMPLET").alias("run_mode"), "epoch", "n_trees", "accuracy", "loss")
    append_once(ep, f"{out}/model_epochs")
    return spark.read.parquet(f"{out}/model_epochs").withColumn("duration_s", F.lit(round(time.time() - start, 1)))
