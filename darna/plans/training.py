"""Training that goes on from run to run, and the report of a full training run."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators import evaluate as EV
from darna.operators import features as FE
from darna.operators import models as MD
from darna.plans.inputs import CLEAN_SQL, clean
from darna.plans.models import prepare_new_listings, prepared_splits
from darna.session import materialize, run_dir
from darna.sources.snapshots import write_json_records
from darna.sources.store import VersionedStore
from darna.sources.tables import read_table


def unseen_listings(listings: DataFrame, *seen: DataFrame) -> DataFrame:
    """Priced listings whose url none of the logs ``seen`` (url) holds."""
    rows = listings.where(F.col("prix").try_cast("double").isNotNull())
    for log in seen:
        rows = rows.join(log.select("url"), "url", "left_anti")
    return rows.select(listings.columns)


def load_forest(store: VersionedStore, version: int | None = None) -> tuple[MD.ForestEnsemble, dict]:
    """The forest as of a version (the newest by default), and the preparation that its rows need."""
    info = store.commit_info(version)
    _, vocabulary, state = MD.load_state(store.spark, store.path(info["forests"][0], "state"), [])
    forests = [MD.StoredForest.load(store.path(v, "forest")) for v in info["forests"]]
    return MD.ForestEnsemble(forests), state | {"vocabulary": vocabulary}


def prepared_rows(listings: DataFrame, state: dict) -> DataFrame:
    """Priced listings as an existing forest takes them, with their split."""
    rows = prepare_new_listings(FE.coerce_training_input(listings), state, FE.FEATURES)
    return FE.train_test_split(FE.filter_training_price(rows))


def grow_forest(listings: DataFrame, store: VersionedStore, run_id: str, *seen: DataFrame, trees: int = 100,
                depth: int = MD.MAX_TREE_DEPTH) -> int:
    """Train ``trees`` new trees on the listings that no earlier run has used; return how many these were.

    The first run also fits the preparation, which later runs share, so that
    old and new trees read the same features.  The new trees, and the urls of
    all current listings as the run's seen ones, become one version of the
    store once training has succeeded.  A run that fails records nothing, and
    neither does one with fewer than ten new rows: they wait for more.
    """
    latest = store.latest()
    logs = seen if latest is None else (*seen, store.history("seen"))
    unseen = materialize(unseen_listings(listings, *logs), "unseen-listings")
    version, forests = store.begin(), [] if latest is None else store.commit_info(latest)["forests"]
    if unseen.count() < FE.MIN_ROWS:
        return 0
    if forests:
        train = prepared_rows(unseen, load_forest(store)[1]).where("split = 'train'")
        train = materialize(train.select("row_id", "url", "features", MD.LABEL), "new-training-rows")
        if train.count() < FE.MIN_ROWS:
            return 0
    else:
        try:
            preparation, train, _ = prepared_splits(unseen)
        except FE.TooFewRows:
            return 0
        MD.save_state(store.spark, store.path(version, "state"), {}, preparation)
    MD.FullForest(trees, depth, MD.SEED + len(forests)).fit(train, store.path(version, "forest"))
    used = listings.where("prix is not null").select("url").distinct().withColumn("run_id", F.lit(run_id))
    store.write_table(version, "seen", used)
    store.commit(version, {"run_id": run_id, "forests": [*forests, version]})
    return train.count()


def incremental_training_job(spark: SparkSession, base: str) -> DataFrame:
    """Grow the forest of earlier runs by 100 trees from the listings they haven't seen, and compare both on test rows.

    The forest of the earlier runs is first trained on the listings of the log
    of seen urls, and stored; the second run loads it.
    """
    listings, seen = materialize(clean(spark, base), "training-listings"), read_table(spark, base, "seen_urls")
    store = VersionedStore(spark, f"{run_dir(spark, 'price-forest')}/versions")
    new_rows = {}
    for stage, rows in (("before", listings.join(seen, "url", "left_semi").select(listings.columns)), ("after", listings)):
        n = grow_forest(rows, store, stage)
        if n or store.latest() is not None:
            new_rows[stage] = (store.latest(), n)
    scored = None
    for stage, (version, n) in new_rows.items():
        forest, state = load_forest(store, version)
        part = forest.transform(prepared_rows(listings, state).where("split = 'test'")).select(
            F.lit(stage).alias("stage"), F.lit(forest.n_trees).alias("n_trees"), F.lit(n).alias("new_rows"),
            F.col(MD.LABEL).alias("prix_reel"), F.col("prediction").alias("prix_predit"))
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        raise FE.TooFewRows("no run had enough rows to train on")
    return EV.regression_metrics(scored, keys=("stage", "n_trees", "new_rows"))


def training_report(listings: DataFrame, path: str, trees: int = 100, depth: int = MD.MAX_TREE_DEPTH) -> DataFrame:
    """Train the forest on all clean listings; save it and its preparation, and write the run's report as a JSON record.

    Fewer than ten complete rows make the run fail.
    """
    began, spark = time.time(), listings.sparkSession
    steps = [(r["step"], r["rows_before"], r["rows_after"], r["dropped"]) for r in FE.step_funnel(listings).orderBy("step_no").collect()]
    preparation, train, test = prepared_splits(listings)
    forest = MD.FullForest(trees, depth).fit(train)
    MD.save_state(spark, f"{path}/state", {"RandomForest": forest}, preparation)
    epochs = [(r["epoch"], r["n_trees"], _rounded(r["accuracy"], 4), _rounded(r["loss"], 2)) for r in MD.learning_curve(forest, test).orderBy("epoch").collect()]
    final = {r["split"]: r for r in MD.evaluate({"RandomForest": forest}, train, test).collect()}
    figures, sizes = final.get("test"), {split: r["n"] for split, r in final.items()}
    row = ("SUCCESS", "COMPLET", int(time.time() - began), steps, steps[-1][2], sizes.get("train", 0), sizes.get("test", 0), len(FE.FEATURES), FE.FEATURES,
           len(epochs), epochs, *(figures and _rounded(figures[c], digits) for c, digits in (("r2", 4), ("mae", 2), ("rmse", 2))))
    report = spark.createDataFrame([row], """status string, mode string, duration bigint,
        steps array<struct<step:string,rows_before:bigint,rows_after:bigint,dropped:bigint>>, total_rows bigint, train_rows bigint, test_rows bigint,
        n_features int, features array<string>, n_epochs int, epoch_log array<struct<epoch:int,n_trees:int,accuracy:double,loss:double>>,
        r2_score double, mae double, rmse double""")
    return write_json_records(report.coalesce(1), f"{path}/report", "mode").select(report.columns)


def _rounded(value: float | None, digits: int) -> float | None:
    return None if value is None else round(value, digits)


def training_report_job(spark: SparkSession, base: str) -> DataFrame:
    return training_report(materialize(clean(spark, base), "training-listings"), run_dir(spark, "full-training"))


def train_on_unseen(listings: DataFrame, log: str, run_id: str, train: Callable[[DataFrame], object]) -> DataFrame:
    """Train on the priced listings whose url the log of used urls lacks, and return them.

    Once ``train`` has succeeded, all current urls are added to the log for
    this run.  Without new listings, or with too few, nothing is trained or
    logged, so they wait for a later run.
    """
    spark = listings.sparkSession
    unseen = materialize(unseen_listings(listings, spark.read.parquet(log)), "unseen-listings")
    if unseen.take(1):
        try:
            train(unseen)
        except FE.TooFewRows:
            return unseen
        used = listings.where("prix is not null and url is not null").select("url").distinct()
        used.withColumns({"run_id": F.lit(run_id), "seen_at": F.current_timestamp().cast("timestamp_ntz")}).write.mode("append").parquet(log)
    return unseen


def unseen_training_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """The listings that no training has used yet; a linear price model is trained on them, and they count as used."""
    log = f"{run_dir(spark, 'seen-urls')}/log"
    read_table(spark, base, "seen_urls").write.parquet(log)
    listings = materialize(clean(spark, base), "training-listings")
    return train_on_unseen(listings, log, "current", lambda rows: MD.fit("LinearRegression", prepared_splits(rows)[1])).select("row_id", "url")


UNSEEN_TRAINING_ROWS_SQL = f"""
SELECT row_id, url FROM ({CLEAN_SQL}) c WHERE prix IS NOT NULL AND url NOT IN (SELECT url FROM seen_urls WHERE url IS NOT NULL)
"""
