"""Price models on MLlib: forests, boosted trees, linear models, evaluation and state.

Models train on the prepared feature matrix (``darna.operators.features``).
Scoring is a ``transform`` per model; every metric is an aggregate over the
scored rows.  A growing forest is kept as a list of MLlib forests whose
predictions are averaged with weights equal to their tree counts, which is
the same as one forest holding all of their trees.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.operators.deep_forest import UPPER_DEPTH, DeepForest
from darna.operators.evaluate import regression_metrics
from darna.operators.features import FEATURES
from darna.session import materialize, release, run_dir

LABEL = "prix"
# MLlib's deepest supported tree; the forests are meant to be grown without a depth limit.
MAX_TREE_DEPTH = 30
# Rows times trees that are trained, and held in memory, at once.
ROWS_AT_ONCE = 200_000
# Folder of a forest whose trees were grown in tasks.
DEEP = "deep"
SEED = 42


def assemble(df: DataFrame, features=FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def forest(num_trees: int = 100, max_depth: int = MAX_TREE_DEPTH, seed: int = SEED, min_rows: int = 1):
    """Random forest of fully grown trees with every feature considered at each split.

    Deep trees train level by level; caching each row's node id (with
    periodic checkpoints to the shared folder) avoids re-walking every tree
    at each level.  It changes the cost, not the model.
    """
    return RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
                                 featureSubsetStrategy="all", seed=seed, maxBins=32, minInstancesPerNode=min_rows,
                                 subsamplingRate=1.0, bootstrap=True, cacheNodeIds=True, checkpointInterval=10)


class StoredPart(NamedTuple):
    """Some trees of a forest, stored at ``path``."""
    path: str
    trees: int

    def load(self) -> RandomForestRegressionModel:
        return RandomForestRegressionModel.load(self.path)


class StoredForest:
    """A forest in stored parts, of which one at a time is in memory.

    Fully grown trees have up to two nodes for each training row, so all trees
    of a large table don't fit into the memory of Spark's driver.
    """

    def __init__(self, parts: list[StoredPart]):
        self.parts = parts

    @property
    def getNumTrees(self) -> int:
        return sum(p.trees for p in self.parts)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(sum(p.load().featureImportances.toArray() * p.trees for p in self.parts) / self.getNumTrees)

    @property
    def toDebugString(self) -> str:
        """The trees of all parts in words."""
        return "\n".join(p.load().toDebugString for p in self.parts)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the mean ``prediction`` of all trees; with several parts, each one's sum is stored before the next is loaded."""
        if len(self.parts) == 1:
            return self.parts[0].load().transform(df)
        out, last = df.withColumn("_sum", F.lit(0.0)), None
        for p in self.parts:
            scored = p.load().setPredictionCol("_part").transform(out)
            out = materialize(scored.withColumn("_sum", F.col("_sum") + F.col("_part") * p.trees).drop("_part"), "forest-sums")
            if last is not None:
                release(last)
            last = out
        return out.withColumn("prediction", F.col("_sum") / self.getNumTrees).drop("_sum")

    def save(self, path: str) -> None:
        for p in self.parts:
            p.load().write().overwrite().save(f"{path}/{p.path.rsplit('/', 1)[1]}")
        self.save_index(path)

    def save_index(self, path: str) -> None:
        """What ``load`` needs to find the parts."""
        spark = SparkSession.builder.getOrCreate()
        rows = [(n, p.path.rsplit("/", 1)[1], p.trees) for n, p in enumerate(self.parts)]
        spark.createDataFrame(rows, "n int, name string, trees int").coalesce(1).write.mode("overwrite").json(f"{path}/parts")

    @staticmethod
    def load(path: str) -> StoredForest | DeepForest:
        """The forest that ``FullForest`` or ``save`` stored at ``path``."""
        rows = SparkSession.builder.getOrCreate().read.schema("n int, name string, trees int").json(f"{path}/parts").orderBy("n").collect()
        if rows[0]["name"] == DEEP:
            return DeepForest(f"{path}/{DEEP}", rows[0]["trees"])
        return StoredForest([StoredPart(f"{path}/{r['name']}", r["trees"]) for r in rows])


def save_forest(model: StoredForest | DeepForest, path: str) -> None:
    if isinstance(model, DeepForest):
        model.save(f"{path}/{DEEP}")
        StoredForest([StoredPart(model.path, model.getNumTrees)]).save_index(path)
    else:
        model.save(path)


@dataclass
class FullForest:
    """Trains fully grown trees.

    Ten or more at a time are MLlib forests as long as their rows are at most
    ``ROWS_AT_ONCE`` together; trees of larger tables are grown in tasks.
    """
    num_trees: int = 100
    max_depth: int = MAX_TREE_DEPTH
    seed: int = SEED

    def fit(self, train: DataFrame, path: str | None = None) -> StoredForest | DeepForest:
        """The forest, stored under ``path`` (a fresh folder by default)."""
        path, rows, parts = path or run_dir(train.sparkSession, "forest"), train.count(), []
        size = next((n for n in (self.num_trees, 10) if n * rows <= ROWS_AT_ONCE), 0)
        if not size:
            upper = forest(num_trees=self.num_trees, max_depth=min(self.max_depth, UPPER_DEPTH), seed=self.seed).fit(train)
            deep = DeepForest.grow(upper, train, LABEL, f"{path}/{DEEP}", max(0, self.max_depth - UPPER_DEPTH), self.seed)
            StoredForest([StoredPart(deep.path, self.num_trees)]).save_index(path)
            return deep
        for n, first in enumerate(range(0, self.num_trees, size)):
            trees = min(size, self.num_trees - first)
            # Samples depend on the seed plus a partition's number, so seeds of parts lie far apart.
            model = forest(num_trees=trees, max_depth=self.max_depth, seed=self.seed + n * 1_000_003).fit(train)
            parts.append(StoredPart(f"{path}/part_{n:03d}", trees))
            model.write().overwrite().save(parts[-1].path)
            del model
        stored = StoredForest(parts)
        stored.save_index(path)
        return stored


def bounded_forest():
    """200 trees of depth 10 that split no node of fewer than 3 rows, seed 42.

    MLlib limits the rows of a split's two sides, not of the node: with at
    least 2 on each side, a node that is split has 4 or more.
    """
    return forest(num_trees=200, max_depth=10, min_rows=2)


def boosted_trees():
    """200 rounds of depth-4 trees.  MLlib's squared loss doubles the residual step, so a
    step size of 0.05 moves each round by a tenth of the residual, as a learning rate of 0.1 does."""
    return GBTRegressor(labelCol=LABEL, featuresCol="features", maxIter=200, maxDepth=4, stepSize=0.05,
                        seed=SEED, maxBins=32, cacheNodeIds=True, checkpointInterval=10)


def linear(reg: float = 0.0, elastic: float = 0.0, standardization: bool = True):
    return LinearRegression(labelCol=LABEL, featuresCol="features", regParam=reg, elasticNetParam=elastic,
                            standardization=standardization, maxIter=200)


def ridge_param(train: DataFrame, alpha: float = 1.0) -> float:
    """MLlib regParam whose L2 solution minimises SSE + alpha·‖w‖²."""
    row = train.agg(F.stddev_pop(LABEL).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return alpha * (row["s"] or 1.0) / max(row["n"], 1)


# The six compared models: name -> estimator factory taking the training rows.
MODEL_FACTORIES = {
    "LinearRegression": lambda tr: linear(),
    "Ridge": lambda tr: linear(reg=ridge_param(tr, 1.0), standardization=False),
    "Lasso": lambda tr: linear(reg=100.0, elastic=1.0, standardization=False),
    "RandomForest": lambda tr: FullForest(),
    "RandomForestTuned": lambda tr: bounded_forest(),
    "GradientBoosting": lambda tr: boosted_trees(),
}
TREE_MODELS = {"RandomForest", "RandomForestTuned", "GradientBoosting"}


def fit(name: str, train: DataFrame):
    return MODEL_FACTORIES[name](train).fit(train)


def score(model, df: DataFrame, name: str) -> DataFrame:
    """Rows with ``prix_reel`` and ``prix_predit`` for one model."""
    return (model.transform(df).withColumn("modele", F.lit(name))
            .withColumnRenamed("prediction", "prix_predit").withColumn("prix_reel", F.col(LABEL)))


def learning_curve(model: RandomForestRegressionModel | StoredForest | DeepForest, test: DataFrame, step: int = 10) -> DataFrame:
    """Test R² and RMSE of the forest's first 10, 20, ... trees.

    Each tree scores the test rows once (one column per tree, all of a part in
    one projection); an epoch's prediction is the mean of its tree columns.
    """
    scored, done = test.select(LABEL, "features", F.lit(0.0).alias("_sum"), F.array().cast("array<double>").alias("_sums")), 0
    parts = model.parts if isinstance(model, StoredForest) else [model]
    if isinstance(model, DeepForest):
        so_far = lambda n: F.aggregate(F.slice("_sums", 1, n), F.lit(0.0), lambda a, b: a + b)
        scored, parts = model.sums(test.select(LABEL, "features"), step), []
        scored = scored.withColumn("_sums", F.array(*(so_far(n + 1) for n in range(model.getNumTrees // step))))
    for part in parts:
        total, sums = F.col("_sum"), []
        for i, t in enumerate(part.trees if isinstance(part, RandomForestRegressionModel) else part.load().trees):
            scored = t.setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(scored)
            total, done = total + F.col(f"_t{i}"), done + 1
            if done % step == 0:
                sums.append(total)
        scored = scored.select(LABEL, "features", total.alias("_sum"), F.concat("_sums", F.array(*sums).cast("array<double>")).alias("_sums"))
        if len(parts) > 1:
            scored = materialize(scored, "forest-epochs")
    epoch = F.col("pos") + 1
    long = scored.select(F.col(LABEL).alias("y"), F.posexplode("_sums")).select(
        "y", epoch.alias("epoch"), (epoch * step).alias("n_trees"), (F.col("col") / (epoch * step)).alias("p"))
    m = long.groupBy("epoch", "n_trees").agg(
        F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"), (F.var_pop("y") * F.count(F.lit(1))).alias("sst"),
        F.count(F.lit(1)).alias("n"))
    return m.select("epoch", "n_trees", F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("accuracy"),
                    F.sqrt(F.col("sse") / F.col("n")).alias("loss")).orderBy("epoch")


def evaluate(models: dict, train: DataFrame, test: DataFrame) -> DataFrame:
    """Regression metrics of each model on both splits, long form."""
    scored = None
    for name, model in models.items():
        both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
        part = score(model, both, name).select("modele", "split", "prix_reel", "prix_predit")
        scored = part if scored is None else scored.unionByName(part)
    return regression_metrics(scored.withColumn("run_id", F.lit("run")), keys=("modele", "split"))


def fold_column(key: Column, k: int = 5, seed: int = SEED) -> Column:
    """Fold number 0..k-1 from a seeded hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(k)).cast("int")


def feature_importance(spark, model, features=FEATURES, top: int = 5) -> DataFrame:
    """Importances of a tree model by feature (they sum to 1), with rank and a top-k flag."""
    imp = model.featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, float(v), i + 1, i < top) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int, top boolean")


@dataclass
class ForestEnsemble:
    """Forests averaged by tree count: growing it adds a forest, old trees are kept."""
    forests: list

    @property
    def n_trees(self) -> int:
        return sum(f.getNumTrees for f in self.forests)

    def transform(self, df: DataFrame) -> DataFrame:
        total = float(self.n_trees)
        pred = F.lit(0.0)
        out = df
        for i, fr in enumerate(self.forests):
            out = fr.transform(out).withColumnRenamed("prediction", f"_f{i}")
            pred = pred + F.col(f"_f{i}") * (fr.getNumTrees / total)
        return out.withColumn("prediction", pred).drop(*[f"_f{i}" for i in range(len(self.forests))])

    def grow(self, new_rows: DataFrame, num_trees: int = 100, seed: int | None = None) -> "ForestEnsemble":
        s = SEED + len(self.forests) if seed is None else seed
        return ForestEnsemble(self.forests + [forest(num_trees=num_trees, seed=s).fit(new_rows)])

    def save(self, path: str) -> None:
        for i, fr in enumerate(self.forests):
            fr.write().overwrite().save(f"{path}/forest_{i:03d}")

    @staticmethod
    def load(spark, path: str, n: int) -> "ForestEnsemble":
        return ForestEnsemble([RandomForestRegressionModel.load(f"{path}/forest_{i:03d}") for i in range(n)])


MODEL_CLASSES = {"LinearRegression": LinearRegressionModel, "Ridge": LinearRegressionModel,
                 "Lasso": LinearRegressionModel, "RandomForest": StoredForest,
                 "RandomForestTuned": RandomForestRegressionModel, "GradientBoosting": GBTRegressionModel}


def save_state(spark, path: str, models: dict, prep) -> None:
    """Persist models (MLlib format) and fitted statistics (Parquet and JSON)."""
    for name, m in models.items():
        if isinstance(m, StoredForest | DeepForest):
            save_forest(m, f"{path}/models/{name}")
        else:
            m.write().overwrite().save(f"{path}/models/{name}")
    prep.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    stats = {"medians": prep.medians, "modes": prep.modes, "scaler": prep.scaler}
    spark.createDataFrame([(json.dumps(stats),)], "stats string").coalesce(1).write.mode("overwrite").json(f"{path}/stats")


def load_state(spark, path: str, names):
    models = {n: MODEL_CLASSES[n].load(f"{path}/models/{n}") for n in names}
    vocab = spark.read.parquet(f"{path}/vocabulary")
    stats = json.loads(spark.read.json(f"{path}/stats").first()["stats"])
    stats["scaler"] = {k: tuple(v) for k, v in stats["scaler"].items()}
    return models, vocab, stats
