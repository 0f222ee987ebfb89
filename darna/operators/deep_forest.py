"""Forests of fully grown trees over tables of any size.

A fully grown tree has up to two nodes for each training row, so neither one
machine nor Spark's driver can hold the trees of a large table.  Here only the
upper levels of the trees are an MLlib forest.  Its leaves deal the rows out,
and tasks grow the branch below each leaf, with exact thresholds, from the
leaf's rows alone.  Branches are stored as a table; rows meet the branches
that they reach in a shuffle.

Each tree's branches are grown on a bootstrap sample of their own, as its
upper levels are.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.session import materialize, release

# Branches are grown inside Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Levels of a tree that MLlib trains and Spark's driver holds.
UPPER_DEPTH = 8
# Trees whose rows are shuffled at once.
TREES_AT_ONCE = 10
# Rows that a task takes into memory at once, on average.
ROWS_AT_ONCE = 50_000

BRANCH = "tree int, leaf int, feature array<smallint>, value array<double>, gain array<double>, weight double, total double, squares double"


def grow(root: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, levels: int):
    """Fully grown regression trees, one for each value 0, 1, ... of ``root``, from the rows (columns of ``x``) that have it.

    Returns each node's root, feature (-1: a leaf), value (threshold or
    prediction) and gain.  A root's nodes stand breadth first, so the children
    of its k-th split are its nodes 2k + 1 and 2k + 2.
    """
    node, owner, found = root, np.arange(root.max() + 1), []
    order = np.argsort(x, axis=1, kind="stable")
    while len(owner):
        n = len(owner)
        order = np.take_along_axis(order, np.argsort(node.astype(np.min_scalar_type(n))[order], axis=1, kind="stable"), 1)
        total = np.bincount(node, weight, n)
        mean = np.bincount(node, weight * y, n) / total
        place, rows = node[order[0]], np.arange(len(node))  # the nodes lie alike in every feature's order
        first = np.searchsorted(place, np.arange(n))
        left = np.cumsum(weight[order], axis=1) - (np.cumsum(total) - total)[place]
        moved = np.cumsum((weight * (y - mean[node]))[order], axis=1)
        values = np.take_along_axis(x, order, 1)
        splits = np.zeros(x.shape, bool)
        splits[:, :-1] = (values[:, :-1] < values[:, 1:]) & (place[:-1] == place[1:])
        gains = np.where(splits, moved ** 2 * total[place] / np.where(splits, left * (total[place] - left), 1), 0)
        best = np.maximum.reduceat(gains, first, axis=1)
        feature, gain = best.argmax(axis=0), best.max(axis=0)
        split = (gain > 1e-24 * total * mean ** 2) & (levels > 0)  # less is rounding
        hits = np.flatnonzero(gains[feature[place], rows] == gain[place])
        at = hits[np.searchsorted(place[hits], np.arange(n))]
        low, high = values[feature, at], values[feature, np.minimum(at + 1, len(node) - 1)]
        middle = low + (high - low) / 2
        threshold = np.where(middle < high, middle, low)
        found.append((owner, np.where(split, feature, -1), np.where(split, threshold, mean), np.where(split, gain, 0)))
        keep = split[node]
        right = x[feature[node], rows] > threshold[node]
        order = (np.cumsum(keep) - 1)[order[keep[order]]].reshape(len(x), -1)
        node = (2 * (np.cumsum(split) - 1)[node] + right)[keep]
        x, y, weight, owner, levels = x[:, keep], y[keep], weight[keep], np.repeat(owner[split], 2), levels - 1
    owner, feature, value, gain = map(np.concatenate, zip(*found))
    by_root = np.argsort(owner, kind="stable")
    return owner[by_root], feature[by_root], value[by_root], gain[by_root]


def descend(start: np.ndarray, x: np.ndarray, first: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Predictions for the rows of ``x`` from branches laid end to end; ``start`` is the first node of each row's branch, ``first`` of each node's."""
    inner = feature >= 0
    before = np.cumsum(inner) - inner
    child = first + 2 * (before - before[first]) + 1
    at, going = start.copy(), np.flatnonzero(inner[start])
    while len(going):
        node = at[going]
        at[going] = child[node] + ~(x[going, feature[node]] <= value[node])
        going = going[inner[at[going]]]
    return value[at]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, kind))


def _branches(seed: int, levels: int):
    """A function that grows the branches of a bucket of rows."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.lexsort([table[c].to_numpy() for c in ("h", "leaf", "tree")]))
        tree, leaf, y, n = (table[c].to_numpy() for c in ("tree", "leaf", "y", "n"))
        new = np.append(True, (tree[1:] != tree[:-1]) | (leaf[1:] != leaf[:-1]))
        root, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        # So many of n equal rows are in a bootstrap sample; a leaf that none fell to takes all of its rows.
        weight = np.random.default_rng([seed, int(tree[0]), int(leaf[0])]).poisson(n).astype(float)
        weight = np.where(np.bincount(root, weight)[root] > 0, weight, n)
        drawn = weight > 0
        owner, feature, value, gain = grow(root[drawn], np.ascontiguousarray(_matrix(table["x"])[drawn].T), y[drawn], weight[drawn], levels)
        ends = np.searchsorted(owner, np.arange(len(heads)), side="right")
        sums = [np.bincount(root, weight * y ** power) for power in (0, 1, 2)]
        return pa.table({"tree": pa.array(tree[heads], pa.int32()), "leaf": pa.array(leaf[heads], pa.int32()),
                         "feature": _lists(feature, ends, pa.int16()), "value": _lists(value, ends, pa.float64()),
                         "gain": _lists(gain, ends, pa.float64()), "weight": sums[0], "total": sums[1], "squares": sums[2]})
    return run


def _predictions(rows: pa.Table, branches: pa.Table) -> pa.Table:
    """Each row's prediction by the branch that it reaches."""
    if not rows.num_rows:
        return pa.table({"_id": pa.array([], pa.int64()), "tree": pa.array([], pa.int32()), "p": pa.array([], pa.float64())})
    feature, value = (branches[c].combine_chunks() for c in ("feature", "value"))
    sizes = feature.value_lengths().to_numpy()
    heads = np.cumsum(sizes) - sizes
    key = lambda t: t["tree"].to_numpy().astype(np.int64) << 32 | t["leaf"].to_numpy()
    keys = key(branches)
    by_key = np.argsort(keys)
    start = heads[by_key[np.searchsorted(keys, key(rows), sorter=by_key)]]
    p = descend(start, _matrix(rows["x"]), np.repeat(heads, sizes), feature.flatten().to_numpy(), value.flatten().to_numpy())
    return pa.table({"_id": rows["_id"], "tree": rows["tree"], "p": p})


class DeepForest:
    """A forest stored at ``path``: its upper levels as an MLlib forest, the branches below as a table."""

    def __init__(self, path: str, trees: int):
        self.path, self.getNumTrees = path, trees

    @staticmethod
    def grow(upper: RandomForestRegressionModel, train: DataFrame, label: str, path: str, levels: int, seed: int) -> DeepForest:
        """Grow up to ``levels`` more levels below the leaves of ``upper``."""
        upper.write().overwrite().save(f"{path}/upper")
        forest = DeepForest(path, upper.getNumTrees)
        points = train.groupBy(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y")).agg(F.count(F.lit(1)).alias("n"))
        placed = forest._placed(points.withColumn("features", array_to_vector("x")), "y", "n")
        rows = placed.count()
        for first in range(0, forest.getNumTrees, TREES_AT_ONCE):
            reached = _reached(placed, first, TREES_AT_ONCE, rows).withColumn("h", F.xxhash64("x", "y"))
            reached.groupBy("bucket").applyInArrow(_branches(seed, levels), BRANCH).write.mode("overwrite").parquet(f"{path}/branches/first={first}")
        release(placed)
        return forest

    def upper(self) -> RandomForestRegressionModel:
        return RandomForestRegressionModel.load(f"{self.path}/upper")

    def branches(self) -> DataFrame:
        """A row for each leaf of the upper levels, with the nodes below it."""
        return SparkSession.builder.getOrCreate().read.schema(f"{BRANCH}, first int").parquet(f"{self.path}/branches")

    def _placed(self, df: DataFrame, *keep: str) -> DataFrame:
        """The rows' features, and the leaf of each tree's upper levels that they reach."""
        at = self.upper().setLeafCol("_leaves").setPredictionCol("_upper").transform(df.select("features", *keep))
        return materialize(at.select(*keep, vector_to_array("features").alias("x"), vector_to_array("_leaves").cast("array<smallint>").alias("leaves")), "placed-rows")

    def sums(self, df: DataFrame, size: int = TREES_AT_ONCE) -> DataFrame:
        """Add ``_sums``: what the first ``size`` trees predict together, the next ``size``, and so on."""
        rows = materialize(df.withColumn("_id", F.monotonically_increasing_id()), "rows-to-score")
        placed, parts = self._placed(rows, "_id"), []
        n = placed.count()
        for first in range(0, self.getNumTrees, size):
            trees = range(first, min(first + size, self.getNumTrees))
            branches = self.branches().where(F.col("tree").between(trees[0], trees[-1]) & F.col("first").between(first - TREES_AT_ONCE + 1, trees[-1]))
            branches = branches.select(_bucket(n, size), "tree", "leaf", "feature", "value")
            each = (_reached(placed, first, size, n).groupBy("bucket").cogroup(branches.groupBy("bucket"))
                    .applyInArrow(_predictions, "_id long, tree int, p double"))
            # One sum for each tree, added in the order of trees, gives the same last digits every time.
            each = each.groupBy("_id").agg(*(F.sum(F.when(F.col("tree") == t, F.col("p"))).alias(f"p{t}") for t in trees))
            parts.append(materialize(each.select("_id", F.lit(len(parts)).alias("part"), sum(F.col(f"p{t}") for t in trees).alias("p")), "tree-sums"))
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        every = every.groupBy("_id").agg(F.array(*(F.max(F.when(F.col("part") == k, F.col("p"))) for k in range(len(parts)))).alias("_sums"))
        out = materialize(rows.join(every, "_id").drop("_id"), "scored-rows")
        release(rows, placed, *parts)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the mean ``prediction`` of all trees."""
        total = F.aggregate("_sums", F.lit(0.0), lambda a, b: a + b)
        return self.sums(df).withColumn("prediction", total / self.getNumTrees).drop("_sums")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the squared error that a tree's splits remove, averaged over the trees."""
        gains = self.branches().select("tree", F.explode(F.arrays_zip("feature", "gain")).alias("s")).where("s.feature >= 0").groupBy("tree", "s.feature").agg(F.sum("s.gain").alias("gain")).collect()
        spread = F.sum("squares") - F.sum("total") ** 2 / F.sum("weight")
        below = F.sum(F.col("squares") - F.col("total") ** 2 / F.col("weight"))
        above = {r["tree"]: r["gain"] for r in self.branches().groupBy("tree").agg((spread - below).alias("gain")).collect()}
        shares = np.array([t.featureImportances.toArray() * max(above[n], 0) for n, t in enumerate(self.upper().trees)])
        for r in gains:
            shares[r["tree"], r["feature"]] += r["gain"]
        sums = shares.sum(axis=1, keepdims=True)
        shares = (shares / np.where(sums > 0, sums, 1)).sum(axis=0)
        return DenseVector(shares / (shares.sum() or 1))

    def save(self, path: str) -> None:
        self.upper().write().overwrite().save(f"{path}/upper")
        self.branches().write.mode("overwrite").partitionBy("first").parquet(f"{path}/branches")


def _bucket(rows: int, trees: int):
    """The bucket of a branch, when so many rows are dealt out for so many trees."""
    return F.pmod(F.xxhash64("tree", "leaf"), F.lit(max(1, rows * trees // ROWS_AT_ONCE))).alias("bucket")


def _reached(placed: DataFrame, first: int, trees: int, rows: int) -> DataFrame:
    """A row for each of the ``trees`` from number ``first`` on, with the leaf that is reached in it."""
    others = [c for c in placed.columns if c != "leaves"]
    each = placed.select(*others, F.posexplode(F.slice("leaves", first + 1, trees)).alias("tree", "leaf"))
    each = each.withColumns({"tree": F.col("tree") + first, "leaf": F.col("leaf").cast("int")})
    return each.select(_bucket(rows, trees), "*")
