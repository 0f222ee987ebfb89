"""Model properties: linear fits match NumPy, forests beat the mean, epochs and state are consistent."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from darna.operators import deep_forest as DF
from darna.operators import models as MD
from darna.plans.models import cross_validate
from darna.session import run_dir


@pytest.fixture(scope="module")
def data(spark):
    # Made-up regression rows: price depends on two features plus noise.
    rng = np.random.default_rng(7)
    x1, x2 = rng.normal(size=300), rng.normal(size=300)
    y = 1e6 + 2e5 * x1 - 1e5 * x2 + rng.normal(scale=5e4, size=300)
    rows = [(i, f"u{i}", float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "row_id long, url string, a double, b double, prix double")
    return MD.assemble(df, features=["a", "b"]).cache(), np.column_stack([x1, x2]), y


def test_ols_matches_numpy(data):
    df, x, y = data
    model = MD.linear().fit(df)
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)
    pred = np.array([r.prediction for r in model.transform(df).orderBy("row_id").collect()])
    assert np.allclose(pred, np.column_stack([np.ones(len(y)), x]) @ coef, rtol=1e-6)


def test_ridge_matches_closed_form(data):
    df, x, y = data
    model = MD.linear(reg=MD.ridge_param(df, 1.0), standardization=False).fit(df)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(2), xc.T @ yc)
    assert np.allclose(model.coefficients.toArray(), w, rtol=1e-3)


def test_forest_epochs_and_state(spark, data):
    df, _, y = data
    train, test = df.where("row_id % 5 != 0"), df.where("row_id % 5 = 0")
    model = MD.forest(num_trees=20, max_depth=8).fit(train)
    curve = MD.learning_curve(model, test, step=10).collect()
    final = MD.evaluate({"RandomForest": model}, train, test).where("split = 'test'").first()
    assert curve[-1].n_trees == 20 and curve[-1].accuracy == pytest.approx(final.r2, rel=1e-9)
    assert final.r2 > 0.0
    imp = MD.feature_importance(spark, model, features=["a", "b"]).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    path = run_dir(spark, "forest-state")
    model.write().overwrite().save(path)
    again = MD.RandomForestRegressionModel.load(path)
    a = [r.prediction for r in model.transform(test).orderBy("row_id").collect()]
    b = [r.prediction for r in again.transform(test).orderBy("row_id").collect()]
    assert a == b


def test_forest_of_stored_parts(spark, data, monkeypatch):
    """Trees that don't fit into memory together give the same figures as one forest of them all."""
    train, test = data[0].where("row_id % 5 != 0"), data[0].where("row_id % 5 = 0")
    monkeypatch.setattr(MD, "ROWS_AT_ONCE", 10 * train.count())
    model = MD.FullForest(num_trees=20, max_depth=4).fit(train)
    assert [p.trees for p in model.parts] == [10, 10] and model.getNumTrees == 20
    trees = [t for p in model.parts for t in p.load().trees]
    rows = model.transform(test).orderBy("row_id").collect()
    assert [r.prediction for r in rows] == pytest.approx([np.mean([t.predict(r.features) for t in trees]) for r in rows])
    curve = MD.learning_curve(model, test).collect()
    final = MD.evaluate({"RandomForest": model}, train, test).where("split = 'test'").first()
    assert [r.n_trees for r in curve] == [10, 20] and curve[-1].accuracy == pytest.approx(final.r2)
    assert sum(model.featureImportances.toArray()) == pytest.approx(1.0)
    path = run_dir(spark, "forest-copy")
    model.save(path)
    again = MD.StoredForest.load(path).transform(test).orderBy("row_id").collect()
    assert [r.prediction for r in again] == [r.prediction for r in rows]


def test_grown_ensemble_weights_by_tree_count(data):
    df, _, _ = data
    e1 = MD.ForestEnsemble([MD.forest(num_trees=10, max_depth=5).fit(df)])
    e2 = e1.grow(df.where("row_id < 150"), num_trees=30)
    assert e2.n_trees == 40
    p1 = e1.forests[0].transform(df).select("row_id", F.col("prediction").alias("p1"))
    p2 = e2.forests[1].setPredictionCol("prediction").transform(df).select("row_id", F.col("prediction").alias("p2"))
    pe = e2.transform(df).select("row_id", "prediction")
    rows = pe.join(p1, "row_id").join(p2, "row_id").collect()
    assert all(abs(r.prediction - (0.25 * r.p1 + 0.75 * r.p2)) < 1e-6 * abs(r.prediction) for r in rows)


def test_lasso_meets_its_optimality_conditions(data):
    df, x, y = data
    alpha = 1.5e5  # above the weight of the second feature, which must vanish
    w = MD.linear(reg=alpha, elastic=1.0, standardization=False).fit(df).coefficients.toArray()
    xc, yc = x - x.mean(0), y - y.mean()
    pull = xc.T @ (yc - xc @ w) / len(y)
    assert w[1] == 0 and abs(pull[1]) <= alpha
    assert w[0] > 0 and pull[0] == pytest.approx(alpha, rel=1e-3)


def test_boosting_moves_by_a_tenth_of_the_residual(data):
    df, _, _ = data
    model = MD.boosted_trees().setMaxIter(2).fit(df)
    first, second = (t.setPredictionCol(f"t{n}") for n, t in enumerate(model.trees))
    leaves = (model.transform(second.transform(first.transform(df))).groupBy("t1")
              .agg(F.avg(F.col("prix") - F.col("t0")).alias("residual"), F.avg(F.col("prediction") - F.col("t0")).alias("step")).collect())
    assert len(leaves) > 4
    assert [r.step for r in leaves] == pytest.approx([0.1 * r.residual for r in leaves], rel=1e-6, abs=1e-3)


def test_bounded_forest_is_bounded(data):
    df, _, _ = data
    model = MD.bounded_forest().setNumTrees(5).fit(df.where("row_id % 5 != 0"))
    assert all(t.depth <= 10 for t in model.trees)
    assert MD.evaluate({"RandomForestTuned": model}, df, df.where("row_id % 5 = 0")).where("split = 'test'").first().r2 > 0.7


def test_folds_are_scored_by_the_others(data):
    df, x, y = data
    fold = np.array([r.f for r in df.select("row_id", MD.fold_column(F.col("url"), 3).alias("f")).orderBy("row_id").collect()])
    a, want = np.column_stack([np.ones(len(y)), x]), {}
    for f in range(3):
        coef, *_ = np.linalg.lstsq(a[fold != f], y[fold != f], rcond=None)
        held = y[fold == f]
        want[f] = 1 - ((held - a[fold == f] @ coef) ** 2).sum() / ((held - held.mean()) ** 2).sum()
    got = cross_validate(df, ["LinearRegression"], 3).collect()
    assert {r.fold: r.r2 for r in got} == pytest.approx(want, rel=1e-6)
    assert got[0].cv_mean == pytest.approx(np.mean(list(want.values()))) and got[0].cv_std == pytest.approx(np.std(list(want.values())))


def test_forest_grown_in_tasks(spark, data, monkeypatch):
    """Where not even ten trees fit into memory, trees are still grown to the last row, and scored, kept and explained as others."""
    train, test = data[0].where("row_id % 5 != 0"), data[0].where("row_id % 5 = 0")
    monkeypatch.setattr(MD, "ROWS_AT_ONCE", train.count())
    monkeypatch.setattr(MD, "UPPER_DEPTH", 2)
    path = run_dir(spark, "deep-forest")
    model = MD.FullForest(num_trees=10).fit(train, path)
    assert isinstance(model, MD.DeepForest) and all(t.depth <= 2 for t in model.upper().trees)
    trees = model.branches().groupBy("tree").agg(F.sum(F.size("feature")).alias("nodes"), F.sum("weight").alias("rows")).collect()
    assert len(trees) == 10 and all(r.nodes > train.count() for r in trees)  # about 0.63 leaves a row, and as many splits
    assert np.mean([r.rows for r in trees]) == pytest.approx(train.count(), rel=0.1)
    y, p = np.array([(r.prix, r.prediction) for r in model.transform(test).collect()]).T
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    curve = MD.learning_curve(MD.StoredForest.load(path), test, step=5).collect()
    assert len(y) == 60 and r2 > 0.8
    assert [r.n_trees for r in curve] == [5, 10] and curve[-1].accuracy == pytest.approx(r2)
    importance = model.featureImportances.toArray()
    assert sum(importance) == pytest.approx(1.0) and importance == pytest.approx([0.8, 0.2], abs=0.1)


def test_a_grown_branch_takes_the_best_splits():
    x = np.array([[1.0, 2, 3, 4, 1, 2], [5.0, 5, 6, 6, 7, 7]])
    root, y = np.array([0, 0, 0, 0, 1, 1]), np.array([10.0, 10, 30, 50, 7, 7])
    owner, feature, value, _ = DF.grow(root, x, y, np.ones(6), 30)
    assert owner.tolist() == [0] * 5 + [1] and feature.tolist() == [0, -1, 0, -1, -1, -1]
    assert value.tolist() == [2.5, 10, 3.5, 30, 50, 7]
    first = np.array([0] * 5 + [5])
    assert DF.descend(first[[0, 0, 0, 0, 5, 5]], x.T, first, feature, value).tolist() == y.tolist()
