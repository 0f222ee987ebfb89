"""Feature preparation on hand-built rows and on the stored tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from darna.operators import features as FE
from darna.operators.evaluate import equal_width_histogram
from darna.plans.inputs import clean


def test_median_is_interpolated(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "row_id long, surface_m2 double")
    med = FE.fit_medians(df, cols=["surface_m2"])
    assert med == {"surface_m2": 2.5}
    filled = {r.row_id: r.surface_m2 for r in FE.impute_median(df, med).collect()}
    assert filled[5] == 2.5 and filled[4] == 10.0


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "ville string")
    assert FE.fit_modes(df, cols=["ville"]) == {"ville": "a"}


def test_vocabulary_round_trip(spark):
    df = spark.createDataFrame([("Rabat", "Villa", "Avito"), ("Fès", "Riad", "Mubawab"), ("Agadir", "Villa", "Avito")],
                               "ville string, type_bien string, source string")
    vocab = FE.fit_vocabulary(df)
    codes = {(r.column_name, r.value): r.code for r in vocab.collect()}
    assert codes[("ville", "Agadir")] == 0 and codes[("ville", "Fès")] == 1 and codes[("ville", "Rabat")] == 2
    back = FE.label_decode(FE.label_encode(df, vocab), vocab, cols=("ville", "type_bien"))
    assert sorted(r.ville for r in back.collect()) == ["Agadir", "Fès", "Rabat"]


def test_scaling_uses_population_std(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    out = [r.x for r in FE.standard_scale(df, FE.fit_scaler(df, cols=["x"])).collect()]
    assert out[:2] == [-1.0, 1.0] and out[2] is None
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r.x for r in FE.standard_scale(const, FE.fit_scaler(const, cols=["x"])).collect()] == [0.0, 0.0]


def test_split_is_stable_and_complete(spark, sf001):
    rows = FE.coerce_training_input(clean(spark, sf001))
    a = FE.train_test_split(rows).select("row_id", "split")
    b = FE.train_test_split(rows.repartition(3)).select("row_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == rows.count()
    share = counts["test"] / sum(counts.values())
    assert 0.12 < share < 0.28


def test_outlier_rounds_are_sequential(spark):
    vals = [float(v) for v in range(1, 21)] + [1000.0]
    df = spark.createDataFrame([(i, v, 50.0, 1.0) for i, v in enumerate(vals)],
                               "row_id long, prix double, surface_m2 double, prix_m2 double")
    kept, steps = FE.remove_iqr_outliers(df)
    assert kept.count() == 20 and steps[0].q1 == pytest.approx(np.percentile(vals, 25))


def test_too_few_complete_rows_fail(spark):
    df = spark.createDataFrame([(1.0,)] * 3, "x double")
    with pytest.raises(ValueError):
        FE.drop_incomplete(df, ["x"])


@pytest.mark.parametrize("values,bins", [([1.0, 2.0, 2.5, 10.0, 10.0, 3.3], 5), ([7.0, 7.0], 30),
                                         ([0.1 * i for i in range(100)], 30)])
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = equal_width_histogram(df, "x", bins).orderBy("bin").collect()
    if max(values) == min(values):
        assert [(r.bin, r.lo, r.hi, r.n) for r in got] == [(1, values[0], values[0], len(values))]
        return
    counts, edges = np.histogram(values, bins=bins, range=(min(values), max(values)))
    assert [r.n for r in got] == counts.tolist()
    assert [r.lo for r in got] == pytest.approx(edges[:-1].tolist())


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(df, "x", 30).count() == 0


def test_step_funnel_counts_chain(spark, sf001):
    f = FE.step_funnel(clean(spark, sf001)).orderBy("step_no").collect()
    assert [r.step for r in f] == ["load", "priced", "iqr_prix", "iqr_surface_m2", "iqr_prix_m2", "price_range", "complete"]
    for a, b in zip(f[1:], f[2:]):
        assert b.rows_before == a.rows_after
    assert all(r.dropped == r.rows_before - r.rows_after for r in f)


def test_outlier_report_names_bounds_and_removed_rows(spark):
    prices = spark.createDataFrame([(float(n),) for n in (1, 2, 3, 4, 5, 900)], "prix double")
    kept, steps = FE.remove_iqr_outliers(prices, cols=["prix"])
    row = FE.outlier_report(spark, steps).first()
    assert kept.count() == 5 and (row.column_name, row.q1, row.q3, row.rows_removed, row.rows_left) == ("prix", 2.25, 4.75, 1, 5)
    assert (row.lo, row.hi) == (-5.25, 12.25)
