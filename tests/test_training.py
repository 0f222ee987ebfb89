"""Training that goes on from run to run, on made-up listings."""

import json
import random

import pytest

from darna.operators.cleaning import combine_listings
from darna.operators.features import FEATURES, TooFewRows
from darna.plans import training as T
from darna.session import materialize, run_dir
from tests.rows import raw_df, raw_row


def _listings(spark, first, last):
    pick, rows = random.Random(first), []
    for n in range(first, last):
        size = pick.randrange(40, 300)
        rows.append(raw_row(n, titre=f"T{n}", surface=float(size), prix=size * 12_000.0 + pick.randrange(90_000), ville=pick.choice(["Rabat", "Fès"])))
    return materialize(combine_listings(raw_df(spark, rows)), "made-up-listings")


def test_report_of_a_full_run(spark):
    path = run_dir(spark, "report")
    for _ in range(2):  # the second report replaces the first
        row = T.training_report(_listings(spark, 0, 120), path, trees=20, depth=6).collect()
    (row,) = row
    assert [s.step for s in row.steps] == ["load", "priced", "iqr_prix", "iqr_surface_m2", "iqr_prix_m2", "price_range", "complete"]
    assert row.total_rows == row.steps[-1].rows_after == row.train_rows + row.test_rows and row.features == FEATURES
    assert [e.n_trees for e in row.epoch_log] == [10, 20]
    assert row.r2_score == row.epoch_log[-1].accuracy > 0 and row.rmse == row.epoch_log[-1].loss
    with pytest.raises(TooFewRows):
        T.training_report(_listings(spark, 0, 5), path)


def test_a_new_record_of_a_run_replaces_the_old(spark):
    path = run_dir(spark, "records")
    for values in ([("a", "é"), ("b", None)], [("a", "ô")]):
        found = T.write_json_records(spark.createDataFrame(values, "run_id string, name string"), path, "run_id")
    assert sorted(map(tuple, found.collect())) == [("a", "ô"), ("b", None)]
    assert {json.dumps(json.loads(r.value), ensure_ascii=False) for r in spark.read.text(path).collect()} == {'{"name": "ô"}', '{"name": null}'}


def test_urls_are_used_once_training_succeeds(spark):
    log = f"{run_dir(spark, 'test-seen')}/log"
    spark.createDataFrame([("u1", "old", None), (None, "old", None)], "url string, run_id string, seen_at timestamp_ntz").write.parquet(log)
    listings = combine_listings(raw_df(spark, [raw_row(n, titre=f"T{n}", url=f"u{n}", prix=None if n == 4 else 1e6) for n in range(1, 5)]))

    def fail(rows):
        raise error

    for error in (TooFewRows("few"), RuntimeError("broken")):  # neither run may log its urls
        try:
            assert T.train_on_unseen(listings, log, "failed", fail).count() == 2
        except RuntimeError:
            assert str(error) == "broken"
    trained = []
    assert {r.url for r in T.train_on_unseen(listings, log, "first", trained.append).collect()} == {"u2", "u3"}
    assert T.train_on_unseen(listings, log, "second", trained.append).collect() == [] and len(trained) == 1
    seen = spark.read.parquet(log).where("run_id <> 'old'")
    assert {tuple(r) for r in seen.select("run_id", "url").collect()} == {("first", u) for u in ("u1", "u2", "u3")}
