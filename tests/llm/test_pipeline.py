"""The stages of the corpus pipeline on made-up rows: nulls, repeated rows and ids, clashing names, empty tables."""

import random

import pytest

import corpus_pipeline
from darna.session import run_dir

WORDS = [f"w{n}" for n in range(400)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, leak string, stays string, n_shingles int"


def text(seed: int, size: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with labels and evaluation items; the insult is made up."""
    path = run_dir(spark, "pipeline-test")
    labels = [(n, 1, int(n % 10 == 0)) for n in range(100, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, text(7)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text(n) + (" nitwit grobble" if n % 10 == 0 else "")) for n in range(100, 400)]
    rows += [(1, text(1)), (4, text(1)), (4, text(2)), (4, text(2)), (5, None), (6, ""), (None, text(3)), (7, text(7) + " more"),
             (8, 'password = "hunter2hunter2" ' + text(8))]  # a made-up credential
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "a", "b", "c", 1) for i, t in rows], COLUMNS)


def test_every_stage_keeps_what_it_should(spark, docs, tables):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, tables), name.replace(" ", "-"))
        assert kept.dtypes == docs.dtypes
    found = kept.collect()
    assert not [r for r in found if r.text and "nitwit" in r.text]
    small = sorted(((r.doc_id or 0, r.text) for r in found if (r.doc_id or 0) < 100), key=str)
    assert [i for i, _ in small] == [0, 1, 4, 5, 6, 8]  # 7 repeats an evaluation item
    assert dict(small)[4] == text(2) and "hunter2" not in dict(small)[8]
    assert all(r.n_chars == len(r.text or "") and (r.row, r.leak, r.stays, r.n_shingles) == ("a", "b", "c", 1) for r in found)
    assert len(found) >= 0.95 * 270
    tokens = corpus_pipeline.encode_tokens(spark, kept, tables).collect()
    assert len(tokens) == len(found) and all(len(r.ids) == 4 * r.n_tokens for r in tokens)
    assert next(r for r in tokens if r.doc_id == 5).decoded == ""


def test_stages_take_empty_tables(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), tables).count() == 0
