"""Landed CSV files: records that don't fit their header or types are set aside (all records made up for the test)."""

import os

from darna.sources.snapshots import read_landed_csv, write_landed_csv


def test_malformed_records_are_quarantined(spark, tmp_path):
    lines = ["\ufeffrow_id,source,titre,prix", '1,Avito,"a ""b"",\nc",100.5', "2,Avito", "3,Avito,t,5,6,7", "4,Avito,t,cheap", "5,Avito,,"]
    folder = tmp_path / "landed" / "batch=20240301_100000"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    good, rejected = read_landed_csv(spark, str(tmp_path / "landed"), quarantine=str(tmp_path / "bad"))
    assert sorted((r.row_id, r.titre, r.prix) for r in good.collect()) == [(1, 'a "b",\nc', 100.5), (5, None, None)]
    assert {r.row_id: r.record for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {
        "2": "2,Avito", "3": "3,Avito,t,5,6,7", "4": None}
    assert rejected.count() == 3


def test_every_source_is_written_and_read_again(spark, tmp_path):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/annonces_raw.parquet").limit(6).orderBy("row_id").collect()
    sources = ["Avito", "Mubawab", "Third site/a", None, "Avito", "Third site/a"]
    rows = spark.createDataFrame([r.asDict() | {"source": s, "batch_id": "20240301_100000"} for r, s in zip(table, sources, strict=True)],
                                 spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/annonces_raw.parquet").schema)
    good, rejected = read_landed_csv(spark, write_landed_csv(rows, str(tmp_path / "landed")))
    assert sorted(map(str, good.select("row_id", "source", "url", "prix").collect())) == sorted(
        map(str, rows.select("row_id", "source", "url", "prix").collect()))
    assert rejected.count() == 0
