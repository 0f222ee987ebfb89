"""Landed batches and snapshots: newest batch, writes, retention, CSV and JSON."""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darna.schema import FLAGS, LISTING_COLUMNS, RAW_FIELDS
from darna.session import materialize
from darna.sources.store import delete_partitions

# Landed cycles are stamped yyyyMMdd_HHmmss; the stamp sorts as time.
BATCH_FORMAT = "yyyyMMdd_HHmmss"


def batch_time(c="batch_id"):
    """The time written in a batch id."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_timestamp_ntz(col, F.lit(BATCH_FORMAT))


def run_stamp(run_ts: dt.datetime) -> str:
    """Snapshot name of a run: its time as yyyyMMdd_HHmmss."""
    return run_ts.strftime("%Y%m%d_%H%M%S")


def latest_snapshot(raw: DataFrame, group_col: str = "source") -> DataFrame:
    """Rows of the newest batch of each source (NULL sources form their own group).

    The newest batch id per source is a small aggregate, joined back with a
    null-safe key, so Parquet partition pruning applies when the table is
    partitioned by source and batch.
    """
    newest = materialize(raw.groupBy(group_col).agg(F.max("batch_id").alias("_newest")), "newest-batches")
    cond = raw[group_col].eqNullSafe(newest[group_col]) & (raw["batch_id"] == newest["_newest"])
    return raw.join(newest, cond, "left_semi")


def write_raw_batch(df: DataFrame, path: str, batch_id: str) -> int:
    """Append rows as one raw batch, partitioned by source and batch.

    An empty batch writes nothing.  Emptiness is checked by fetching a
    single row, so the rows are computed in full only once, by the write.
    Returns the number of rows written, counted from the written files.
    """
    if not df.take(1):
        return 0
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("append").partitionBy("source", "batch_id").parquet(path))
    return df.sparkSession.read.parquet(path).where(F.col("batch_id") == batch_id).count()


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a clean snapshot as Parquet and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_records(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write one JSON record for each value of ``key``, replacing earlier records of these values; return all records.

    Nulls are written out, and accented text stays as it is.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
     .partitionBy(key).json(path))
    return df.sparkSession.read.schema(df.schema).json(path).select(df.columns)


def write_sorted(df: DataFrame, path: str, order_cols) -> DataFrame:
    """Write rows as one ordered file set: part files follow the global order."""
    df.orderBy(*order_cols).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def retention_plan(raw: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per batch: its time, row count and whether it is over ``days`` whole days old.

    ``find -mtime +30`` semantics: a batch expires when at least
    ``days + 1`` whole days have passed since it landed.
    """
    per_batch = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    age = F.lit(as_of).cast("timestamp_ntz") - batch_time()
    expired = age >= F.expr(f"INTERVAL {days + 1} DAYS")
    return per_batch.select("batch_id", batch_time().alias("batch_time"), "n_rows", expired.alias("expired"))


def expire_raw_batches(spark: SparkSession, table_path: str, log_path: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Delete the expired batch partitions of a raw table partitioned by ``batch_id``.

    The decision per batch is computed from the table itself and added to the
    log at ``log_path`` before anything is deleted, so it can be read when the
    files are gone; each run is a partition (``run``) of the log.  Only the
    folders of expired batches are removed: kept batches' files are left
    exactly as they were.  Returns this run's decisions.
    """
    run = f"{log_path}/run={as_of:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    retention_plan(spark.read.parquet(table_path), as_of, days).write.parquet(run)
    plan = spark.read.parquet(run)
    # Only the names of the expired partitions come back: folders are removed by the filesystem client.
    expired = [r["batch_id"] for r in plan.where("expired").select("batch_id").collect()]
    delete_partitions(spark, table_path, "batch_id", expired)
    return plan


# Column order of each source's landed CSV files.
CSV_ORDER = {
    "Avito": ["id_annonce", "url", "source", "date_scraping", "titre", "prix", "ville", "surface_m2",
              "nb_chambres", "nb_salles_bain", "etage", "description", "type_bien", *FLAGS],
    "Mubawab": ["id_annonce", "url", "source", "date_scraping", "titre", "prix", "ville", "surface_m2",
                "nb_chambres", "nb_salles_bain", "etage", "type_bien", "description", *FLAGS],
}


def write_landed_csv(raw: DataFrame, path: str) -> list[str]:
    """Write raw rows as landed CSV: UTF-8 with a byte-order mark and a header.

    One folder per source (``source=<name>``), inside it one file set per
    landed cycle (``batch=<id>``), with each source's own column order;
    sources without one of their own take the first.  The byte-order mark is
    written as the first character of the header.  Returns the folders.
    """
    folders = []
    for (source,) in raw.select("source").distinct().collect():  # one for each scraped site
        cols = ["row_id", "batch_id", "landed_at", *CSV_ORDER.get(source, CSV_ORDER["Avito"])]
        rows = raw.where(F.col("source").eqNullSafe(source)).select(*cols)
        folders.append(f"{path}/source={quote(source or '', safe='')}")
        rows = rows.withColumn("batch", F.col("batch_id")).withColumnRenamed("row_id", "\ufeffrow_id")
        (rows.repartition("batch").write.mode("overwrite").partitionBy("batch")
         .option("header", True).option("encoding", "UTF-8").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(folders[-1]))
    return folders


def read_landed_csv(spark: SparkSession, paths, quarantine: str | None = None):
    """Read landed CSV batches by header name into the typed raw schema.

    Each path is one source's file set; its header names the columns, so the
    sources' different orders bind correctly.  Every field is read as text, a
    leading byte-order mark is dropped from the first header name, and values
    are then converted with ``try_cast``.  A record with too few or too many
    fields, or with a value that its column can't hold, is left out.  Such
    records keep their text, go to ``quarantine`` if it is given, and carry
    the whole line as ``record`` when its fields don't match the header.
    Returns (rows, quarantined records).
    """
    text = None
    for path in ([paths] if isinstance(paths, str) else paths):
        # The parser only compares a record's length with the header's when it reads all columns.
        reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                  .option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("columnPruning", False)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        names = [c.lstrip("\ufeff") for c in reader.csv(path).columns if c != "batch"]
        schema = ", ".join(f"`{c}` string" for c in [*names, "record"])
        part = reader.schema(schema).option("columnNameOfCorruptRecord", "record").csv(path).select(*names, "record")
        text = part if text is None else text.unionByName(part, allowMissingColumns=True)
    bad = F.col("record").isNotNull()
    casts = []
    for name, dtype in RAW_FIELDS:
        if name == "landed_at":
            continue
        if name not in text.columns:
            casts.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = F.when(F.col(name) != "", F.col(name))
        if dtype.simpleString() == "string":
            casts.append(src.alias(name))
        else:
            typed = src.try_cast(dtype)
            bad = bad | (src.isNotNull() & typed.isNull())
            casts.append(typed.alias(name))
    tagged = text.withColumn("_bad", bad)
    rejected = tagged.where("_bad").drop("_bad")
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    return tagged.where("not _bad").select(*casts), rejected
