"""Spark session and shared-folder helpers."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables written by ``materialize`` in this process, by path.
_scratch: dict[str, SparkSession] = {}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "darna") -> SparkSession:
    """Return the active session, or build one with settings this library relies on.

    ANSI mode stays on (the library uses ``try_*`` functions where input may be
    dirty); timestamps are zone-less, so the session zone is pinned to UTC.
    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let Spark hand Python workers about ``size`` bytes of rows at a time.

    By default it counts rows only, and some thousand whole texts at once are
    much for workers that share an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a private folder
    is created and registered as the context's checkpoint folder.  On a
    cluster the setting is required, because a machine-local folder would not
    be visible to the executors.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="darna-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run of a job, under the shared folder; the first write creates it."""
    return f"{shared_dir(spark)}/darna-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table in a fresh folder of the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and, unlike ``checkpoint()``, computes the input
    only once.  The table lives until ``release`` is called on it or the
    program ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    if not _scratch:
        atexit.register(_remove_scratch)
    _scratch[path] = spark
    df.write.partitionBy(*partition_by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._scratch_path = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` returned, once no later step reads them.

    Spark drops the shuffle files of finished steps when the JVM of its driver
    collects garbage, which can take long on its own; so this asks for it.
    """
    for table in tables:
        path = getattr(table, "_scratch_path", None)
        if path in _scratch:
            _delete(_scratch.pop(path), path)
            table.sparkSession.sparkContext._jvm.System.gc()


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _remove_scratch() -> None:
    """At the end of the program: what is left of the tables that this process wrote."""
    while _scratch:
        path, spark = _scratch.popitem()
        if spark.sparkContext._jsc is None:  # already stopped; the cluster's own clean-up applies
            return
        _delete(spark, path)
