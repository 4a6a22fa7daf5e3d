"""Session helpers: a session for local runs, and the shared work folder of a cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "loanbook", cores: str | int = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local session that names none uses its warehouse folder instead. On a cluster the setting is
    required, since a folder of one machine would lose checkpoints to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_loanbook_checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage and fixes the rows, so that several later passes see the same table
    and a lost executor costs only the tasks it ran. Each pass reads only the columns it needs.
    The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    fs, made = _file_system(spark, path)
    fs.deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern such as ``/folder/part=*/_SUCCESS``, on Spark's file system for it."""
    fs, hpath = _file_system(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(hpath) or []]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself created in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
