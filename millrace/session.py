"""Session construction and the shared working folder.

Jobs that write intermediate or output folders put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables and checkpoints survive the loss of any one
machine. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "millrace",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for small local runs: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a private folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder would not survive executor loss.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext._jsc.sc().conf().get(_CHECKPOINT_KEY, "") or None
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="millrace-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path pattern and were written to the end, in name order.

    Spark marks a folder last of all, so one whose writing was cut short is not listed.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(mark.getPath().getParent()) for mark in found or [])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    For a small aggregate (word counts, per-user counts) that feeds two
    branches of one plan: adaptive execution may submit both branches' stages
    together, and then neither reuses the other, so the expensive input is
    read and aggregated twice. Materialized, it is computed exactly once. The
    checkpoint also cuts the lineage, so a lost executor never recomputes
    what came before it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
