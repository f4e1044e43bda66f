"""A stored table with one row per key, the newest version of each.

Rows lie in hash buckets of their key. A version of the table is a small file that
names the folder of every bucket; it is written last, so readers see the whole old
version or the whole new one. A merge compares the keys of incoming rows with the
stored ones and writes new files only for buckets in which something changes.
Files of older versions stay, so a reader that has started can finish.

One job at a time may merge into a table: a second one would find its version
number taken and fail.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.keyed import latest_versions
from millrace.session import materialize, written_folders

_BUCKET = "_bucket"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(folder.rsplit("=", 1)[1]) for folder in written_folders(spark, f"{path}/versions/version=*"))


def _bucket_folders(spark: SparkSession, path: str, version: int) -> tuple[StructType, dict[int, str | None]]:
    """The table's columns, and the folder of every bucket, null for empty ones."""
    rows = spark.read.schema("bucket int, folder string, columns string").json(f"{path}/versions/version={version}").collect()
    return StructType.fromJson(json.loads(rows[0].columns)), {row.bucket: row.folder for row in rows}


def _read_buckets(spark: SparkSession, path: str, columns: StructType, folders: Iterable[str | None]) -> DataFrame:
    held = [f"{path}/{folder}" for folder in folders if folder]
    return spark.read.schema(columns).parquet(*held) if held else spark.createDataFrame([], columns)


def _publish(spark: SparkSession, path: str, version: int, columns: StructType, folders: dict[int, str | None]) -> None:
    """Make ``version`` the latest one: a single file, so it is there as a whole or not at all."""
    rows = [(bucket, folder, columns.json()) for bucket, folder in folders.items()]
    listed = spark.createDataFrame(rows, "bucket int, folder string, columns string")
    listed.coalesce(1).write.json(f"{path}/versions/version={version}")


def read_keyed_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path``, in its latest version or an earlier one."""
    versions = _versions(spark, path)
    if not versions or version is not None and version not in versions:
        raise FileNotFoundError(f"no table version {version or ''} at {path}")
    columns, folders = _bucket_folders(spark, path, versions[-1] if version is None else version)
    return _read_buckets(spark, path, columns, folders.values())


def merge_latest(rows: DataFrame, path: str, key: str, version: str, buckets: int = 64) -> int:
    """Merge ``rows`` into the table at ``path``, creating it if need be; returns its version number.

    Of several rows of a key the one with the greatest ``version`` column counts. It
    replaces the stored row only if it is newer, so merging the same or older rows again
    changes no file and keeps the version number. Null keys are one key, and a null
    version is older than any other. ``buckets`` counts for a new table only.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    versions = _versions(spark, path)
    number = versions[-1] if versions else 0
    columns, stored_folders = _bucket_folders(spark, path, number) if versions else (rows.schema, {})
    # Every bucket is listed from the first version on, so the list tells their number.
    buckets = len(stored_folders) or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    incoming = latest_versions(rows, key, version).withColumn(_BUCKET, bucket)
    if versions:
        stored = _read_buckets(spark, path, columns, stored_folders.values())
        known = stored.select(F.col(key).alias("_key"), F.col(version).alias("_version"), F.lit(True).alias("_known"))
        newer = F.col("_known").isNull() | (F.col(version) > F.col("_version")) | (F.col(version).isNotNull() & F.col("_version").isNull())
        incoming = incoming.join(known, F.col(key).eqNullSafe(F.col("_key")), "left").where(newer).drop("_key", "_version", "_known")
    changes = materialize(incoming)
    touched = {row[0] for row in changes.select(_BUCKET).distinct().collect()}
    if versions and not touched:
        return number

    held = _read_buckets(spark, path, columns, (stored_folders.get(place) for place in touched))
    replaced = changes.select(F.col(key).alias("_key"))
    kept = held.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    merged = kept.withColumn(_BUCKET, bucket).unionByName(changes)
    merge = f"merge-{uuid.uuid4().hex[:12]}"
    merged.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/{merge}")
    folders = {place: f"{merge}/{_BUCKET}={place}" if place in touched else stored_folders.get(place) for place in range(buckets)}
    _publish(spark, path, number + 1, columns, folders)
    return number + 1
