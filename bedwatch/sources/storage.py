"""Durable storage for job outputs.

Everything a job writes goes under the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir`` (read from the session), so executors on
any host can read it back and a lost executor never takes data with it.

Two layouts are used:

* Versioned tables (the hospital directory): each write goes to a new
  version folder and is published last by appending a row to the table's
  publication log. Readers take the latest published version, so the version
  being read is never overwritten.
* Partitioned marts (hourly statistics, the reading fact): dynamic partition
  overwrite, so a rerun or a replayed micro-batch replaces its partitions
  instead of adding rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_ROOT = "bedwatch"
_LOG = "_published"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``<spark.checkpoint.dir>/bedwatch``."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return f"{folder.rstrip('/')}/{_ROOT}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Write ``df`` replacing only the partitions it contains (idempotent reruns)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


class VersionedTable:
    """A table written as immutable versions and published by a log append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> str:
        return f"{self.path}/{_LOG}"

    def latest_version(self) -> str | None:
        try:
            log = self.spark.read.parquet(self._log())
        except Exception:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def read(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def version_path(self, version: str) -> str:
        return f"{self.path}/v={version}"

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version, then publish it; returns the version id."""
        return self.publish_counted(df)[0]

    def publish_counted(self, df: DataFrame) -> tuple[str, int]:
        """Like :meth:`publish`, also returning the number of rows written, observed
        during the write itself (no second pass over the data)."""
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:6]
        seen = Observation(f"rows_{version}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(self.version_path(version))
        entry = self.spark.createDataFrame(
            [(version, _dt.datetime.now(_dt.timezone.utc))], "version string, published_at timestamp"
        )
        entry.coalesce(1).write.mode("append").parquet(self._log())
        return version, seen.get["rows"]


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append ``df`` to a database table over JDBC in batched inserts (at least once:
    a replayed micro-batch appends again, so prefer the Parquet sinks where
    exactly-once matters). Credentials come from ``properties`` and are never logged."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
