"""A Spark session configured for these jobs.

The settings are the ones the jobs are designed around: adaptive execution
(runtime coalescing of small shuffle partitions, splitting of skewed join
partitions, conversion to broadcast joins from measured sizes), UTC as the
session zone, and a RocksDB state store so streaming state can exceed memory.
The shuffle partition count is a starting point that adaptive execution
coalesces; size it so that a partition holds roughly 128 MiB at full volume.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of input."""
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(app_name: str = "bedwatch", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """``SparkSession`` with :data:`RECOMMENDED_CONF` (and ``extra``) applied.

    ``spark.checkpoint.dir`` is left to the cluster's configuration: jobs
    write their outputs there, so it must name storage every executor reaches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
