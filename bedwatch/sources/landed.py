"""Reading the landed tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers select only the columns a job needs, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

API_RESPONSES = "api_responses"
TOPIC_RECORDS = "er_messages"
READINGS = "er_realtime"
HOSPITALS = "er_hospitals"
ROLLUP_RUNS = "rollup_runs"

# Endpoints of the public emergency-care API whose responses are landed.
BEDS_ENDPOINT = "getEmrrmRltmUsefulSckbdInfoInqire"
NOTICES_ENDPOINT = "getEmrrmSrsillDissMsgInqire"
DIRECTORY_ENDPOINT = "getEgytBassInfoInqire"

READING_COLUMNS = (
    "id", "hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn", "hvangioayn",
    "hvventiayn", "notice_msg", "data_type", "created_at", "duty_tel", "region",
)
READING_TYPES = {
    "id": "bigint", "hpid": "string", "hpname": "string", "hvec": "int", "hvoc": "int", "hvgc": "int",
    "hvctayn": "string", "hvmriayn": "string", "hvangioayn": "string", "hvventiayn": "string",
    "notice_msg": "string", "data_type": "string", "created_at": "timestamp_ntz", "duty_tel": "string",
    "region": "string",
}
HOSPITAL_COLUMNS = (
    "hpid", "hpname", "duty_addr", "duty_tel", "duty_eryn", "wgs84_lat", "wgs84_lon", "hpbdn",
    "mk_stroke", "mk_cardiac", "mk_trauma", "mk_pediatric", "region", "updated_at",
)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Parsing XML and JSON is CPU-bound and a landed file with one row group is
    read by one task. Large inputs already have many splits and are returned
    unchanged, so no shuffle is added where the scan is parallel by itself.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Landed:
    """The tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def readings(self) -> DataFrame:
        return self.table(READINGS)

    def readings_declared(self) -> DataFrame:
        """The fact in its declared column order and types."""
        return self.table(READINGS).select(
            *[F.col(c).cast(t).alias(c) for c, t in READING_TYPES.items()]
        )

    def hospitals(self) -> DataFrame:
        return self.table(HOSPITALS)

    def responses(self) -> DataFrame:
        """Landed responses, spread over the cluster for parsing."""
        return spread(self.table(API_RESPONSES))

    def topic(self) -> DataFrame:
        """Topic records, spread over the cluster for decoding."""
        return spread(self.table(TOPIC_RECORDS))

    def runs(self) -> DataFrame:
        return self.table(ROLLUP_RUNS)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
