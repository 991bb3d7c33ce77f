"""From topic records to the reading fact, in a stream or in one batch.

The same decoding, stamping and region rules serve the live stream and a
batch replay of the topic; only the ``created_at`` source differs (the
micro-batch's processing clock, or the producer's poll time).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedwatch.functions.regions import phone_region
from bedwatch.functions.time import LOCAL_TZ, instant_to_local
from bedwatch.sources.conform import READING_LIMITS, enforce_limits
from bedwatch.sources.messages import TOPIC_SCHEMA, decode

FACT_COLUMNS = (
    "partition", "offset", "hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn",
    "hvangioayn", "hvventiayn", "notice_msg", "duty_tel", "data_type", "created_at", "region",
)


def to_readings(decoded: DataFrame, created_at: Column) -> DataFrame:
    """Decoded records to fact rows: ``created_at`` replaced, phone region added."""
    return (
        decoded.withColumn("created_at", created_at)
        .withColumn("region", phone_region(F.col("duty_tel")))
        .select(*FACT_COLUMNS)
    )


# --- the ingest stream --------------------------------------------------------------

TRIGGER_SECONDS = 30
# Folder, inside the fact, of per-batch row counts; its leading underscore keeps it out of fact reads.
BATCH_LOG = "_batches"


def file_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Topic records landed as Parquet (same columns as a Kafka source), read as a stream.

    ``path`` is a folder of Parquet files, or one Parquet file; a file stream
    source watches folders, so a single file is watched through its folder
    with a file-name filter. ``partitions`` is the least number of tasks that
    should decode a batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clean = path.rstrip("/")
    parent, _, name = clean.rpartition("/")
    landed = spark.read.schema(TOPIC_SCHEMA).parquet(clean)
    files = landed.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        stream = reader.option("pathGlobFilter", name).parquet(parent or "/")
    else:
        stream = reader.parquet(clean)
    # Decoding is CPU-bound; records are dealt out only when the files give fewer splits than that.
    return stream.repartition(partitions) if partitions and landed.rdd.getNumPartitions() < partitions else stream


def kafka_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = "er-realtime",
    starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic read from Kafka; a bounded ``maxOffsetsPerTrigger`` keeps batches in memory."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        # Split offset ranges so that decoding uses every core, without a shuffle.
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def ingest_rows(records: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Decoded, stamped fact rows of a stream (or batch) of topic records.

    ``current_timestamp()`` is fixed per micro-batch and recorded in the
    offset log, so a replayed batch gets the same ``created_at`` again.
    """
    return to_readings(decode(records), created_at=instant_to_local(F.current_timestamp(), tz))


def run_id(checkpoint: str) -> str:
    """Identity of one checkpoint: batch numbers restart with a new checkpoint, the run id does not repeat."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _batch_path(root: str, checkpoint: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/run={run_id(checkpoint)}/batch={batch_id:012d}"


def start_ingest(
    rows: DataFrame,
    fact_path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
    limits: dict[str, int] | None = READING_LIMITS,
) -> StreamingQuery:
    """Append every non-empty micro-batch to the fact, exactly once.

    Each batch is written to its own folder with overwrite: a batch replayed
    after a failure (same checkpoint, same batch id) replaces its earlier,
    possibly partial, output instead of adding to it. Empty batches are
    skipped. Text longer than the fact's declared limits fails the batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, fact_path, checkpoint, batch_id, limits)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def append_batch(
    batch: DataFrame, fact_path: str, checkpoint: str, batch_id: int, limits: dict[str, int] | None = READING_LIMITS
) -> None:
    """Append one micro-batch to the fact: skipped when empty, replaced when replayed.

    The emptiness check reads at most one row, so the batch is not cached.
    """
    if batch.isEmpty():
        return
    out = enforce_limits(batch, limits, "er_realtime", "offset" if "offset" in batch.columns else None) if limits else batch
    seen = Observation(f"batch_{batch_id}")
    out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        _batch_path(fact_path, checkpoint, batch_id)
    )
    # One row per written batch, counted during the write; replays overwrite their own row.
    log = batch.sparkSession.createDataFrame(
        [(run_id(checkpoint), batch_id, seen.get["rows"])], "run string, batch_id long, rows long"
    ).withColumn("written_at", F.current_timestamp())
    log.coalesce(1).write.mode("overwrite").parquet(_batch_path(f"{fact_path.rstrip('/')}/{BATCH_LOG}", checkpoint, batch_id))


def read_batch_log(spark: SparkSession, fact_path: str) -> DataFrame:
    """Rows appended per micro-batch (empty batches are skipped and not logged)."""
    return spark.read.parquet(f"{fact_path.rstrip('/')}/{BATCH_LOG}").select("run", "batch_id", "rows", "written_at")


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact written by :func:`start_ingest` (all runs and batches)."""
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)
