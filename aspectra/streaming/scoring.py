"""Stream scoring: messages in, predictions and rejects out, exactly once per message.

Each micro-batch is handled in ``foreachBatch``: decode, score valid reviews
with the model version chosen for that batch, and write predictions and
rejects into folders named by the batch id.  A folder appears when all of its
rows are written and never changes again: a replayed batch (after a failure or
restart) only adds what is missing.  So together with the checkpoint every
message lands exactly once, and readers never see part of a batch.  Errors are
raised, never swallowed, so a failed batch is retried instead of skipped.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectra.config import ASPECTS
from aspectra.operators.model import LinearModel
from aspectra.operators.partitioning import spread
from aspectra.operators.scoring import with_codes
from aspectra.sources.messages import with_decoded
from aspectra.sources.publish import publish
from aspectra.sources.tables import stream_path

# Row keys: (partition, offset) packed into one BIGINT; offsets stay below 2^40.
OFFSET_BITS = 40

PREDICTION_COLUMNS = ["partition", "offset", "review", *[f"pred_{a}" for a in ASPECTS], "model_version",
                      "processed_at", "id"]


def message_key(partition, offset):
    return F.shiftleft(partition.cast("long"), OFFSET_BITS) + offset


def kafka_messages(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None,
                   starting: str = "earliest", fail_on_data_loss: bool = True) -> DataFrame:
    """The review topic as a stream (needs Spark's Kafka connector on the cluster)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


# The columns a message file must carry, as a topic delivers them; the stream
# reads them with this schema instead of inferring one from the files.
MESSAGE_FILE_SCHEMA = "partition INT, offset BIGINT, key BINARY, value BINARY"


def file_messages(spark: SparkSession, folder: str, max_files: int | None = None, extra: str = "") -> DataFrame:
    """Message files laid out like a topic (partition, offset, key, value) as a stream.

    ``extra`` names further columns to read, in DDL form (for example
    ``"review_id BIGINT"``).  The schema is explicit, so starting the stream
    lists no files and reads no footers on the driver."""
    reader = spark.readStream.schema(MESSAGE_FILE_SCHEMA + (f", {extra}" if extra else ""))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(folder))


class VersionChooser:
    """Plans each micro-batch: the model version to score it with and its clock.

    The plan is stored under the batch id before any output is written, so a
    replayed batch (after a failure or restart) is scored by the same version
    and stamped with the same processing time, and finds what it has already
    written in the same date folder."""

    def __init__(self, spark: SparkSession, state_dir: str, choose: Callable[[], str],
                 load: Callable[[str], LinearModel]):
        self.spark, self.path, self.choose, self.load = spark, os.path.join(state_dir, "batch_versions"), choose, load
        self._models: dict[str, LinearModel] = {}

    def plan_for(self, batch_id: int, stream: str = "main") -> tuple[str, str]:
        """(version, processing time as 'yyyy-MM-dd HH:mm:ss.ffffff' UTC) of a stream's batch."""
        folder = os.path.join(self.path, f"stream={stream}", f"batch_id={batch_id}")
        try:
            row = self.spark.read.parquet(folder).first()
            if row is not None:
                return row["version"], row["processed_at"]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        version = self.choose()
        clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
        self.spark.createDataFrame([(version, clock)], "version string, processed_at string").write.mode(
            "overwrite").parquet(folder)
        return version, clock

    def model(self, version: str) -> LinearModel:
        if version not in self._models:
            self._models = {version: self.load(version)}
        return self._models[version]


def scoring_batch(batch: DataFrame, batch_id: int, chooser: VersionChooser, out_dir: str,
                  passthrough: tuple[str, ...] = (), after_predictions: Callable | None = None,
                  stream: str = "main") -> None:
    """Score one micro-batch and write its predictions and rejects (replay-safe).

    Streams that write to one folder need different ``stream`` names."""
    batch = spread(batch)
    # Predictions and rejects both come from the decoded batch: keep it for the
    # second write instead of reading and parsing the batch again.  Lost blocks
    # are recomputed from the batch's fixed input range.
    decoded = with_decoded(batch.select("partition", "offset", "value", *passthrough)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        _write_batch(decoded, batch_id, chooser, out_dir, passthrough, after_predictions, stream)
    finally:
        decoded.unpersist()


def _write_batch(decoded: DataFrame, batch_id: int, chooser: VersionChooser, out_dir: str,
                 passthrough: tuple[str, ...], after_predictions: Callable | None, stream: str) -> None:
    version, clock = chooser.plan_for(batch_id, stream)
    model = chooser.model(version)
    folder = batch_folder(clock, stream, batch_id)
    valid = decoded.where(F.col("review").isNotNull())
    scored = with_codes(valid, model)
    preds = scored.select(
        F.col("partition").cast("int"), F.col("offset").cast("long"), "review",
        *[F.get("codes", i).alias(f"pred_{a}") for i, a in enumerate(ASPECTS)],
        F.lit(version).alias("model_version"), F.lit(clock).cast("timestamp_ntz").alias("processed_at"),
        message_key(F.col("partition"), F.col("offset")).alias("id"), *passthrough)
    publish(preds, os.path.join(out_dir, "predictions"), folder)
    if after_predictions is not None:
        after_predictions(batch_id)
    rejects = decoded.where(F.col("reason").isNotNull()).select(
        F.col("partition").cast("int"), F.col("offset").cast("long"),
        F.col("value").cast("string").alias("value"), "reason")
    publish(rejects, os.path.join(out_dir, "rejects"), folder)


def stream_name(checkpoint: str) -> str:
    """The name under which the stream with this checkpoint writes."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def batch_folder(clock: str, stream: str, batch_id: int) -> str:
    """Where a batch's rows lie: all of them share its clock, so they are in one date folder."""
    return f"day={clock[:10]}/stream={stream}/batch_id={batch_id}"


def start_stream_scoring(messages: DataFrame, chooser: VersionChooser, out_dir: str, checkpoint: str,
                         available_now: bool = True, interval: str = "10 seconds",
                         passthrough: tuple[str, ...] = (), after_predictions: Callable | None = None,
                         ) -> StreamingQuery:
    """Start the scoring stream; predictions and rejects go under ``out_dir``.

    The checkpoint's path names the stream, so several streams can share ``out_dir``."""
    stream = stream_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scoring_batch(batch, batch_id, chooser, out_dir, passthrough, after_predictions, stream)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_predictions(spark: SparkSession, out_dir: str, keep_partitions: bool = False) -> DataFrame:
    """The predictions table; ``day``, ``stream`` and ``batch_id`` are its folder partitions."""
    df = spark.read.parquet(os.path.join(out_dir, "predictions"))
    return df if keep_partitions else df.drop("day", "stream", "batch_id")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects")).drop("day", "stream", "batch_id")
