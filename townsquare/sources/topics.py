"""Topics as folders: publishing wire records, and subscribing to an inbound table as a stream.

A topic sink is one folder per topic under a sink root, holding Avro container files of the
topic's wire records; records carry no key. In production the same records would go to a message
broker; the shape of what is published is the same.

An inbound table (one row per record received, ordered by ``arrival_seq``) is read as a stream
with Structured Streaming's file source, so a checkpoint folder remembers which files were
consumed and a restart resumes after them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import INBOUND_COLUMN, Entity
from townsquare.sources import avro, fs

# Marks a completed micro-batch attempt (and the micro-batch) of a streaming publisher.
PUBLISHED = "_PUBLISHED"


def topic_folder(sink_root: str, topic: str) -> str:
    return f"{sink_root.rstrip('/')}/{topic}"


def publish(records: DataFrame, entity: Entity, sink_root: str, topic: str | None = None) -> dict[str, int]:
    """Append wire records to a topic folder; records that do not fit the wire schema are dropped.

    A record fits when it is present and none of its fields is null. The count of dropped records
    is logged and returned with the count written.
    """
    target = topic_folder(sink_root, topic or entity.name)
    return avro.write_wire(records, entity, target, mode="append")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Structured Streaming keeps in a checkpoint, the same after every restart."""
    return json.loads(fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def publish_stream(records: DataFrame, entity: Entity, sink_root: str, checkpoint: str, topic: str | None = None):
    """Publish a stream of wire records to a topic folder; returns the running streaming query.

    Each micro-batch is written to its own folder, named by the stream and the batch, and a replayed batch whose folder
    is already complete is skipped, so every record is published once.
    """
    target = topic_folder(sink_root, topic or entity.name)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target}/batch={stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        if fs.exists(batch.sparkSession, f"{folder}/{PUBLISHED}"):
            return
        attempt = f"{folder}/attempt={uuid.uuid4().hex[:12]}"
        avro.write_wire(batch, entity, attempt)
        fs.touch(batch.sparkSession, f"{attempt}/{PUBLISHED}")
        fs.touch(batch.sparkSession, f"{folder}/{PUBLISHED}")

    return records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).start()


def read_published(spark: SparkSession, sink_root: str, entity: Entity, topic: str | None = None) -> DataFrame:
    """Records a streaming publisher wrote: one completed attempt per micro-batch."""
    target = topic_folder(sink_root, topic or entity.name)
    paths = []
    for batch_folder, directory in fs.children(spark, target):
        if not directory or not fs.exists(spark, f"{batch_folder}/{PUBLISHED}"):
            continue
        attempts = sorted(c for c, d in fs.children(spark, batch_folder) if d and fs.exists(spark, f"{c}/{PUBLISHED}"))
        paths.extend(attempts[:1])
    if not paths:
        return spark.createDataFrame([], entity.wire)
    return spark.read.format(avro.AVRO_FORMAT).option("avroSchema", avro.avro_schema(entity)).load(paths)


def inbound_records(inbound: DataFrame, entity: Entity) -> DataFrame:
    """The entity's record column of inbound rows, flattened to wire fields (null when absent)."""
    record = F.col(INBOUND_COLUMN[entity.name])
    return inbound.select(*[record[f].alias(f) for f in entity.wire_fields])


def read_topic(spark: SparkSession, sink_root: str, entity: Entity, topic: str | None = None) -> DataFrame:
    return avro.read_wire(spark, topic_folder(sink_root, topic or entity.name), entity)


def table_stream(
    spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream: a folder of files, or a single ``<name>.parquet`` file.

    A single-file table is read from its folder with a file-name filter, as the file source only
    watches folders.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = location
    if not fs.is_dir(spark, location):
        path = location if fs.exists(spark, location) else location + ".parquet"
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
