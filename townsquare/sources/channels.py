"""Lasting topics that jobs publish to and follow, over any connector that Spark can write and stream from.

A message has a ``topic``, the record's ``key`` (email for users, else id) and a ``value``: JSON text with the
``source`` (which numbering its ``seq`` belongs to), ``seq`` and the wire ``record``. These are the columns of
Spark's message-broker connector, and a folder of files holds the same ones::

    Channels("parquet", {"path": "/data/topics"})                   # also json or orc
    Channels("kafka", {"kafka.bootstrap.servers": "broker:9092"})   # with Spark's Kafka package installed

Delivery is at least once: a job that stops while it publishes does so again when it is rerun. Source and seq tell
repeated messages apart, and whoever follows a topic drops them. Messages of one key are published in order of
seq by one task, so followers see them in that order however files or broker partitions are cut.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.sources import fs

MESSAGE_SCHEMA = "key string, value string"
ENVELOPE = "source string, seq long, record string"


@dataclass(frozen=True)
class Channels:
    """All topics of one connector: its Spark format and the options for reading and writing."""

    format: str
    options: Mapping[str, str]
    #: Further options for reading only, such as ``startingOffsets``.
    read_options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, source: str) -> None:
        """Publish rows of ``topic``, ``key``, ``seq`` and ``record`` (JSON text of a wire record)."""
        start = F.lit(f'{{"source":{json.dumps(source)},"seq":')
        value = F.concat(start, F.col("seq").cast("string"), F.lit(',"record":'), F.col("record"), F.lit("}"))
        dealt = records.repartition("topic", "key").sortWithinPartitions("topic", "seq")
        writer = dealt.select("key", value.alias("value"), "topic").write.format(self.format).options(**self.options)
        if "path" in self.options:
            writer = writer.partitionBy("topic")
        writer.mode("append").save()

    def _follow_folder(self, spark: SparkSession, topic: str) -> DataFrame:
        folder = f"{self.options['path'].rstrip('/')}/topic={topic}"
        fs.mkdirs(spark, folder)  # nothing may have been published yet
        options = {name: value for name, value in self.options.items() if name != "path"}
        reader = spark.readStream.format(self.format).schema(MESSAGE_SCHEMA).options(**options).options(**self.read_options)
        return reader.load(folder).withColumn("topic", F.lit(topic))

    def follow(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """A stream of the topics' messages from the earliest one on: topic, key, source, seq and record."""
        if "path" in self.options:
            messages = reduce(DataFrame.unionByName, [self._follow_folder(spark, topic) for topic in topics])
        else:
            reader = spark.readStream.format(self.format).options(**self.options)
            reader = reader.option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
            messages = reader.options(**self.read_options).load()
        envelope = F.from_json(F.col("value").cast("string"), ENVELOPE)
        return messages.select("topic", F.col("key").cast("string").alias("key"), envelope.alias("_m")).select("topic", "key", "_m.*")
