"""Avro container files of wire records.

Each entity's wire records are written with a fixed, non-nullable Avro schema whose field names,
order and types are the wire's; epoch-millisecond ``creationTime`` is an Avro ``long``. Reading
uses the same schema, so files from elsewhere must match it.

Spark's Avro source is addressed by its class name, which works whether or not the short
``avro`` alias is registered on the cluster.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import Entity
from townsquare.functions.time import from_millis, millis

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
WIRE_NAMESPACE = "townsquare.wire"

_AVRO_TYPES = {T.StringType(): "string", T.LongType(): "long", T.BooleanType(): "boolean"}

log = logging.getLogger(__name__)


def avro_schema(entity: Entity) -> str:
    """The entity's wire record as an Avro schema (JSON text); no field may be null."""
    return json.dumps(
        {
            "type": "record",
            "name": entity.name.capitalize(),
            "namespace": WIRE_NAMESPACE,
            "fields": [{"name": f.name, "type": _AVRO_TYPES[f.dataType]} for f in entity.wire.fields],
        }
    )


def wire_from_stored(stored: DataFrame, entity: Entity) -> DataFrame:
    """Stored rows as wire records: wire names and order, creation time in epoch milliseconds.

    Fields the stored shape lacks take their defaults: a stored message is not ``deleted``.
    """
    to_stored = {wire: col for col, wire in entity.stored_from_wire}
    cols = []
    for f in entity.wire_fields:
        if f == "creationTime":
            cols.append(millis(F.col("creation_time")).alias(f))
        elif f == "deleted":
            cols.append(F.lit(False).alias(f))
        else:
            cols.append(F.col(to_stored[f]).alias(f))
    return stored.select(*cols)


def stored_from_wire(wire: DataFrame, entity: Entity) -> DataFrame:
    """Wire records in the stored shape; the message ``deleted`` flag is dropped."""
    mapping = dict(entity.stored_from_wire)
    cols = [
        from_millis(F.col("creationTime")).alias(c) if c == "creation_time" else F.col(mapping[c]).alias(c)
        for c in entity.stored_columns
    ]
    return wire.select(*cols)


def complete(entity: Entity) -> Column:
    """True when no wire field of the row is null (only such rows fit the wire schema)."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in entity.wire_fields])


def write_wire(wire: DataFrame, entity: Entity, path: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write complete wire records as Avro; rows with a null field are left out and counted.

    Returns ``{"written": n, "left_out": m}`` and logs the left-out count when it is not zero.
    """
    counts = wire.agg(
        F.count_if(complete(entity)).alias("written"), F.count_if(~complete(entity)).alias("left_out")
    ).first()
    report = {"written": int(counts["written"] or 0), "left_out": int(counts["left_out"] or 0)}
    if report["left_out"]:
        log.warning("%s: %d rows with a null value left out of the Avro files", entity.name, report["left_out"])
    (
        wire.where(complete(entity))
        .select(*entity.wire_fields)
        .write.mode(mode)
        .format(AVRO_FORMAT)
        .option("avroSchema", avro_schema(entity))
        .save(path)
    )
    return report


def read_wire(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Wire records from Avro files written with the entity's wire schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema(entity)).load(path)


def export_stored(stored: DataFrame, entity: Entity, path: str) -> dict[str, int]:
    """Write a stored table as Avro wire records (see ``write_wire``)."""
    return write_wire(wire_from_stored(stored, entity), entity, path)


def import_stored(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Load Avro wire records of an entity into its stored shape."""
    return stored_from_wire(read_wire(spark, path, entity), entity)
