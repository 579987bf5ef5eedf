"""Insert-if-absent of inbound events, and their verification and confirmation.

Inbound rows carry one wire record each, in the struct column named by their topic. The rules:

* **Validation.** A row is rejected - ``unknown_topic``, ``missing_record``, ``null_field`` or
  ``ambiguous_record``, checked in that order - when its topic is not an entity, its record is
  missing, any field of the record is null, or another entity's record is set as well.
* **Insert if absent.** For every key (email for users, else id, compared exactly) the record that
  arrived first is stored, unless the live table already holds the key. Later records with the key,
  equal or conflicting, store nothing. Creation time plays no part and the archive is not read.
* **Verification.** A record is confirmed when the live table after the inserts holds a row with
  its key that equals it on every stored column (a message's ``deleted`` flag is not stored and
  not compared; a null never equals anything). Exact repeats of a stored record are confirmed again.

Every step is a join or an aggregation keyed on topic and record key, for all entities at once. Each
key is summarised (its first arrival and its live row), and every record is then compared with its
key's summary in one join, which adaptive execution splits when one key is very frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, INBOUND_COLUMN, INBOUND_SCHEMA, Entity
from townsquare.functions.time import from_millis

UNKNOWN_TOPIC = "unknown_topic"
MISSING_RECORD = "missing_record"
NULL_FIELD = "null_field"
AMBIGUOUS_RECORD = "ambiguous_record"

#: Every stored column of any entity, and those compared in verification: all but the keys.
STORED_TYPES = {f.name: f.dataType for e in ENTITIES for f in e.stored.fields}
COMPARED = [c for c in STORED_TYPES if c not in {e.key for e in ENTITIES}]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def inbound_problem() -> Column:
    """Reason an inbound row cannot be decoded as its topic's wire record; null when it can."""
    topic = F.col("topic")
    per_entity = []
    for e in ENTITIES:
        record = F.col(INBOUND_COLUMN[e.name])
        others = [F.col(INBOUND_COLUMN[o.name]).isNotNull() for o in ENTITIES if o is not e]
        fields_null = _any([record[f].isNull() for f in e.wire_fields])
        per_entity.append(
            F.when(
                topic == e.name,
                F.when(record.isNull(), F.lit(MISSING_RECORD))
                .when(fields_null, F.lit(NULL_FIELD))
                .when(_any(others), F.lit(AMBIGUOUS_RECORD)),
            )
        )
    known = topic.isin(*[e.name for e in ENTITIES])
    return F.when(~known | topic.isNull(), F.lit(UNKNOWN_TOPIC)).otherwise(F.coalesce(*per_entity))


def inbound_key() -> Column:
    """The record key of an inbound row (email for users, else id), null when there is none."""
    topic = F.col("topic")
    return F.coalesce(
        *[F.when(topic == e.name, F.col(INBOUND_COLUMN[e.name])[e.wire_key]) for e in ENTITIES]
    )


def with_problems(inbound: DataFrame) -> DataFrame:
    """Inbound rows with a ``reason`` column (null for valid rows) and their ``key``."""
    return inbound.withColumn("reason", inbound_problem()).withColumn("key", inbound_key())


def rejects(inbound: DataFrame) -> DataFrame:
    """``(arrival_seq, topic, reason)`` of every inbound row that is not a valid record."""
    return with_problems(inbound).where(F.col("reason").isNotNull()).select("arrival_seq", "topic", "reason")


def decoded(inbound: DataFrame, entities: tuple[Entity, ...] = ENTITIES, order: str = "arrival_seq") -> DataFrame:
    """Inbound rows of all entities in one shape, each row read once.

    Columns: ``order``, topic, key, reason (null for valid records), record (the wire record as
    JSON) and the stored columns of every entity, null where an entity has no such column or the
    row is rejected. Valid records of entities not listed are left out.
    """
    judged = with_problems(inbound)
    valid, topic = F.col("reason").isNull(), F.col("topic")

    def of_topic(values: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(valid & (topic == name), value) for name, value in values.items()])

    def stored(e: Entity, column: str) -> Column:
        record = F.col(INBOUND_COLUMN[e.name])
        return from_millis(record["creationTime"]) if column == "creation_time" else record[dict(e.stored_from_wire)[column]]

    columns = {c: {e.name: stored(e, c) for e in ENTITIES if c in e.stored_columns} for c in STORED_TYPES}
    record = {e.name: F.to_json(F.struct(*[F.col(INBOUND_COLUMN[e.name])[f].alias(f) for f in e.wire_fields])) for e in ENTITIES}
    return judged.where(~valid | topic.isin(*[e.name for e in entities])).select(
        order, "topic", "key", "reason", of_topic(record).alias("record"), *[of_topic(v).alias(c) for c, v in columns.items()]
    )


def live_values(lives: dict[Entity, DataFrame]) -> DataFrame:
    """``(topic, key, _live)`` of every live row; ``_live`` holds the compared columns of all entities."""
    frames = []
    for e, live in lives.items():
        values = [(F.col(c) if c in e.stored_columns else F.lit(None).cast(STORED_TYPES[c])).alias(c) for c in COMPARED]
        frames.append(live.select(F.lit(e.name).alias("topic"), F.col(e.key).alias("key"), F.struct(*values).alias("_live")))
    return reduce(DataFrame.unionByName, frames)


def decide(inbound: DataFrame, lives: dict[Entity, DataFrame], order: str = "arrival_seq") -> DataFrame:
    """Insert-if-absent and verification of inbound rows against the live tables before them.

    Returns the rows of ``decoded`` with ``stored`` (the first arrival of a key live lacks) and
    ``confirmed`` (equal to the final live row of its key on every stored column; a null equals
    nothing). ``order`` must be unique. Rows with ``stored`` are the ones to append.

    All entities are decided together, keyed by topic and key. Only the smallest ``order`` of each
    key is aggregated, so a key that arrives millions of times costs one number per task; the values
    of that arrival are then fetched by a join.
    """
    rows = decoded(inbound, tuple(lives), order)
    valid = rows.where("reason IS NULL")
    by_key = ["topic", "key"]
    firsts = valid.groupBy(*by_key).agg(F.min(order).alias("_first_seq"))
    arrived = valid.select(*by_key, F.col(order).alias("_first_seq"), F.struct(*COMPARED).alias("_first")).join(
        firsts, [*by_key, "_first_seq"]
    )
    # The keys that arrived are the small side here, so live tables are scanned but not shuffled.
    in_live = live_values(lives).join(firsts, by_key)
    final = arrived.join(in_live, [*by_key, "_first_seq"], "left").select(
        *by_key, "_first_seq", F.col("_live").isNull().alias("_absent"), F.coalesce("_live", "_first").alias("_final")
    )
    same = [
        F.when(F.col("topic").isin(*[e.name for e in ENTITIES if c in e.stored_columns]), F.col(c) == F.col("_final")[c]).otherwise(True)
        for c in COMPARED
    ]
    accepted = F.col("reason").isNull()
    stored = accepted & F.col("_absent") & (F.col(order) == F.col("_first_seq"))
    confirmed = accepted & reduce(lambda a, b: a & b, same)
    return rows.join(final, by_key, "left").select(
        *rows.columns,
        F.coalesce(stored, F.lit(False)).alias("stored"),
        F.coalesce(confirmed, F.lit(False)).alias("confirmed"),
    )


def confirmations(status: DataFrame) -> DataFrame:
    """``(arrival_seq, topic, key, record)``: each confirmed record on its entity's confirmation topic."""
    topic = F.coalesce(*[F.when(F.col("topic") == e.name, F.lit(e.confirm_topic)) for e in ENTITIES])
    return status.where(F.col("confirmed")).select("arrival_seq", topic.alias("topic"), "key", "record")


def as_inbound(messages: DataFrame) -> DataFrame:
    """Messages of the entities' topics (``topic``, ``seq``, ``record``) as inbound rows; a repeated message counts once."""
    records = [
        F.when(F.col("topic") == field.name.removesuffix("_event"), F.from_json("record", field.dataType)).alias(field.name)
        for field in INBOUND_SCHEMA.fields[3:]
    ]
    arrived_at = F.lit(None).cast("timestamp").alias("arrived_at")
    return messages.dropDuplicates(["seq"]).select(F.col("seq").alias("arrival_seq"), "topic", arrived_at, *records)
