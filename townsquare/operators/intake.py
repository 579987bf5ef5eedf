"""Request intake: POST bodies of the request log turned into wire events, or rejected.

The entity comes from the path (``/api/post`` is a post). A body is accepted when it is a JSON
object holding every request field of its entity, each non-null and a JSON string (a like's
``postId`` may also be a JSON integer, kept as its decimal text); extra fields are ignored and
values are kept exactly as decoded. Otherwise it is rejected with ``malformed``, or with
``missing_field``, ``null_field`` or ``wrong_type`` for the first failing field in request order.

An accepted request becomes its entity's wire event: ``creationTime`` is the receive time in epoch
milliseconds, a new user is ``verified``, a new message is not ``deleted``, and every entity but
users gets an id derived from the request itself (see ``functions.ids``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, INBOUND_COLUMN, INBOUND_SCHEMA, Entity
from townsquare.functions import json_body
from townsquare.functions.ids import name_based_uuid
from townsquare.functions.time import millis

ACCEPTED = "accepted"
REJECTED = "rejected"
UNKNOWN_PATH = "unknown_path"

# Request fields that may also hold a JSON integer.
INTEGER_FIELDS = ("postId",)


def topic_of(path: Column) -> Column:
    """The entity a POST path names, null for any other path."""
    return F.coalesce(*[F.when(path == e.post_path, F.lit(e.name)) for e in ENTITIES])


def _request_fields() -> list[str]:
    seen: list[str] = []
    for e in ENTITIES:
        for f in e.request_fields:
            if f not in seen:
                seen.append(f)
    return seen


def classify(requests: DataFrame) -> DataFrame:
    """POST requests with ``topic``, ``status``, ``reason``, ``field`` and the parsed body ``_body``.

    Each request field is checked once per row (``_problem_<field>``), whatever the entity, and the
    entity's field order then picks the first failure.
    """
    posts = requests.where(F.col("method") == "POST").select(
        "*", topic_of(F.col("path")).alias("topic"), json_body.parse(F.col("body"), _request_fields()).alias("_body")
    )
    parsed = F.col("_body")
    checked = posts.select(
        "*",
        json_body.is_object(F.col("body"), parsed).alias("_object"),
        *[
            json_body.field_problem(parsed, f, f in INTEGER_FIELDS).alias(f"_problem_{f}")
            for f in _request_fields()
        ],
    )
    topic = F.col("topic")
    first_reason = F.coalesce(
        *[F.when(topic == e.name, F.coalesce(*[F.col(f"_problem_{f}") for f in e.request_fields])) for e in ENTITIES]
    )
    first_field = F.coalesce(
        *[
            F.when(
                topic == e.name,
                F.coalesce(*[F.when(F.col(f"_problem_{f}").isNotNull(), F.lit(f)) for f in e.request_fields]),
            )
            for e in ENTITIES
        ]
    )
    reason = (
        F.when(topic.isNull(), F.lit(UNKNOWN_PATH))
        .when(~F.col("_object"), F.lit(json_body.MALFORMED))
        .otherwise(first_reason)
    )
    field = F.when(topic.isNotNull() & F.col("_object"), first_field)
    classified = checked.select(
        *[c for c in posts.columns], reason.alias("reason"), field.alias("field")
    )
    return classified.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )


def wide_events(classified: DataFrame) -> DataFrame:
    """Every classified request with the wire fields of its event (null unless accepted).

    One projection serves all entities: a wire field is taken from the branch of the request's
    entity, so the body is decoded once per field and row.
    """
    accepted = F.col("status") == ACCEPTED
    topic = F.col("topic")
    names: list[str] = []
    for e in ENTITIES:
        for f in e.wire_fields:
            if f not in names:
                names.append(f)
    cols = []
    for name in names:
        branches = []
        for e in ENTITIES:
            if name in e.wire_fields:
                branches.append(F.when(topic == e.name, _wire_value(e, name)))
        cols.append(F.when(accepted, F.coalesce(*branches)).alias(name))
    return classified.select("request_id", "path", "topic", "status", "reason", "field", *cols)


def event_messages(wide: DataFrame) -> DataFrame:
    """``(topic, key, seq, record)`` of the accepted requests among ``wide_events``; ``record`` is the event as JSON."""
    pick = lambda value: F.coalesce(*[F.when(F.col("topic") == e.name, value(e)) for e in ENTITIES])
    record = pick(lambda e: F.to_json(F.struct(*e.wire_fields)))
    key = pick(lambda e: F.col(e.wire_key))
    accepted = wide.where(F.col("status") == ACCEPTED)
    return accepted.select("topic", key.alias("key"), F.col("request_id").alias("seq"), record.alias("record"))


def _wire_value(entity: Entity, name: str) -> Column:
    """Value of one wire field of an accepted request's event."""
    if name == "id":
        return name_based_uuid(F.col("request_id"), millis(F.col("received_at")), F.col("path"))
    if name == "creationTime":
        return millis(F.col("received_at"))
    if name == "verified":
        return F.lit(True)
    if name == "deleted":
        return F.lit(False)
    return json_body.string_field(F.col("_body"), name, name in INTEGER_FIELDS)


def wire_columns(entity: Entity) -> list[Column]:
    """Columns of an accepted request's wire event, in wire order."""
    return [_wire_value(entity, f).alias(f) for f in entity.wire_fields]


def events(classified: DataFrame, entity: Entity) -> DataFrame:
    """``(request_id, <wire fields>)`` of the accepted requests of one entity."""
    accepted = classified.where((F.col("topic") == entity.name) & (F.col("status") == ACCEPTED))
    return accepted.select("request_id", *wire_columns(entity))


def as_inbound(classified: DataFrame) -> DataFrame:
    """Accepted requests as inbound-event rows, with the request id as arrival order.

    This lets accepted requests flow through the same insert-if-absent path as the event stream.
    """
    accepted = classified.where(F.col("status") == ACCEPTED)
    cols = [
        F.col("request_id").alias("arrival_seq"),
        F.col("topic"),
        F.col("received_at").alias("arrived_at"),
    ]
    for field in INBOUND_SCHEMA.fields[3:]:
        e = next(x for x in ENTITIES if INBOUND_COLUMN[x.name] == field.name)
        cols.append(F.when(F.col("topic") == e.name, F.struct(*wire_columns(e))).alias(field.name))
    return accepted.select(*cols)


def status_rows(classified: DataFrame) -> DataFrame:
    """``(request_id, topic, status, reason)``."""
    return classified.select("request_id", "topic", "status", "reason")


def reject_rows(classified: DataFrame) -> DataFrame:
    """``(request_id, path, reason, field)`` of the rejected requests."""
    return classified.where(F.col("status") == REJECTED).select("request_id", "path", "reason", "field")
