"""The five entities of the activity store and the shapes each one takes.

Every entity has four shapes:

* the **request** a client sends (a JSON object with a fixed field list),
* the **wire** record that travels on the entity's topic (field order matters,
  the creation time is epoch milliseconds),
* the **stored** row kept in the live and archive tiers (the canonical shape),
* the **response** shape a reader gets back (creation time rendered as text).

One ``Entity`` value describes all four, and every job in the package is written
once against that description instead of once per entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
TIMESTAMP = T.TimestampType()
BOOLEAN = T.BooleanType()
LONG = T.LongType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class Entity:
    """Description of one entity: names, key, shapes and topics."""

    name: str
    plural: str
    key: str
    stored: T.StructType
    wire: T.StructType
    # stored column -> wire field it is copied from (creation_time comes from creationTime)
    stored_from_wire: tuple[tuple[str, str], ...]
    request_fields: tuple[str, ...]
    # response column -> stored column, in response order
    response: tuple[tuple[str, str], ...]
    confirm_topic: str
    lookup_path: str
    lookup_param: str
    # users are never purged from the live tier
    retain_live: bool = False
    # user lookups strip control characters and spaces from the requested key
    trim_lookup_key: bool = False

    @property
    def stored_columns(self) -> list[str]:
        return [f.name for f in self.stored.fields]

    @property
    def wire_fields(self) -> list[str]:
        return [f.name for f in self.wire.fields]

    @property
    def archive_schema(self) -> T.StructType:
        return T.StructType(list(self.stored.fields) + [T.StructField("event_date", DATE, True)])

    @property
    def wire_key(self) -> str:
        """Name of the key field on the wire (same as the stored key for every entity)."""
        return dict(self.stored_from_wire).get(self.key, self.key)

    @property
    def post_path(self) -> str:
        return f"/api/{self.name}"


USER = Entity(
    name="user",
    plural="users",
    key="email",
    stored=_struct(
        ("email", STRING),
        ("creation_time", TIMESTAMP),
        ("firstname", STRING),
        ("lastname", STRING),
        ("nickname", STRING),
        ("verified", BOOLEAN),
    ),
    wire=_struct(
        ("firstName", STRING),
        ("lastName", STRING),
        ("email", STRING),
        ("nickname", STRING),
        ("creationTime", LONG),
        ("verified", BOOLEAN),
    ),
    stored_from_wire=(
        ("email", "email"),
        ("firstname", "firstName"),
        ("lastname", "lastName"),
        ("nickname", "nickname"),
        ("verified", "verified"),
    ),
    request_fields=("firstName", "lastName", "email", "nickname"),
    response=(
        ("email", "email"),
        ("creation_time", "creation_time"),
        ("firstName", "firstname"),
        ("lastName", "lastname"),
        ("nickname", "nickname"),
        ("verified", "verified"),
    ),
    confirm_topic="send-user-from-cassandra",
    lookup_path="/api/user",
    lookup_param="mail",
    retain_live=True,
    trim_lookup_key=True,
)

POST = Entity(
    name="post",
    plural="posts",
    key="id",
    stored=_struct(
        ("id", STRING),
        ("creation_time", TIMESTAMP),
        ("author", STRING),
        ("text", STRING),
    ),
    wire=_struct(
        ("id", STRING),
        ("creationTime", LONG),
        ("author", STRING),
        ("text", STRING),
    ),
    stored_from_wire=(("id", "id"), ("author", "author"), ("text", "text")),
    request_fields=("author", "text"),
    response=(
        ("id", "id"),
        ("author", "author"),
        ("creation_time", "creation_time"),
        ("text", "text"),
    ),
    confirm_topic="send-posts-from-cassandra",
    lookup_path="/api/post/id",
    lookup_param="q",
)

MESSAGE = Entity(
    name="message",
    plural="messages",
    key="id",
    stored=_struct(
        ("id", STRING),
        ("creation_time", TIMESTAMP),
        ("author", STRING),
        ("receiver", STRING),
        ("text", STRING),
    ),
    wire=_struct(
        ("id", STRING),
        ("creationTime", LONG),
        ("receiver", STRING),
        ("author", STRING),
        ("text", STRING),
        ("deleted", BOOLEAN),
    ),
    stored_from_wire=(("id", "id"), ("author", "author"), ("receiver", "receiver"), ("text", "text")),
    request_fields=("receiver", "author", "text"),
    response=(
        ("id", "id"),
        ("author", "author"),
        ("creation_time", "creation_time"),
        ("receiver", "receiver"),
        ("text", "text"),
    ),
    confirm_topic="send-message-from-cassandra",
    lookup_path="/api/message/id",
    lookup_param="q",
)

LIKE = Entity(
    name="like",
    plural="likes",
    key="id",
    stored=_struct(
        ("id", STRING),
        ("creation_time", TIMESTAMP),
        ("author", STRING),
        ("post_id", STRING),
    ),
    wire=_struct(
        ("id", STRING),
        ("author", STRING),
        ("creationTime", LONG),
        ("postId", STRING),
    ),
    stored_from_wire=(("id", "id"), ("author", "author"), ("post_id", "postId")),
    request_fields=("author", "postId"),
    response=(
        ("id", "id"),
        ("author", "author"),
        ("creation_time", "creation_time"),
        ("postId", "post_id"),
    ),
    confirm_topic="send-like-from-cassandra",
    lookup_path="/api/like/id",
    lookup_param="q",
)

LOCATION = Entity(
    name="location",
    plural="locations",
    key="id",
    stored=_struct(
        ("id", STRING),
        ("creation_time", TIMESTAMP),
        ("author", STRING),
        ("city", STRING),
        ("country", STRING),
    ),
    wire=_struct(
        ("id", STRING),
        ("creationTime", LONG),
        ("author", STRING),
        ("city", STRING),
        ("country", STRING),
    ),
    stored_from_wire=(("id", "id"), ("author", "author"), ("city", "city"), ("country", "country")),
    request_fields=("author", "city", "country"),
    response=(
        ("id", "id"),
        ("author", "author"),
        ("city", "city"),
        ("country", "country"),
        ("creation_time", "creation_time"),
    ),
    confirm_topic="send-location-from-cassandra",
    lookup_path="/api/location/id",
    lookup_param="q",
)

# Rollover order of the archive job: users first, posts last.
ENTITIES: tuple[Entity, ...] = (USER, MESSAGE, LIKE, LOCATION, POST)
BY_NAME: dict[str, Entity] = {e.name: e for e in ENTITIES}

# Column of the inbound event table that carries each entity's wire record.
INBOUND_COLUMN: dict[str, str] = {e.name: f"{e.name}_event" for e in ENTITIES}

INBOUND_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", LONG, True),
        T.StructField("topic", STRING, True),
        T.StructField("arrived_at", TIMESTAMP, True),
    ]
    + [T.StructField(INBOUND_COLUMN[e.name], e.wire, True) for e in (USER, POST, MESSAGE, LIKE, LOCATION)]
)

REQUEST_SCHEMA = _struct(
    ("request_id", LONG),
    ("received_at", TIMESTAMP),
    ("method", STRING),
    ("path", STRING),
    ("query", STRING),
    ("body", STRING),
)


def entity(name: str) -> Entity:
    """Look an entity up by its singular name (user, post, message, like, location)."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(BY_NAME)}") from None
