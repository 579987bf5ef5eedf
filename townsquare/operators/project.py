"""Response shapes: stored rows turned into what a reader of the API gets back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.entities import Entity
from townsquare.functions.time import render_time


def response_columns(entity: Entity) -> list:
    """Columns of the entity's response, in response order, with the creation time rendered."""
    cols = []
    for out, stored in entity.response:
        if stored == "creation_time":
            cols.append(render_time(F.col("creation_time")).alias(out))
        else:
            cols.append(F.col(stored).alias(out))
    return cols


def to_response(rows: DataFrame, entity: Entity) -> DataFrame:
    """One response row per stored row; values unchanged except the rendered creation time.

    Users get ``firstName`` and ``lastName`` and keep ``verified`` as a boolean; likes report the
    liked post as ``postId``.
    """
    return rows.select(*response_columns(entity))
