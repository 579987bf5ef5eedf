"""Identifiers for new events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name space mixed into every request-derived id.
REQUEST_ID_NAMESPACE = "townsquare/request"


def name_based_uuid(*parts: Column) -> Column:
    """A version-3 (MD5, name-based) UUID in lower-case text, derived from the given columns.

    The same inputs always give the same id, so re-running intake over a request never mints a
    second id for it. Its version digit 3 also keeps it apart from time-based (version 1) ids.
    """
    h = F.md5(F.concat_ws("|", F.lit(REQUEST_ID_NAMESPACE), *[p.cast("string") for p in parts]))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
