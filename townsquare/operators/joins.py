"""Join helpers that keep broadcasts to sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to_keys(table: DataFrame, keys: DataFrame, key: str, table_key: str | None = None) -> DataFrame:
    """Rows of a (large) table whose key is among ``keys``.

    Written as a semi join with the candidate keys as the build side. The planner broadcasts them
    when their estimated size (bounded by the size of the input they come from) is under the
    broadcast threshold, so a big live table is scanned but not shuffled; otherwise both sides
    are shuffled on the key, and adaptive execution may still switch to a broadcast at run time.
    """
    table_key = table_key or key
    wanted = keys.select(F.col(key).alias(table_key)).distinct()
    return table.join(wanted, table_key, "left_semi")
