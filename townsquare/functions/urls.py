"""Query-string parameters of request-log rows, URL-decoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_param(query: Column, name: str) -> Column:
    """The undecoded value of the first ``name=`` parameter of a query string, or null when absent."""
    prefix = name + "="
    matching = F.filter(F.split(query, "&"), lambda part: part.startswith(prefix))
    values = F.transform(matching, lambda part: F.substring(part, len(prefix) + 1, 1 << 30))
    return F.try_element_at(values, F.lit(1))


def decode(value: Column) -> Column:
    """URL-decode: ``%XX`` escapes as UTF-8 bytes and ``+`` as a space.

    A value with a broken escape keeps its escapes as written (only ``+`` becomes a space).
    """
    return F.coalesce(F.try_url_decode(value), F.regexp_replace(value, r"\+", " "))


def param(query: Column, name: str) -> Column:
    """URL-decoded value of a query-string parameter, or null when the parameter is absent."""
    return decode(raw_param(query, name))
