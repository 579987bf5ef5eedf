"""Validation of JSON request bodies with Spark's JSON functions.

A body is accepted when it is a JSON object holding every request field, each non-null and a JSON
string (a field listed as ``integer_ok`` may also be a JSON integer). Extra fields are ignored, and of a field
given twice the last value counts. Otherwise the body gets one reason, judged in this order: ``malformed`` (not a
JSON object at all), then, for the first failing field in request order, ``missing_field``, ``null_field`` or
``wrong_type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_FIELD = "null_field"
WRONG_TYPE = "wrong_type"

# White space JSON allows around values.
JSON_SPACE = " \t\r\n"

# Only what the JSON standard allows; _bad is set where a text isn't what was asked for.
STRICT = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number as text: without fraction or exponent. Spark writes longer numbers with a fraction as ...E18.
INTEGER = r"^-?\d+$"


def parse(body: Column, fields: Sequence[str]) -> Column:
    """The named fields of a body, each as ``text`` and as a VARIANT that knows its type (``value``)."""
    text = ", ".join(f"`{name}` string" for name in fields)
    value = ", ".join(f"`{name}` variant" for name in fields)
    return F.struct(
        F.from_json(body, f"{text}, _bad string", STRICT).alias("text"),
        F.from_json(body, f"{value}, _bad string", STRICT).alias("value"),
    )


def is_object(body: Column, parsed: Column) -> Column:
    """True when the whole body is one JSON object (nothing but white space after it).

    The parser ignores what follows a complete value. Inside an array or an object that is an
    error, or a second element; a body that closes either bracket early fails in the other.
    """
    trimmed = F.btrim(body, F.lit(JSON_SPACE))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<b: string>>", STRICT)
    held = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "b string, _bad string", STRICT)
    return F.coalesce(
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & parsed["text"]["_bad"].isNull()
        & (F.size(listed) == 1)
        & held["_bad"].isNull()
        & held["b"].isNotNull(),
        F.lit(False),
    )


def _is_string(parsed: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(parsed["value"][name]) == "STRING", F.lit(False))


def _is_integer(parsed: Column, name: str) -> Column:
    kind = F.schema_of_variant(parsed["value"][name])
    number = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return F.coalesce(number & parsed["text"][name].rlike(INTEGER), F.lit(False))


def field_problem(parsed: Column, name: str, integer_ok: bool = False) -> Column:
    """Reason a field fails (missing, null or wrong type), or null when it is acceptable."""
    allowed = _is_string(parsed, name) | _is_integer(parsed, name) if integer_ok else _is_string(parsed, name)
    value = parsed["value"][name]
    return (
        F.when(value.isNull() & parsed["text"][name].isNull(), F.lit(MISSING_FIELD))
        .when(F.is_variant_null(value), F.lit(NULL_FIELD))
        .when(~allowed, F.lit(WRONG_TYPE))
    )


def string_field(parsed: Column, name: str, integer_ok: bool = False) -> Column:
    """An acceptable field's value as text: a JSON string as decoded, a JSON integer in plain decimal; else null."""
    allowed = _is_string(parsed, name) | _is_integer(parsed, name) if integer_ok else _is_string(parsed, name)
    return F.when(allowed, parsed["text"][name])
