"""Checks and extraction over raw API response bodies.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``
(NULL for NULL, invalid or truncated text), and shapes are tested with
``try_variant_get`` casts, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlake.constants import HASHRATE_ENDPOINT

REASON_STATUS = "status"
REASON_BODY = "body"
REASON_SHAPE = "shape"
END_MARK = "end of body"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def accept_repeated_members(responses: DataFrame) -> DataFrame:
    """``responses``, in a session that takes an object with a repeated member as
    valid JSON, which it is; the last one counts."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def parsed_body(body: Column | str = "body") -> Column:
    """The body as VARIANT, NULL when it is NULL or not one valid JSON value.

    The parser stops after the first value, so the body is read as the first
    element of an array with an end mark behind it.  Text after the body's own
    value, brackets that close the array early included, hides or moves the mark.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(f',"{END_MARK}"]')))
    second = F.try_variant_get(wrapped, "$[1]", "string")
    return F.when(second == END_MARK, F.try_variant_get(wrapped, "$[0]", "variant"))


def difficulty_array(parsed: Column | str) -> Column:
    """The ``difficulty`` member of a usable hashrate payload as ARRAY<VARIANT>, else NULL."""
    return F.when(hashrate_array(parsed).isNotNull(), F.try_variant_get(_c(parsed), "$.difficulty", "array<variant>"))


def hashrate_array(parsed: Column | str) -> Column:
    """The ``hashrates`` member as ARRAY<VARIANT>, NULL unless the body is an
    object whose ``hashrates`` member is an array."""
    return F.try_variant_get(_c(parsed), "$.hashrates", "array<variant>")


def top_level_array(parsed: Column | str) -> Column:
    """The body as ARRAY<VARIANT>, NULL unless it is a top-level JSON array."""
    return F.try_variant_get(_c(parsed), "$", "array<variant>")


def expected_array(endpoint: Column | str, parsed: Column | str) -> Column:
    """The array a usable response carries: ``hashrates`` for hashrate
    payloads, the top-level array for every other endpoint."""
    return F.when(_c(endpoint) == F.lit(HASHRATE_ENDPOINT), hashrate_array(parsed)).otherwise(
        top_level_array(parsed)
    )


def rejection_reason(status: Column | str, parsed: Column | str, records: Column | str) -> Column:
    """First failing check of a response: 'status', 'body', 'shape', else NULL."""
    return (
        F.when(_c(status).isNull() | (_c(status) != F.lit(200)), F.lit(REASON_STATUS))
        .when(_c(parsed).isNull(), F.lit(REASON_BODY))
        .when(_c(records).isNull(), F.lit(REASON_SHAPE))
    )


def variant_field(element: Column | str, field: str, spark_type: str) -> Column:
    """A member of a JSON object element cast to ``spark_type``; NULL when the
    member is missing, null or of another type."""
    return F.try_variant_get(_c(element), f"$.{field}", spark_type)


def variant_to_json(element: Column | str) -> Column:
    """JSON text of a VARIANT value; members holding null are kept."""
    return F.to_json(_c(element))
