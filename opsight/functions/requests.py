"""Extraction of request attributes from the logged JSON request document.

The document is read once, by a schema that names only the attributes in use.
It is read as the single element of an array, so text after the document makes
it invalid. Text that is no JSON object (empty, truncated, a bare value) yields
NULL for every attribute; of a repeated key the last value counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT = (
    "array<struct<status:string,"
    "request:struct<origin:struct<system:string>,"
    "subrequests:array<struct<properties:struct<data_sources:array<string>>,fields:array<string>>>,"
    "comparison:struct<fields:array<string>>>,"
    "data_request:struct<fields:array<string>>,"
    "metrics_internal:struct<executor_time_elapsed:string>>>")

#: Text that only some parsers take for JSON, such as {'a': NaN}, is none.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ATTRIBUTE_NAMES = ["status", "system", "data_sources", "base_fields", "request_fields", "comparison_fields", "elapsed_ms"]


def each_document(info: Column, build: Callable[[Column], Column]) -> Column:
    """An array of one element: ``build`` of the document's attributes in use, which are NULL when the text is not one JSON object.

    ``build`` gets a variable, so the text is read once however many attributes it takes from it.
    """
    text = F.when(F.regexp_like(info, F.lit(r"^\s*\{")), F.concat(F.lit("["), info, F.lit("]")))
    return F.transform(F.array(F.from_json(text, DOCUMENT, STRICT)), lambda read: build(F.when(F.size(read) == 1, read[0])))


def company_id(info: Column) -> Column:
    """The company in the request's scope; NULL unless it is a JSON integer of 64 bits."""
    return F.from_json(info, "request struct<scope:struct<company_id:long>>", STRICT)["request"]["scope"]["company_id"]


def is_json_object(info: Column) -> Column:
    """True when the text is one JSON object."""
    return each_document(info, lambda doc: doc.isNotNull())[0]


def _attributes(doc: Column) -> Column:
    first = F.get(doc["request"]["subrequests"], F.lit(0))
    return F.struct(
        doc.isNotNull().alias("parsed"),
        doc["status"].alias("status"),
        doc["request"]["origin"]["system"].alias("system"),
        first["properties"]["data_sources"].alias("data_sources"),
        first["fields"].alias("base_fields"),
        doc["data_request"]["fields"].alias("request_fields"),
        doc["request"]["comparison"]["fields"].alias("comparison_fields"),
        doc["metrics_internal"]["executor_time_elapsed"].try_cast("double").alias("elapsed_ms"),
    )


def request_attribute_columns(info: Column) -> list[Column]:
    """For a select: ``parsed`` plus one column per attribute; only the first subrequest is read.

    One expression generates them all, so neither they nor filters on them read the document again.
    """
    return [F.inline(each_document(info, _attributes))]
