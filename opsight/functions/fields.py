"""Normalisation of request sources and field lists into cache models.

A cache model is a source key (sorted sources joined by ``", "``) and a sorted
set of field slugs. These expressions turn raw lists, or the array text of an
exported CSV, into that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsight.functions.common import strip_ws

# Custom tag fields and the raw id field each stands for, checked in this order
# by substring.
TAG_REWRITES = [
    ("adgroup_tags:", "adgroup_id"),
    ("ad_tags:", "ad_id"),
    ("campaign_tags:", "campaign_id"),
]

# Fields every cache model carries.
REQUIRED_FIELDS = ["date", "account_id"]

# Characters deleted from array text before it is split at commas.
ARRAY_TEXT_MARKS = '"[]'

SOURCE_SEPARATOR = ", "


def source_key(sources: Column) -> Column:
    """Sorted, trimmed sources joined by ', ' with apostrophes removed; 'null' for NULL."""
    joined = F.array_join(F.array_sort(F.transform(sources, strip_ws)), SOURCE_SEPARATOR)
    return F.when(sources.isNull(), F.lit("null")).otherwise(F.translate(joined, "'", ""))


def split_array_text(text: Column) -> Column:
    """Array text -> list of trimmed pieces: marks deleted, split at commas."""
    return F.transform(F.split(F.translate(text, ARRAY_TEXT_MARKS, ""), ",", -1), strip_ws)


def parse_list_text(text: Column, null_as: list[str] | None = None) -> Column:
    """Sorted pieces of array text; NULL text gives ``null_as`` (default empty)."""
    empty = F.array(*[F.lit(v) for v in (null_as or [])]).cast("array<string>")
    return F.when(text.isNull(), empty).otherwise(F.array_sort(split_array_text(text)))


def drop_empty_tokens(fields: Column) -> Column:
    """Remove NULL, '' and 'null' tokens; order and repeats of the rest kept."""
    return F.filter(fields, lambda x: x.isNotNull() & (x != "") & (x != "null"))


def _contains(marker: str):
    return lambda x: x.contains(marker)


def rewrite_tags(fields: Column, positional: bool = False) -> Column:
    """Replace each custom tag token by the raw id field it stands for.

    With ``positional=True`` the older export behaviour is reproduced instead:
    for each tag kind in turn, as many leading tokens as there are tags of that
    kind are removed and the id field is appended once.
    """
    if positional:
        out = fields
        for marker, target in TAG_REWRITES:
            n = F.size(F.filter(out, _contains(marker)))
            rest = F.slice(out, n + 1, F.greatest(F.size(out) - n, F.lit(0)))
            out = F.when(n > 0, F.concat(rest, F.array(F.lit(target)))).otherwise(out)
        return out

    def rewrite(x: Column) -> Column:
        out = None
        for marker, target in TAG_REWRITES:
            cond = x.contains(marker)
            out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
        return out.otherwise(x)
    return F.transform(fields, rewrite)


def add_required(fields: Column) -> Column:
    """Add the required fields, remove repeats and sort by code point."""
    required = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    return F.array_sort(F.array_distinct(F.concat(fields, required)))


def tokens_of_fields(all_fields: Column) -> Column:
    """Every token of a flat field list: marks deleted, split at commas, trimmed."""
    base = F.coalesce(all_fields, F.array().cast("array<string>"))
    return F.flatten(F.transform(base, split_array_text))


def requested_fields(all_fields: Column) -> Column:
    """Flat request fields -> the distinct fields asked for, without the required ones."""
    return F.array_distinct(rewrite_tags(drop_empty_tokens(tokens_of_fields(all_fields))))


def model_fields(all_fields: Column, positional_tags: bool = False) -> Column:
    """Flat request fields -> the sorted field set of a cache model."""
    tokens = drop_empty_tokens(tokens_of_fields(all_fields))
    if positional_tags:
        tokens = F.array_sort(tokens)
    return add_required(rewrite_tags(tokens, positional_tags))


def list_json(col: Column) -> Column:
    """Compact JSON text of a list (NULL stays NULL)."""
    return F.to_json(col)
