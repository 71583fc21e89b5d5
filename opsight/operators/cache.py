"""Cache export operators: file order, numbering, duplicates and added fields.

The export is an ordered list of entries; ``pos`` carries that order. Every
order-dependent step numbers rows with a range-partitioned sort (see
``opsight.operators.ordering``) rather than a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.joins import join_null_safe
from opsight.operators.models import MODEL, empty_list, model_signatures
from opsight.operators.ordering import SEQ, attach_previous, with_sequence



def scan_cache_models(entries: DataFrame) -> DataFrame:
    """Entries with the members of ``source_request`` lifted into columns."""
    return entries.select("pos", "cache_duration", "refresh_interval",
                          F.col("source_request.data_source").alias("data_source"),
                          F.col("source_request.fields").alias("fields"),
                          F.col("source_request._id").alias("_id"))


def number_cache_models(entries: DataFrame) -> DataFrame:
    """Sequential ids 1, 2, 3 in pos order, whatever gaps pos has."""
    keys = entries.select("pos")
    return with_sequence(keys, ["pos"]).select("pos", (F.col(SEQ) + 1).alias("_id"))


def previous_model(entries: DataFrame) -> DataFrame:
    """Each entry's signature and that of the entry just before it in pos order."""
    sig = model_signatures(entries).select("pos", "signature")
    prev = attach_previous(sig, ["pos"], [], {"signature": "previous_signature"})
    return prev.select("pos", "signature", "previous_signature")


def added_fields(entries: DataFrame) -> DataFrame:
    """Distinct fields of each entry absent from the previous entry, sorted."""
    rows = entries.select("pos", F.coalesce("source_request.fields", empty_list()).alias("fields"))
    prev = attach_previous(rows, ["pos"], [], {"fields": "_prev_fields"})
    added = F.array_sort(F.array_except(F.array_distinct("fields"),
                                        F.coalesce(F.col("_prev_fields"), empty_list())))
    return prev.select("pos", added.alias("added_fields"))


def duplicate_cache_models(entries: DataFrame) -> DataFrame:
    """Entries repeating an earlier entry's source and sorted fields.

    The first position per signature comes from a grouped aggregate (partial
    aggregation absorbs a hot signature), joined back on the signature.
    """
    sigs = model_signatures(entries).select("pos", *MODEL)
    firsts = sigs.groupBy(*MODEL).agg(F.min("pos").alias("first_pos"))
    dups = join_null_safe(sigs, firsts, MODEL) \
        .where(F.col("pos") != F.col("first_pos")).select("pos", "first_pos")
    ids = number_cache_models(entries).withColumnRenamed("_id", "_seq_id")
    stored = entries.select("pos", F.col("source_request._id").alias("_stored_id"))
    return (dups.join(stored, "pos").join(ids, "pos")
            .select("pos", F.coalesce("_stored_id", "_seq_id").alias("_id"), "first_pos"))


def cache_duplicate_audit(entries: DataFrame) -> DataFrame:
    """Ids of redundant cache entries that can be deleted."""
    return duplicate_cache_models(entries)


def stamp_cache_ids(entries: DataFrame) -> DataFrame:
    """The export with every ``source_request._id`` set to its sequential id (1, 2, …)."""
    ids = number_cache_models(entries)
    return entries.join(ids, "pos").select(
        "pos", "cache_duration", "refresh_interval",
        F.col("source_request").withField("_id", F.col("_id")).alias("source_request"))


def refresh_export(entries: DataFrame, uncached: DataFrame) -> DataFrame:
    """(_id, cache_duration, refresh_interval, data_source, fields): the export's next configuration.

    Of entries equal in source and sorted fields the first stays, as it is stored. Behind
    them come the distinct uncached models without durations, ordered by source, then
    fields. Ids count all rows from 1 in this order.
    """
    stored = F.struct("pos", "cache_duration", "refresh_interval", "source_request.data_source", "source_request.fields")
    firsts = (entries.groupBy("source_request.data_source", F.array_sort("source_request.fields"))
              .agg(F.min_by(stored, "pos").alias("first")).select("first.*"))
    both = firsts.unionByName(uncached.select(*MODEL).distinct(), allowMissingColumns=True)
    numbered = with_sequence(both, [F.col("pos").asc_nulls_last(), *MODEL])
    return numbered.select((F.col(SEQ) + 1).alias("_id"), "cache_duration", "refresh_interval", *MODEL)
