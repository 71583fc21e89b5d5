"""Cache models from request shapes, and their comparison with the cache export.

A request shape becomes a cache model (source key, sorted field set); models
are matched exactly against the signatures of cache entries. The field taxonomy
is a small lookup table; it is joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions import fields as FF
from opsight.functions.requests import company_id
from opsight.operators import requests as R
from opsight.operators.joins import join_null_safe
from opsight.operators.ordering import with_rank

MODEL = ["data_source", "fields"]
def empty_list():
    """An empty list of strings (a NULL-free default for missing field lists)."""
    return F.array().cast("array<string>")


def request_models(hot_shapes: DataFrame, keep: list[str] | None = None,
                   positional_tags: bool = False) -> DataFrame:
    """Normalise each hot shape to (data_source, fields); ``keep`` carries extra columns.

    ``positional_tags`` selects the older positional tag rewrite (see
    ``functions.fields.rewrite_tags``).
    """
    flat = F.when(F.col("base").isNull(), F.lit(None)).otherwise(
        F.array_compact(F.concat(F.col("base"), F.flatten(F.col("extra")))))
    return hot_shapes.select(
        *R.SHAPE,
        FF.source_key(F.col("data_sources")).alias("data_source"),
        FF.model_fields(flat, positional_tags).alias("fields"),
        *(keep or []),
    )


def parse_field_lists(texts: DataFrame, sources_col: str = "sources_text",
                      fields_col: str = "fields_text") -> DataFrame:
    """Parse array text back into sorted token lists (empty and 'null' pieces kept)."""
    keep = [c for c in texts.columns if c not in (sources_col, fields_col)]
    return texts.select(
        *keep,
        FF.parse_list_text(F.col(sources_col), null_as=["null"]).alias("sources"),
        FF.parse_list_text(F.col(fields_col)).alias("fields"),
    )


def drop_empty_fields(parsed: DataFrame) -> DataFrame:
    """Parsed field lists without empty and 'null' tokens."""
    return parsed.withColumn("fields", FF.drop_empty_tokens(F.col("fields")))


def rewrite_tag_fields(df: DataFrame) -> DataFrame:
    """Parsed field lists with custom tags replaced by their id field."""
    return df.withColumn("fields", FF.rewrite_tags(F.col("fields")))


def add_required_fields(df: DataFrame) -> DataFrame:
    """Parsed field lists with the required fields added, deduplicated and sorted."""
    return df.withColumn("fields", FF.add_required(F.col("fields")))


def model_signatures(entries: DataFrame) -> DataFrame:
    """Identity of each cache entry: its source and its fields sorted by code point."""
    fields = F.array_sort(F.col("source_request.fields"))
    return entries.select(
        "pos",
        F.col("source_request.data_source").alias("data_source"),
        fields.alias("fields"),
        F.to_json(F.concat(fields, F.array(F.col("source_request.data_source")))).alias("signature"),
    )


def cached_signatures(entries: DataFrame) -> DataFrame:
    """Distinct (data_source, fields) present in the cache export."""
    return model_signatures(entries).select(*MODEL).distinct()


def uncached_models(models: DataFrame, entries: DataFrame) -> DataFrame:
    """Models with no exactly equal cache entry (anti-join on both keys)."""
    return models.join(cached_signatures(entries), MODEL, "left_anti").select(*models.columns)


def cached_models(models: DataFrame, entries: DataFrame) -> DataFrame:
    """Models with at least one exactly equal cache entry (semi-join)."""
    return models.join(cached_signatures(entries), MODEL, "left_semi").select(*models.columns)


def taxonomy_types(taxonomy: DataFrame) -> DataFrame:
    """One row per slug: whether it is listed as a dimension and as a metric."""
    return taxonomy.groupBy("slug").agg(
        F.bool_or(F.col("field_type") == "dimension").alias("is_dimension"),
        F.bool_or(F.col("field_type") == "metric").alias("is_metric"),
    )


def _field_rows(models: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per (model, field position); models with no fields keep a NULL row."""
    return models.select(*key_cols, F.posexplode_outer("fields").alias("_fpos", "_field"))


def _lookup(models: DataFrame, taxonomy: DataFrame, key_cols: list[str]) -> DataFrame:
    rows = _field_rows(models, key_cols)
    return rows.join(taxonomy_types(taxonomy), rows["_field"] == F.col("slug"), "left")


def _ordered(cond, value="_field"):
    """Fields meeting ``cond``, in field order, from (pos, field) pairs."""
    picked = F.collect_list(F.when(cond, F.struct(F.col("_fpos"), F.col(value))))
    return F.transform(F.array_sort(picked), lambda s: s[value])


def field_profile(models: DataFrame, taxonomy: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per model (keyed by ``key_cols``): dimensions, metrics, is_valid, unknown_fields.

    The taxonomy side is aggregated to one row per slug before the join, so
    repeated or doubly typed rows cannot repeat a field.
    """
    looked = _lookup(models, taxonomy, key_cols)
    known = F.col("slug").isNotNull()
    unknown = F.col("_field").isNotNull() & ~known
    return looked.groupBy(*key_cols).agg(
        _ordered(F.coalesce(F.col("is_dimension"), F.lit(False))).alias("dimensions"),
        _ordered(F.coalesce(F.col("is_metric") & ~F.col("is_dimension"), F.lit(False))).alias("metrics"),
        F.array_sort(F.collect_set(F.when(unknown, F.col("_field")))).alias("unknown_fields"),
    ).withColumn("is_valid", F.size("unknown_fields") == 0)


def validated_models(models: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each model flagged valid when all its fields are known slugs."""
    prof = field_profile(models, taxonomy, R.SHAPE)
    return join_null_safe(models, prof.select(*R.SHAPE, "is_valid", "unknown_fields"),
                          R.SHAPE, "left")


def classify_fields(models: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each model's fields split into dimensions and metrics, in field order."""
    prof = field_profile(models, taxonomy, R.SHAPE)
    return join_null_safe(models.select(*R.SHAPE, "data_source"),
                          prof.select(*R.SHAPE, "dimensions", "metrics"), R.SHAPE, "left")


def distinct_models(models: DataFrame) -> DataFrame:
    """Distinct (data_source, fields)."""
    return models.select(*MODEL).distinct()


def cache_recommendations(models: DataFrame, entries: DataFrame, taxonomy: DataFrame,
                          drop_invalid: bool = False) -> DataFrame:
    """Distinct uncached models, flagged valid when every field is a known slug.

    Invalid models are kept and flagged unless ``drop_invalid`` is set.
    """
    new = distinct_models(uncached_models(models, entries))
    prof = field_profile(new, taxonomy, MODEL).select(*MODEL, "is_valid", "unknown_fields")
    return prof.where(F.col("is_valid")) if drop_invalid else prof


def validation_requests(models: DataFrame) -> DataFrame:
    """One validation request document per distinct model."""
    clause = F.struct(F.lit("taxon_value").alias("type"), F.lit("=").alias("operator"),
                      F.lit(1).alias("value"), F.lit("company_id").alias("taxon"))
    scope = F.struct(F.struct(F.lit("group").alias("type"), F.lit("AND").alias("logical_operator"),
                              F.array(clause).alias("clauses")).alias("filters"))
    props = F.struct(F.split(F.col("data_source"), FF.SOURCE_SEPARATOR, -1).alias("data_sources"))
    sub = F.struct(scope.alias("scope"), props.alias("properties"), F.col("fields").alias("taxons"))
    doc = F.to_json(F.struct(F.array(sub).alias("subrequests")))
    return distinct_models(models).select(*MODEL, doc.alias("request_json"))


def distinct_sources(models: DataFrame) -> DataFrame:
    """Distinct source keys among models."""
    return models.select("data_source").distinct()


def dimension_sets(classified: DataFrame) -> DataFrame:
    """Distinct (source key, dimension list) pairs."""
    return classified.select("data_source", "dimensions").distinct()


def superset_covered_models(models: DataFrame, entries: DataFrame) -> DataFrame:
    """Uncached models that a cache entry of the same source covers with a superset.

    Entries with the same source and distinct field set are collapsed first,
    with their number of positions as a weight. Pairs are not formed per source
    key: each model meets only the field sets holding its rarest field (the
    field fewest sets of that source carry), and those candidates are checked
    with ``array_except``. A model with a field no entry of its source carries
    is never covered.
    """
    new = distinct_models(uncached_models(models, entries))
    sets = entries.select(F.col("source_request.data_source").alias("data_source"),
                          F.array_sort(F.array_distinct(F.coalesce(F.col("source_request.fields"), empty_list())))
                          .alias("fset"), "pos") \
        .groupBy("data_source", "fset").agg(F.count_distinct("pos").alias("_weight"))
    postings = sets.select("data_source", "fset", F.explode("fset").alias("_f"))
    freq = postings.groupBy("data_source", "_f").agg(F.count(F.lit(1)).alias("_n"))
    model_fields = new.select(*MODEL, F.explode(F.array_distinct("fields")).alias("_f"))
    rated = model_fields.join(freq, ["data_source", "_f"], "left") \
        .select(*MODEL, "_f", F.coalesce("_n", F.lit(0)).alias("_n"))
    rarest = rated.groupBy(*MODEL).agg(F.min("_n").alias("_min_n"),
                                       F.min_by("_f", F.struct("_n", "_f")).alias("_f")) \
        .where(F.col("_min_n") > 0).drop("_min_n")
    candidates = rarest.join(postings, ["data_source", "_f"]).select(*MODEL, "fset")
    checked = candidates.join(sets, ["data_source", "fset"]) \
        .where(F.size(F.array_except(F.col("fields"), F.col("fset"))) == 0)
    with_fields = checked.groupBy(*MODEL).agg(F.sum("_weight").cast("long").alias("n_covering"))
    # A model without fields is covered by every entry of its source.
    per_source = sets.groupBy("data_source").agg(F.sum("_weight").cast("long").alias("n_covering"))
    no_fields = new.where(F.size("fields") == 0).join(per_source, "data_source") \
        .select(*MODEL, "n_covering")
    return with_fields.unionByName(no_fields)


def uncached_slow_time_by_source(hot_shapes: DataFrame, entries: DataFrame) -> DataFrame:
    """Per source key: shapes, uncached shapes, their total and uncached time."""
    models = request_models(hot_shapes, keep=["total_time_elapsed_s"])
    flagged = models.join(cached_signatures(entries).withColumn("_cached", F.lit(True)), MODEL, "left")
    uncached = ~F.coalesce(F.col("_cached"), F.lit(False))
    t = F.coalesce(F.col("total_time_elapsed_s"), F.lit(0.0))
    return flagged.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("n_shapes"),
        F.count_if(uncached).alias("n_uncached_shapes"),
        F.sum(t).alias("total_time_s"),
        F.coalesce(F.sum(F.when(uncached, t)), F.lit(0.0)).alias("uncached_time_s"),
    )


def csv_request_models(exported: DataFrame) -> DataFrame:
    """Models from exported array text, with the number of CSV rows giving each."""
    fields = FF.add_required(FF.rewrite_tags(FF.drop_empty_tokens(
        FF.parse_list_text(F.col("fields")))))
    sources = FF.drop_empty_tokens(FF.parse_list_text(F.col("data_source")))
    key = F.when(F.col("data_source").isNull(), F.lit("null")).otherwise(
        F.translate(F.array_join(F.array_sort(F.transform(sources, FF.strip_ws)), FF.SOURCE_SEPARATOR), "'", ""))
    return exported.select(key.alias("data_source"), fields.alias("fields")) \
        .groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n_shapes"))


def company_requests(log: DataFrame, uncached: DataFrame, **filters) -> DataFrame:
    """Per uncached model and company: requests, slow ones and their time.

    Requests without a readable company form a group of their own, with a NULL id.
    """
    rows = R.distinct_log_rows(R.successful_rows(log, more=[company_id(F.col("info")).alias("company_id")], **filters))
    shapes = rows.select("company_id", "data_sources", *R.merge_columns(rows), "elapsed_ms").groupBy("company_id", *R.SHAPE).agg(
        F.count("*").alias("n"), F.count_if(F.col("elapsed_ms") > R.SLOW_MS).alias("slow"), F.sum("elapsed_ms").alias("ms"))
    return (request_models(shapes, keep=["company_id", "n", "slow", "ms"]).join(distinct_models(uncached), MODEL, "left_semi")
            .groupBy(*MODEL, "company_id").agg(F.sum("n").alias("n_requests"), F.sum("slow").alias("n_over_20s"),
                                               (F.coalesce(F.sum("ms"), F.lit(0.0)) / 1000).alias("total_time_s")))


def cache_config_upsert(entries: DataFrame, recommended: DataFrame, max_pos: int | None) -> DataFrame:
    """Cache entries unchanged plus recommended models appended after the last pos.

    Returns the columns of the cache export and ``is_new``, so the result can be
    the next run's ``entries``. New entries have neither id nor durations (the
    caching tool applies its defaults); their positions follow the
    configuration order (data_source, fields). ``max_pos`` is the greatest
    existing pos (None for an empty cache).
    """
    ranked = with_rank(recommended.select(*MODEL), ["data_source", "fields"], "_r")
    base = -1 if max_pos is None else max_pos
    unset = F.lit(None).cast("long")
    new = ranked.select((F.lit(base) + F.col("_r")).cast("long").alias("pos"), unset.alias("cache_duration"),
                        unset.alias("refresh_interval"),
                        F.struct(*MODEL, unset.alias("_id")).alias("source_request"), F.lit(True).alias("is_new"))
    old = entries.select("pos", "cache_duration", "refresh_interval", "source_request", F.lit(False).alias("is_new"))
    return old.unionByName(new)


def cache_entry_usage(stats: DataFrame, entries: DataFrame) -> DataFrame:
    """Per cache entry: successful requests its exact model serves, and their time.

    ``stats`` are the measures of every raw shape (not only the hot ones).
    Shapes are normalised to models after aggregation, so the per-row work is
    one grouped aggregate; models are summed, then joined to the entries'
    signatures. Entries no request matches get zeros: candidates to retire.
    """
    per_model = request_models(stats, keep=["total_queries", "total_queries_over_20s",
                                            "total_time_elapsed_s"]) \
        .groupBy(*MODEL).agg(
            F.sum("total_queries").alias("n_requests"),
            F.sum("total_queries_over_20s").alias("n_slow_requests"),
            F.sum(F.coalesce("total_time_elapsed_s", F.lit(0.0))).alias("total_time_s"))
    sigs = model_signatures(entries).select("pos", *MODEL)
    used = join_null_safe(sigs, per_model, MODEL, "left")
    return used.select("pos", "data_source", "fields",
                       F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
                       F.coalesce("n_slow_requests", F.lit(0)).cast("long").alias("n_slow_requests"),
                       F.coalesce("total_time_s", F.lit(0.0)).alias("total_time_s"))
