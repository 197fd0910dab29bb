"""Classify landed search pages and unnest their records.

A page row is usable when its HTTP status is 2xx. Its body is parsed once into
VARIANT; an object with a `data` key contributes the elements of `data`, a bare
array its elements, and any other object is a single record. Elements that are
not objects are rejected individually, so one bad element never loses a page.

All of this is one narrow stage: parse, classify and posexplode run per row,
and only the de-duplication of re-landed copies of a page shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.functions.json import as_text, at, is_object

LOADED = "loaded"
EMPTY = "empty"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
INVALID_SHAPE = "invalid_shape"
NOT_OBJECT = "not_object"


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing bodies is CPU-bound; a landed table written as one large row group
    would otherwise be parsed by a single task. Inputs with enough splits, the
    normal case on a cluster, are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Page ids landed more than once are broadcast up to this many (8 bytes each).
MAX_BROADCAST_REPEATED_IDS = 2_000_000


def distinct_pages(pages: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_REPEATED_IDS) -> DataFrame:
    """One row per page id: rows landed twice under one page id are whole-row copies.

    Bodies are large and repeats are rare, so bodies are not shuffled to find
    them. An id-only aggregate finds the repeated ids; when their count is
    within the broadcast bound, pages with a single landing pass through a
    broadcast anti join untouched and only the repeated pages go through a
    whole-row `distinct`. Beyond the bound, every page goes through `distinct`.
    """
    pages = spread_narrow_input(pages)
    repeated = pages.groupBy("page_id").count().where(F.col("count") > 1).select("page_id")
    if repeated.limit(max_broadcast_ids + 1).count() > max_broadcast_ids:
        return pages.distinct()
    ids = F.broadcast(repeated)
    singles = pages.join(ids, "page_id", "left_anti")
    copies = pages.join(ids, "page_id", "left_semi").distinct()
    return singles.unionByName(copies)


def http_ok(status: Column) -> Column:
    """True for a 2xx status; false for anything else, NULL included."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def parse_once(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add `_v` (the body parsed to VARIANT), `_first` (first non-blank character) and `_blank`.

    Parsing is the expensive step, so it happens in its own projection that
    later expressions only reference.
    """
    body = F.col(text_col)
    return df.select(
        "*",
        F.try_parse_json(body).alias("_v"),
        F.regexp_extract(body, r"^\s*(\S)", 1).alias("_first"),
        (body.isNull() | body.rlike(r"^\s*$")).alias("_blank"),
    )


def behind_barrier(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Select `keep` plus `fields`, emitted through a one-row generator.

    Catalyst pushes a filter on a derived column down through projections by
    substituting the column's expression, which would repeat the JSON parse
    once per reference. Filters cannot be pushed below a generator's output,
    so `fields` are computed once per row and later filters test the results.
    """
    info = F.struct(*[c.alias(name) for name, c in fields.items()])
    return df.select(*keep, F.inline(F.array(info)))


def classify_pages(pages: DataFrame, status_col: str = "http_status") -> DataFrame:
    """Add `outcome` and `elements` (array<variant>, NULL unless loaded) to each page row.

    Outcomes: http_error (status outside 2xx), empty (blank or null body, null
    or empty data), malformed (not JSON), invalid_shape (a scalar, or data that
    is neither array nor null), loaded (at least one element).
    """
    parsed = parse_once(pages)
    v, first = F.col("_v"), F.col("_first")
    is_obj = v.isNotNull() & (first == "{")
    is_arr = v.isNotNull() & (first == "[")
    data = F.when(is_obj, F.try_variant_get(v, "$.data", "variant"))
    data_null = F.coalesce(F.is_variant_null(data), F.lit(False))
    elements = (
        F.when(is_obj & data.isNotNull(), F.when(data_null, F.array()).otherwise(F.try_variant_get(data, "$", "array<variant>")))
        .when(is_arr, F.try_variant_get(v, "$", "array<variant>"))
        .when(is_obj, F.array(v))
    )
    outcome = (
        F.when(~http_ok(F.col(status_col)), F.lit(HTTP_ERROR))
        .when(F.col("_blank"), F.lit(EMPTY))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(elements.isNull(), F.lit(INVALID_SHAPE))
        .when(F.size(elements) == 0, F.lit(EMPTY))
        .otherwise(F.lit(LOADED))
    )
    loaded_elements = F.when(outcome == LOADED, elements)
    return behind_barrier(parsed, pages.columns, {"outcome": outcome, "elements": loaded_elements})


def page_elements(classified: DataFrame) -> DataFrame:
    """One row per element of a loaded page: pos (0-based), elem and whether it is an object."""
    return (
        classified.where(F.col("outcome") == LOADED)
        .select("*", F.posexplode("elements").alias("pos", "elem"))
        .drop("elements")
        .withColumn("valid", F.coalesce(is_object(F.col("elem")), F.lit(False)))
    )


def record_key(doc: Column) -> Column:
    """The business key of a raw record when it is a JSON string, else NULL."""
    return as_text(at(doc, "numeroControlePNCP"))


def valid_records(pages: DataFrame) -> DataFrame:
    """The records a raw load keeps: object elements of loaded pages.

    Columns: the page row's columns (body dropped), pos, doc (VARIANT) and key.
    """
    elems = page_elements(classify_pages(distinct_pages(pages)).drop("body"))
    return (
        elems.where("valid")
        .drop("valid", "outcome")
        .withColumnRenamed("elem", "doc")
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("key", record_key(F.col("doc")))
    )


def page_report(pages: DataFrame) -> DataFrame:
    """Per distinct page: its columns (body dropped), outcome, valid records, rejected and all elements."""
    classified = classify_pages(distinct_pages(pages))
    counts = F.when(
        F.col("outcome") == LOADED,
        F.aggregate(
            "elements",
            F.struct(F.lit(0).alias("records"), F.lit(0).alias("rejected")),
            lambda acc, e: F.when(
                F.coalesce(is_object(e), F.lit(False)),
                F.struct((acc["records"] + 1).alias("records"), acc["rejected"].alias("rejected")),
            ).otherwise(F.struct(acc["records"].alias("records"), (acc["rejected"] + 1).alias("rejected"))),
        ),
    )
    keep = [c for c in pages.columns if c != "body"]
    return classified.select(
        *keep,
        "outcome",
        F.coalesce(counts["records"], F.lit(0)).alias("records"),
        F.coalesce(counts["rejected"], F.lit(0)).alias("rejected_elements"),
        F.when(F.col("outcome") == LOADED, F.size("elements")).otherwise(F.lit(0)).alias("elements"),
    )


def page_rejects(pages: DataFrame, unique: bool = False) -> DataFrame:
    """Quarantine rows: rejected pages (pos NULL, reason = outcome) and non-object elements.

    `unique=True` says page copies were already removed.
    """
    classified = classify_pages(pages if unique else distinct_pages(pages))
    bad_pages = classified.where(F.col("outcome").isin(HTTP_ERROR, MALFORMED, INVALID_SHAPE)).select(
        "page_id",
        F.lit(None).cast("int").alias("pos"),
        F.col("outcome").alias("reason"),
        "http_status",
        "body",
    )
    bad_elems = (
        page_elements(classified.drop("body"))
        .where(~F.col("valid"))
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            F.lit(NOT_OBJECT).alias("reason"),
            "http_status",
            F.to_json("elem").alias("body"),
        )
    )
    return bad_pages.unionByName(bad_elems)
