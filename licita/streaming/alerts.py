"""Watch landed notices for the values that saved finds ask for.

What a record holds at the watched paths, and what a find wants there, are written as
texts such as `uf=s:PE`. A find meets the records that hold one of its texts by a
plain join, and matches where the record holds the others too. The work therefore
grows with the records and their matches, not with records times finds.

Matches are appended as they come. Which one was first is settled on reading, so
late pages, repeated pages and restarts can't change the result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from licita import schemas
from licita.functions.json import as_double, as_text, at, json_kind
from licita.operators import pages as P
from licita.operators.keys import bounded_broadcast
from licita.operators.refine import refined_columns_from_doc
from licita.streaming.sources import landed_stream

# Finds are sent to every task up to this many, and joined by a shuffle beyond.
MOST_SENT = 200_000
MATCHES = "find_id long, key string, page_id long, pos int, fetched_at timestamp"
EVERYTHING = "*"


def value_at(record: Column, path: str) -> Column:
    """The value (VARIANT) at a path of any names, each dot leading one object deeper; NULL where there is none."""
    names = path.split(".")
    if all(re.fullmatch(r"\w+", name, re.ASCII) for name in names):
        return at(record, path)
    for name in names:
        record = F.try_element_at(F.try_variant_get(record, "$", "map<string,variant>"), F.lit(name))
    return record


def held_text(path: Column, value: Column) -> Column:
    """Path and value as one text, equal for equal values of one type only; NULL for objects and arrays.

    Absent values count as null. A number is written as a double, and as a whole number too where it is
    one, which tells large numbers apart.
    """
    kind = F.coalesce(json_kind(value), F.lit("null"))
    number, whole = as_double(value) + F.lit(0.0), F.try_variant_get(value, "$", "long")
    text = (
        F.when(kind == "null", F.lit("null"))
        .when(kind == "string", F.concat(F.lit("s:"), as_text(value)))
        .when(kind == "boolean", F.concat(F.lit("b:"), F.try_variant_get(value, "$", "string")))
        .when(kind == "number", F.concat_ws(":", F.lit("n"), number.cast("string"), F.when(whole.cast("double") == number, whole)))
    )
    return F.concat(path, F.lit("="), text)


def watched_finds(finds: DataFrame) -> DataFrame:
    """Columns `collection`, `find_id`, `wanted` (texts) and `anchor`, the longest of them, by which the find is looked up.

    `finds` has `find_id`, `collection` and `conditions`, an array of paths and values as JSON text.
    """
    text = F.transform("conditions", lambda c: held_text(c["path"], F.try_parse_json(c["value"])))
    finds = finds.select("collection", "find_id", text.alias("wanted")).where(~F.exists("wanted", lambda w: w.isNull()))
    # The longest text is most likely a key, which few records hold.
    longest = F.array_max(F.transform("wanted", lambda w: F.struct(F.length(w).alias("length"), w.alias("text"))))["text"]
    return finds.withColumn("anchor", F.coalesce(longest, F.lit(EVERYTHING)))


def matches(pages: DataFrame, finds: DataFrame, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each record of landed pages with each find that it meets; pages may come repeatedly.

    `finds` comes from `watched_finds`; `paths` has the paths they name, for each collection: `notice_store`
    for the record itself, `refined_notices` for its refined fields.
    """
    records = P.page_elements(P.classify_pages(pages).drop("body")).where("valid")
    records = records.select("page_id", F.col("pos").cast("int").alias("pos"), "fetched_at", P.record_key(F.col("elem")).alias("key"), "elem")
    keep = ["page_id", "pos", "fetched_at", "key"]
    records = P.behind_barrier(
        records.where("key is not null"), keep,
        {"notice_store": F.col("elem"), "refined_notices": F.to_variant_object(F.struct(*refined_columns_from_doc(F.col("elem"))))},
    )
    held = {
        name: F.array(F.lit(EVERYTHING), *[held_text(F.lit(path), value_at(F.col(name), path)) for path in own])
        for name, own in paths.items()
    }
    records = P.behind_barrier(records, keep, held)
    views = F.array(*[F.struct(F.lit(name).alias("collection"), F.col(name).alias("held")) for name in paths])
    records = records.select(*keep, F.inline(views))
    met = records.select("*", F.explode("held").alias("anchor")).join(finds, ["collection", "anchor"])
    return met.where(F.size(F.array_except("wanted", "held")) == 0).select("find_id", "key", "page_id", "pos", "fetched_at")


def start_alerts(
    spark: SparkSession,
    landing: str,
    finds: DataFrame,
    output: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start writing the matches of landing notice pages to `output`; finds are those known at the start."""
    paths: dict[str, list[str]] = {"notice_store": [], "refined_notices": []}
    finds = finds.where(F.col("collection").isin(*paths))
    for row in finds.select("collection", F.explode("conditions.path").alias("path")).distinct().collect():
        paths[row.collection].append(row.path)
    pages = landed_stream(spark, landing, schemas.NOTICE_PAGES, pattern, files_per_batch)
    writer = matches(pages, bounded_broadcast(watched_finds(finds), MOST_SENT), paths).writeStream.format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(output)


def first_matches(spark: SparkSession, output: str) -> DataFrame:
    """Per find and notice key, the earliest matching version written so far."""
    first = F.min(F.struct("fetched_at", "page_id", "pos")).alias("first")
    found = spark.read.schema(MATCHES).parquet(output).groupBy("find_id", "key").agg(first)
    return found.select("find_id", "key", "first.page_id", "first.pos", "first.fetched_at")
