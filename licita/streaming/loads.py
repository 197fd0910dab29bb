"""Streaming loads: landed pages to the raw, refined and university collections.

Each load is the batch rule applied to a stream. Re-landed copies of a page
are dropped by a stateful de-duplication on the page id, and the rows go to
Spark's file sink, whose commit log makes every micro-batch land exactly once
even when the job stops or fails and restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from licita import schemas
from licita.operators import pages as P
from licita.operators import universities as U
from licita.operators.ids import record_id
from licita.operators.refine import refine_records
from licita.streaming.sources import landed_stream


def _unique_pages(pages: DataFrame) -> DataFrame:
    # Copies of a page id are identical, so the first one seen is kept.
    return pages.dropDuplicates(["page_id"])


def raw_records(pages: DataFrame) -> DataFrame:
    """Raw collection rows of a stream of pages (page copies already removed)."""
    recs = P.page_elements(P.classify_pages(pages).drop("body")).where("valid")
    return recs.select(
        record_id(F.col("page_id"), F.col("pos")).alias("_id"),
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        P.record_key(F.col("elem")).alias("key"),
        F.to_json("elem").alias("doc"),
    )


def refined_records(pages: DataFrame) -> DataFrame:
    """Refined rows (page_id, pos and the ten fields) of a stream of pages."""
    recs = P.page_elements(P.classify_pages(pages).drop("body")).where("valid")
    return refine_records(
        recs.withColumn("pos", F.col("pos").cast("int")), doc_col="elem", keep=("page_id", "pos")
    )


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def start_raw_load(
    spark: SparkSession,
    landing: str,
    collection: str,
    checkpoint: str,
    rejects: str | None = None,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start loading landed pages into the raw collection (and rejected pages into `rejects`)."""
    pages = _unique_pages(landed_stream(spark, landing, schemas.NOTICE_PAGES, pattern, files_per_batch))
    queries = [_start(raw_records(pages), collection, checkpoint + "/records", available_now)]
    if rejects:
        queries.append(_start(P.page_rejects(pages, unique=True), rejects, checkpoint + "/rejects", available_now))
    return queries


def start_refined_load(
    spark: SparkSession,
    landing: str,
    collection: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start flattening landed pages into refined rows (page_id, pos and the ten fields)."""
    pages = _unique_pages(landed_stream(spark, landing, schemas.NOTICE_PAGES, pattern, files_per_batch))
    return _start(refined_records(pages), collection, checkpoint, available_now)


def start_university_load(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    location: str | None = None,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending university rows to `table`, created if absent; each fetch loads once."""
    from licita.plans.universities import create_university_table

    if location:
        create_university_table(spark, table, location)
    fetches = landed_stream(spark, landing, schemas.UNIVERSITY_PAGES, pattern, files_per_batch).dropDuplicates(
        ["fetch_id"]
    )
    writer = U.university_rows(fetches).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with `available_now=True` to drain their input."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
