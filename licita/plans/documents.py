"""Jobs over landed documents as whole JSON, known fields or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita import sinks
from licita.operators import pages as P
from licita.operators import universities as U
from licita.operators.inventory import schema_of_documents
from licita.operators.keys import pick_per_key
from licita.operators.patches import patch_documents
from licita.plans.merges import COPY_ORDER
from licita.sources import read_notice_pages, read_requests, read_university_pages, table_path


def document_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema of all landed documents at every depth: which types each field takes, how often and since when.

    A new field or a new type of an old one shows when a service has changed.
    """
    notices = P.valid_records(read_notice_pages(spark, table_path(folder, "notice_pages")))
    entries = U.entries(read_university_pages(spark, table_path(folder, "university_pages"))).where("is_object")
    return schema_of_documents(
        notices.select(F.lit("notice").alias("source"), "doc", F.col("fetched_at").alias("at")).unionByName(
            entries.select(F.lit("university").alias("source"), F.col("entry").alias("doc"), F.col("fetched_at").alias("at"))
        )
    )


def patch_open_documents(
    spark: SparkSession, folder: str, output: str | None = None, outcomes: str | None = None
) -> DataFrame:
    """The latest landed version of each notice after all change requests, as whole JSON documents.

    Any field at any depth can change, and unknown fields stay. Change requests and key corrections run as one
    log. The documents are written as a new version to `output` and the outcome of each request to `outcomes`;
    without these names, to new folders in the shared work folder.
    """
    records = P.valid_records(read_notice_pages(spark, table_path(folder, "notice_pages"))).where("key is not null")
    docs = pick_per_key(records.select("key", *COPY_ORDER, "doc"), "key", COPY_ORDER).select("key", "doc")
    logs = [
        read_requests(spark, table_path(folder, table)).withColumn("log", F.lit(i))
        for i, table in enumerate(("notice_requests", "key_requests"))
    ]
    changed, report = patch_documents(sinks.materialize(docs), logs[0].unionByName(logs[1]))
    sinks.write_version(report, outcomes or sinks.fresh_folder(spark, "outcomes"))
    return sinks.write_version(changed, output or sinks.fresh_folder(spark, "patched"))
