"""Readers for landed and stored tables.

Each reader declares its schema, so no inference pass runs and Parquet gets
column pruning and filter pushdown for whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from licita import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at `path` with a declared schema (no inference pass)."""
    return spark.read.schema(schema).parquet(path)


def read_notice_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed notice search responses: request, status and raw body per page."""
    return read_table(spark, path, schemas.NOTICE_PAGES)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored raw collection, one typed document per row."""
    return read_table(spark, path, schemas.STORE)


def read_refined(spark: SparkSession, path: str) -> DataFrame:
    """The refined collection: _id plus the ten flat fields."""
    return read_table(spark, path, schemas.REFINED)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The change-request log (updates and deletes by business key)."""
    return read_table(spark, path, schemas.REQUESTS)


def read_university_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed university search responses."""
    return read_table(spark, path, schemas.UNIVERSITY_PAGES)


def read_municipalities(spark: SparkSession, path: str) -> DataFrame:
    """The municipality reference list."""
    return read_table(spark, path, schemas.MUNICIPALITIES)


def read_saved_finds(spark: SparkSession, path: str) -> DataFrame:
    """The saved finds: collection, JSON query and limit."""
    return read_table(spark, path, schemas.SAVED_FINDS)
