"""Streaming readers of landed tables.

Landed tables arrive as Parquet files in a folder; a file stream source picks
new files up as they land. `pattern` selects which files or subfolders of a
shared folder belong to the table; a subfolder counts with all its part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in `folder` (those that `pattern` names), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}" if pattern else folder)
