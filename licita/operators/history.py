"""Versions of rows over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.operators.ranking import in_ranges, previous_values, running_sum


def versions(copies: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Runs of equal copies of each key: the fields, version (from 1), valid_from, valid_to and copies.

    The first column of `order` is the date of a copy, and `order` tells all copies of a key
    apart. A version begins where any field differs from the copy before; two nulls are equal. Values
    that return after a change are a new version. A key with very many copies is spread over many tasks.
    """
    columns = [F.col(c) for c in order]
    held = copies.select(key, *[c for c in order if c != key], F.struct(*[f for f in fields if f != key]).alias("_fields"))
    ranged = previous_values(in_ranges(held, [key], columns), [key], columns, "_fields", "_before")
    marked = ranged.withColumn("_v", F.when(F.col("_before").eqNullSafe(F.col("_fields")), 0).otherwise(1)).drop("_before")
    runs = running_sum(marked, [key], columns, "version").groupBy(key, "version").agg(
        F.min_by("_fields", F.struct(*order)).alias("_fields"), F.min(order[0]).alias("valid_from"), F.count(F.lit(1)).alias("copies")
    )
    following = runs.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    out = [key if f == key else F.col(f"_fields.{f}").alias(f) for f in fields]
    return runs.join(following, [key, "version"], "left").select(*out, F.col("version").cast("int"), "valid_from", "valid_to", "copies")
