"""Reading, staging and numbering rows: what several operations share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.operators.keys import bounded_broadcast
from licita.sinks import work_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Cuts the lineage, so that a lost executor costs a re-read and not a
    recomputation, and lets several later steps start from the same rows.
    """
    target = f"{work_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(
    df: DataFrame,
    groups: Sequence[str],
    sort: Sequence[str],
    ties: Sequence[str],
    spread: int,
    name: str,
) -> DataFrame:
    """Add `name`: the place of each row in its group, gapless from 0, in the order of `sort`.

    No group is gathered into one task. Rows are numbered within small cells
    (group, sort value, one of `spread` hash buckets of `ties`), and each cell
    starts where the cells before it end. Only the table of cell counts is
    ordered as a whole. Rows equal in `sort` and `ties` may swap places.
    """
    cell = [*groups, *sort, "_cell"]
    df = df.withColumn("_cell", F.pmod(F.xxhash64(*ties), F.lit(spread)))
    before = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = before.orderBy(*sort, "_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        *[F.col(c).alias(f"_at{i}") for i, c in enumerate(cell)],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_at{i}")) for i, c in enumerate(cell)]
    within = F.row_number().over(Window.partitionBy(*cell).orderBy(*ties)) - 1
    return (
        df.withColumn("_within", within)
        .join(bounded_broadcast(starts, 500_000), same)
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_cell", "_within", "_start", *[f"_at{i}" for i in range(len(cell))])
    )
