"""Mix sources to target weights by systematic sampling.

Each document of a source is expected `target / source size` times. The running
sum of these expectations within the source, shifted by one random offset,
crosses a whole number every so often; the document is emitted once for each
crossing. Documents are summed up in order of size, so the emitted words stay
within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.tables import numbered, read, staged, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEED = 20240607
# Offsets are odd multiples of 1/2048: exact in a double next to any row number.
STEPS = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST) -> DataFrame:
    """Targets of sources: columns `source`, `source_size`, `target`, one row per source.

    `sizes` has one row per source (`source`, `source_size`). Sources, by code
    point with null last, take the weights in turn and split `share` times the
    total by weight. A source stops at `most` times its own size, and what it
    leaves is split again among the others until none is above its limit: the
    sources with the lowest limit per weight stop first, so one ordered pass
    finds those that stop. The table of sources is small and is sorted whole.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy("_limit_per_weight", "_place")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    rate = (F.col("_total") * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (
        sizes.withColumn("_place", place)
        .withColumn("_weight", weight)
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_limit", F.col("source_size") * most)
        .withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_rate", rate)
        .withColumn("_stops", F.col("_rate") >= F.col("_limit_per_weight"))
        .withColumn("_free_rate", F.min(F.when(~F.col("_stops"), F.struct("_limit_per_weight", "_place", "_rate"))).over(everything)["_rate"])
        .select("source", "source_size", F.when(F.col("_stops"), F.col("_limit")).otherwise(F.col("_free_rate") * F.col("_weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: str, source: str, key: str, weights=WEIGHTS, share=SHARE, most=MOST, seed=SEED) -> DataFrame:
    """How often each row enters the mix.

    Returns `row` (a struct of all columns of `docs`, whatever their names),
    `size`, `source_size`, `target` and `copies`. A null source is a source of
    its own; sources without words get no copies; an empty table gives an empty
    result. The same rows and seed give the same copies, except that rows equal
    in size and key may swap theirs.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), F.col(size).alias("size"), F.col(key).alias("_key")
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        ((F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(STEPS)) + 0.5) / STEPS).alias("_offset"),
    )
    placed = numbered(rows, ["source"], ["size"], ["_key"], 32, "_place")
    each = F.col("target") / F.col("source_size")
    crossed = F.floor((F.col("_place") + 1) * each + F.col("_offset")) - F.floor(F.col("_place") * each + F.col("_offset"))
    return (
        placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.least(crossed, F.lit(int(most)))).otherwise(0).cast("int"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of `docs` as often as it is taken, with its own columns.

    Rows are counted and numbered without their texts. Rows equal in doc_id, source and text
    enter the mix together, equally often.
    """
    same = F.xxhash64("doc_id", "source", "text")
    sizes = docs.select(same.alias("same"), "source", word_count(F.col("text")).alias("size"))
    sizes = staged(sizes.groupBy("same").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    taken = mix_sources(sizes, "size", "source", "same", **options).where("copies > 0")
    taken = staged(taken.select("row.same", F.sequence(F.lit(1), F.col("copies")).alias("copies")))
    rows = docs.select(F.struct("*").alias("doc"), same.alias("same"))
    return rows.join(taken, "same").select("doc", F.explode("copies")).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, "size", "source", "doc_id")
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
