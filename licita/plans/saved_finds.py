"""Run a table of saved finds against the stored collections."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from licita.operators.finds import holds_all
from licita.operators.ranking import keyed_running_sum
from licita.sources import read_refined, read_saved_finds, read_store, table_path

# Finds answered by one scan of a collection.
FINDS_PER_SCAN = 200
COLLECTIONS = {"notice_store": read_store, "refined_notices": read_refined}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_query(text: str | None) -> dict | None:
    """The mapping of paths to plain values in a find's JSON text; None if it is not one.

    Null text asks for every document. A repeated path or an array or object as value makes a find invalid.
    """
    if text is None:
        return {}
    try:
        # Objects become tuples of pairs, which tells them from arrays and keeps repeated paths.
        pairs = json.loads(text, object_pairs_hook=tuple, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, tuple) or any(isinstance(value, (list, tuple)) for _, value in pairs):
        return None
    query = dict(pairs)
    return query if len(query) == len(pairs) else None


def _conditions(text: str | None) -> list[tuple[str, str]] | None:
    """Paths and values (as JSON text) of a find; None if it is invalid or asks for text that no document can hold."""
    query = parse_query(text)
    if query is None or any("\ud800" <= c <= "\udfff" for part in query.items() for c in str(part)):
        return None
    return [(path, json.dumps(value)) for path, value in query.items()]


def find_conditions(finds: DataFrame) -> DataFrame:
    """`find_id`, `collection` and `conditions` of the valid finds of a table."""
    conditions = F.udf(_conditions, "array<struct<path:string,value:string>>")
    finds = finds.where("coalesce(max_docs, 0) >= 0").select("find_id", "collection", conditions("query").alias("conditions"))
    return finds.where("conditions is not null")


def _matches(documents: DataFrame, finds: list[tuple[Row, dict]]) -> DataFrame:
    """find_id, max_docs and _id of each match, from one scan for all these finds."""
    hits = [
        F.when(
            holds_all(documents.schema, query),
            F.struct(F.lit(row.find_id).cast("long").alias("find_id"), F.lit(row.max_docs or 0).alias("max_docs")),
        )
        for row, query in finds
    ]
    return documents.select("_id", F.explode(F.array_compact(F.array(*hits))).alias("hit")).select("hit.*", "_id")


def run_saved_finds(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that each saved find returns, with their rank by _id.

    A find names its collection, a JSON object of paths and values, and the
    most documents it wants (0 or null: all). Invalid finds return nothing. All finds on a
    collection share its scans, and a find that matches every document is
    ranked by many tasks.
    """
    blocks: dict[str, list[list]] = {name: [[]] for name in COLLECTIONS}
    for row in read_saved_finds(spark, table_path(folder, "saved_finds")).toLocalIterator():
        query = parse_query(row.query)
        if row.collection not in COLLECTIONS or query is None or (row.max_docs or 0) < 0:
            continue
        if len(blocks[row.collection][-1]) == FINDS_PER_SCAN:
            blocks[row.collection].append([])
        blocks[row.collection][-1].append((row, query))
    parts = [
        _matches(COLLECTIONS[name](spark, table_path(folder, name)), block)
        for name, own in blocks.items()
        for block in own
        if block
    ]
    if not parts:
        return spark.createDataFrame([], "find_id long, _id string, rank int")
    matches = reduce(DataFrame.unionByName, parts)
    ranked = keyed_running_sum(matches, ["find_id"], [F.col("_id")], F.lit(1), "rank")
    return ranked.where((F.col("max_docs") == 0) | (F.col("rank") <= F.col("max_docs"))).select(
        "find_id", "_id", F.col("rank").cast("int").alias("rank")
    )
