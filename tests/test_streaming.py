"""Streams give the batch result whatever the arrival order, and survive restarts."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from licita import schemas
from licita.streaming.merges import collection_view, requests_batch
from tests.compare import spark_rows


def land(source: str, landing: str, name: str, parts: int, seed: int, repeat: int = 0, order_by: str | None = None):
    """Split a table into `parts` files of shuffled rows, plus `repeat` re-landed rows in an extra file."""
    table = pq.read_table(source)
    rows = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(rows)
    if order_by:
        values = table.column(order_by).to_pylist()
        rows.sort(key=lambda i: values[i], reverse=True)  # newest first: older copies arrive late
    os.makedirs(landing, exist_ok=True)
    chunks = [rows[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(landing, f"{name}-{i:04d}.parquet")
        paths.append((path, table.take(chunk)))
    if repeat:
        paths.append((os.path.join(landing, f"{name}-{parts:04d}.parquet"), table.take(rows[:repeat])))
    return paths


def write(files):
    for path, table in files:
        pq.write_table(table, path)


def _raw_key(df):
    return spark_rows(df.select("_id", "page_id", "pos", "fetched_at", "key", F.col("doc")))


def _without_new_insert_times(df):
    # New keys take the load time; everything else must match exactly.
    return spark_rows(
        df.withColumn("inserted_at", F.when(F.col("_id").startswith("k"), None).otherwise(F.col("inserted_at")))
    )


def test_a_late_delete_reaches_a_document_without_a_key(spark, tmp_dir):
    """Rows made up for the test: an update takes a document's key away, then an earlier delete of that key arrives."""
    start = dt.datetime(2025, 1, 1)
    base = spark.createDataFrame([{"_id": "1", "numeroControlePNCP": "A"}, {"_id": "2", "numeroControlePNCP": "B"}], schemas.STORE)
    late = [[(2, start + dt.timedelta(hours=1), "update", "A", '{"numeroControlePNCP": null}')], [(1, start, "delete", "A", None)]]
    for number, rows in enumerate(late):
        requests_batch(spark, spark.createDataFrame(rows, schemas.REQUESTS), number, base, f"{tmp_dir}/out", f"{tmp_dir}/state")
    assert [r["_id"] for r in collection_view(spark, base, f"{tmp_dir}/out").collect()] == ["2"]
