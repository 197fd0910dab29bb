"""Streaming merges: landed pages upserted by key, and the request log applied as it arrives.

Parquet has no MERGE, and rewriting a whole collection per micro-batch would
cost as much as the collection. Each stream therefore keeps, next to the
untouched starting collection, a **changes** table holding the current rows of
every key the stream has touched, and the set of touched **keys**. The
collection is read as the starting rows of untouched keys plus the changes
(`collection_view`), and a micro-batch only rewrites the changes, whose size
grows with the keys touched, not with the collection.

Each micro-batch writes a version numbered by its batch id from the version
before; a batch replayed after a failure writes the same version again from
the same inputs into a new attempt folder, and a version is recorded as
committed only after it is complete, which makes the streams exactly-once
without deleting anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from licita import schemas, sinks
from licita.operators import merge
from licita.operators import requests as R
from licita.plans.merges import COPY_ORDER, incoming_copies, refined_incoming, typed_incoming
from licita.streaming.sources import landed_stream

KEY = schemas.KEY


def _attempt_path(root: str, batch_id: int, attempt: str, part: str) -> str:
    return f"{root.rstrip('/')}/data/v={batch_id}/a={attempt}/{part}"


def _committed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("batch long, attempt string").parquet(f"{root.rstrip('/')}/committed")


def _attempt_of(spark: SparkSession, root: str, batch_id: int) -> str:
    """The committed write attempt of a batch; a replayed batch may have several, all complete."""
    row = _committed(spark, root).where(F.col("batch") == batch_id).agg(F.max("attempt").alias("a")).first()
    if row["a"] is None:
        raise RuntimeError(f"batch {batch_id} under {root} was never committed")
    return row["a"]


def version_path(spark: SparkSession, root: str, batch_id: int, part: str) -> str:
    """Location of a part of the committed attempt of version `batch_id`."""
    return _attempt_path(root, batch_id, _attempt_of(spark, root, batch_id), part)


def _previous(spark: SparkSession, root: str, batch_id: int, part: str, schema) -> DataFrame:
    """A part written by the batch before (empty before the first batch)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(spark, root, batch_id - 1, part))


def _write_version(parts: dict[str, DataFrame], root: str, batch_id: int) -> str:
    """Write every part of version `batch_id` into a fresh attempt folder, then record the attempt.

    Nothing is overwritten or deleted: a batch replayed after a failure writes
    a new attempt, and the commit record (appended only once the attempt is
    complete) tells readers which attempt to read. Returns the attempt id.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    spark = None
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(_attempt_path(root, batch_id, attempt, name))
        spark = df.sparkSession
    record = spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
    record.write.mode("append").parquet(f"{root.rstrip('/')}/committed")
    return attempt


def has_versions(spark: SparkSession, root: str) -> bool:
    """True once a stream has committed at least one version under `root`."""
    try:
        return _committed(spark, root).limit(1).count() > 0
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def latest_part(spark: SparkSession, root: str, part: str, schema) -> DataFrame:
    """A part of the newest committed version under `root`."""
    newest = _committed(spark, root).agg(F.max("batch").alias("b")).first()["b"]
    return spark.read.schema(schema).parquet(version_path(spark, root, newest, part))


def _keys_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType())])


def collection_view(spark: SparkSession, base: DataFrame, root: str, key: str = KEY) -> DataFrame:
    """The collection a stream maintains: base rows of untouched keys plus the changed rows."""
    if not has_versions(spark, root):
        return base
    keys = latest_part(spark, root, "keys", _keys_schema(key))
    changes = latest_part(spark, root, "changes", base.schema)
    return base.join(keys, key, "left_anti").select(*base.columns).unionByName(changes)


_LATEST_SCHEMA = "key string, fetched_at timestamp, page_id bigint, pos int"


def upsert_batch(
    spark: SparkSession,
    pages: DataFrame,
    batch_id: int,
    base: DataFrame,
    out_root: str,
    state_root: str,
    refined: bool = False,
) -> None:
    """Merge one batch of landed pages into the changes of the batch before.

    A key is replaced only when the batch holds a copy later (fetched_at,
    page_id, pos) than the copy already merged for it, so late-arriving older
    copies never win. A replaced key keeps the id (and insertion time) of its
    first row in the collection; new keys get key-derived ids. With `refined`,
    the collection is the refined one, matched on `id`.
    """
    key = "id" if refined else KEY
    copies = incoming_copies(pages)
    prev_latest = _previous(spark, state_root, batch_id, "latest", _LATEST_SCHEMA)
    order = F.struct(*COPY_ORDER)
    prev = prev_latest.select(F.col("key").alias("_pkey"), F.struct(*COPY_ORDER).alias("_porder"))
    winners = copies.join(prev, copies["key"] == prev["_pkey"], "left").where(
        F.col("_porder").isNull() | (order > F.col("_porder"))
    ).drop("_pkey", "_porder")
    winners = sinks.materialize(winners)
    new_latest = prev_latest.join(winners.select("key"), "key", "left_anti").unionByName(
        winners.select("key", *COPY_ORDER)
    )
    _write_version({"latest": new_latest}, state_root, batch_id)

    prev_keys = _previous(spark, out_root, batch_id, "keys", _keys_schema(key))
    prev_changes = _previous(spark, out_root, batch_id, "changes", base.schema)
    won = winners.select(F.col("key").alias(key))
    # Rows the collection holds now for the keys this batch replaces.
    current = (
        base.join(won, key, "left_semi")
        .join(prev_keys, key, "left_anti")
        .select(*base.columns)
        .unionByName(prev_changes.join(won, key, "left_semi").select(*base.columns))
    )
    if refined:
        incoming = refined_incoming(winners, by_key=True)
        merged = merge.upsert(current, incoming.withColumnRenamed("_id", "_src_id"), key, "_id", F.col("_src_id"))
    else:
        incoming = typed_incoming(winners, F.current_timestamp(), by_key=True)
        merged = merge.upsert(
            current,
            incoming.withColumnRenamed("_id", "_src_id").drop("inserted_at"),
            key,
            "_id",
            F.col("_src_id"),
            keep_from_stored=("inserted_at",),
            defaults={"inserted_at": F.current_timestamp()},
        )
    changes = prev_changes.join(won, key, "left_anti").select(*base.columns).unionByName(merged.select(*base.columns))
    keys = prev_keys.unionByName(won).distinct()
    _write_version({"changes": changes, "keys": keys}, out_root, batch_id)


def start_raw_upsert(
    spark: SparkSession,
    landing: str,
    base: DataFrame,
    out_root: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
    refined: bool = False,
) -> StreamingQuery:
    """Keep a raw (or, with `refined`, the refined) collection merged with landed pages as they arrive."""
    stream = landed_stream(spark, landing, schemas.NOTICE_PAGES, pattern, files_per_batch)
    state_root = checkpoint.rstrip("/") + "/latest"

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, batch_id, base, out_root, state_root, refined)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint + "/stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_OUTCOMES_SCHEMA = "request_id bigint, op string, outcome string, target_id string"


_LINKS_SCHEMA = "from_key string, to_key string"


def _key_links(requests: DataFrame) -> DataFrame:
    """(from_key, to_key) for every valid update that sets the key: documents can move between them."""
    moves = R.with_validation(requests).where(
        F.col("reason").isNull() & (F.col("op") == R.UPDATE) & F.map_contains_key("patch", KEY)
    )
    return moves.select(
        F.col("pncp_id").alias("from_key"),
        F.try_variant_get(F.element_at("patch", F.lit(KEY)), "$", "string").alias("to_key"),
    ).where(F.col("from_key").isNotNull() & F.col("to_key").isNotNull())


def _linked_closure(keys: DataFrame, links: DataFrame) -> DataFrame:
    """`keys` plus every key connected to them through links, in either direction.

    Each round adds the neighbours of the current set with two joins; rounds
    stop when the set no longer grows, after as many rounds as the longest
    chain of key changes.
    """
    both = links.select(F.col("from_key").alias("a"), F.col("to_key").alias("b")).unionByName(
        links.select(F.col("to_key").alias("a"), F.col("from_key").alias("b"))
    )
    current = sinks.materialize(keys.distinct())
    size = current.count()
    while True:
        grown = current.unionByName(
            current.join(both, current[KEY] == both["a"]).select(F.col("b").alias(KEY))
        ).distinct()
        grown = sinks.materialize(grown)
        new_size = grown.count()
        if new_size == size:
            return grown
        current, size = grown, new_size


def requests_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, base: DataFrame, out_root: str, state_root: str
) -> None:
    """Fold one batch of requests into the log and rebuild the keys it touches.

    Requests of different keys never interact, so only the keys named in this
    batch are rebuilt, from their starting documents and every logged request
    of those keys in (requested_at, request_id) order. An update that changes a
    key links the two keys; the rebuilt set is closed over such links, and the
    rebuild runs the log in segments around them. The result is the same
    whatever order the requests arrive in.
    """
    log_root, out_state = state_root + "/log", state_root + "/outcomes"
    prev_log = _previous(spark, log_root, batch_id, "log", schemas.REQUESTS)
    prev_links = _previous(spark, log_root, batch_id, "links", _LINKS_SCHEMA)
    fresh = batch.dropDuplicates(["request_id"]).join(prev_log.select("request_id"), "request_id", "left_anti")
    attempt = _write_version(
        {"log": prev_log.unionByName(fresh), "links": prev_links.unionByName(_key_links(fresh)).distinct()},
        log_root,
        batch_id,
    )
    log = spark.read.schema(schemas.REQUESTS).parquet(_attempt_path(log_root, batch_id, attempt, "log"))
    links = spark.read.schema(_LINKS_SCHEMA).parquet(_attempt_path(log_root, batch_id, attempt, "links"))
    fresh = log.join(prev_log.select("request_id"), "request_id", "left_anti")

    named = fresh.where(F.col("pncp_id").isNotNull()).select(F.col("pncp_id").alias(KEY))
    if links.limit(1).count() > 0:
        touched = _linked_closure(named, links)
    else:
        touched = named.distinct()
    docs = base.join(touched, KEY, "left_semi").select(*base.columns)
    reqs = log.join(touched.withColumnRenamed(KEY, "pncp_id"), "pncp_id", "left_semi")
    keyless = fresh.where(F.col("pncp_id").isNull())
    rebuilt, resolved = R.run_log(docs, reqs.unionByName(keyless), materialize=sinks.materialize)
    rebuilt = rebuilt.select(*base.columns)

    prev_keys = _previous(spark, out_root, batch_id, "keys", _keys_schema(KEY))
    prev_changes = _previous(spark, out_root, batch_id, "changes", base.schema)
    # All documents that started under a rebuilt key were rebuilt, or removed, whatever key they carried since.
    changes = prev_changes.join(docs.select("_id"), "_id", "left_anti").select(*base.columns).unionByName(rebuilt)
    keys = prev_keys.unionByName(touched).unionByName(rebuilt.select(KEY)).distinct()
    _write_version({"changes": changes, "keys": keys}, out_root, batch_id)

    prev_out = _previous(spark, out_state, batch_id, "outcomes", _OUTCOMES_SCHEMA)
    redone = resolved.select("request_id", "op", "outcome", "target_id")
    outcomes = prev_out.join(redone.select("request_id"), "request_id", "left_anti").unionByName(redone)
    _write_version({"outcomes": outcomes}, out_state, batch_id)


def start_apply_requests(
    spark: SparkSession,
    landing: str,
    base: DataFrame,
    out_root: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Apply change requests to a collection as they land (see `requests_batch`)."""
    stream = landed_stream(spark, landing, schemas.REQUESTS, pattern, files_per_batch)
    state_root = checkpoint.rstrip("/") + "/state"

    def each(batch: DataFrame, batch_id: int) -> None:
        requests_batch(batch.sparkSession, batch, batch_id, base, out_root, state_root)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint + "/stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
