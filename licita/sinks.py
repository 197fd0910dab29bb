"""Writes to collections kept as Parquet folders.

Parquet tables cannot be updated in place, and overwriting a path that the
same job reads deletes the input before it is read. Mutations therefore write
a new version to a fresh location and never touch their input; appends add
files in one job commit and leave earlier rows alone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    return path.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, in the session's shared work folder."""
    return f"{work_root(spark)}/collections/{name}-{uuid.uuid4().hex}"


def append(df: DataFrame, collection: str | None = None, name: str = "collection") -> DataFrame:
    """Append rows to a collection folder in one job commit and return them.

    Without a folder, they start a new collection in the shared work folder, and
    the rows returned are read from there.
    """
    if collection is None:
        return write_version(df, fresh_folder(df.sparkSession, name))
    df.write.mode("append").parquet(collection)
    return df


def write_version(
    df: DataFrame, target: str, inputs: tuple[str, ...] = (), sort_by: str | None = None
) -> DataFrame:
    """Write a new version of a collection to `target` and read it back.

    Refuses a target equal to one of the input locations, and fails if the
    target already exists, so a version is never overwritten. With `sort_by`,
    rows are sorted by that column within each output file (a local sort, no
    shuffle), so Parquet statistics let later lookups by key skip row groups.
    Reading back cuts the lineage: later steps start from the written files.
    """
    if any(_norm(target) == _norm(i) for i in inputs):
        raise ValueError(f"refusing to overwrite an input in place: {target}")
    if sort_by:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def publish(spark: SparkSession, root: str, collections: dict[str, str]) -> None:
    """Make written collections the current ones of `root`, all at once.

    A set of collections is one row in one new file, which Spark moves into place when the row is complete. Until then
    readers find the set before, so a run that fails halfway changes nothing for them.
    """
    names = F.create_map(*[F.lit(x) for pair in collections.items() for x in pair])
    number = max(_published(spark, root), default=(0, None))[0] + 1
    row = spark.range(1).select(F.lit(number).cast("long").alias("number"), names.alias("collections"))
    row.coalesce(1).write.mode("append").parquet(f"{_norm(root)}/published")


def _published(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    try:
        sets = spark.read.schema("number long, collections map<string, string>").parquet(f"{_norm(root)}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    last = sets.orderBy(F.desc("number")).limit(1).select("number", F.to_json("collections").alias("names")).collect()
    return [(r.number, r.names) for r in last]


def current_collections(spark: SparkSession, root: str) -> dict[str, str]:
    """Names and folders of the collections published last under `root`; none before the first time."""
    return next((json.loads(names) for _, names in _published(spark, root)), {})


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint folder.

    Uses `spark.checkpoint.dir` (the cluster's shared checkpoint location).
    Without it, a local session uses a folder under its SQL warehouse; on a
    cluster that folder may exist on one machine only, so the setting is required.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return _norm(conf)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _norm(spark.conf.get("spark.sql.warehouse.dir")) + "/_licita_work"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint.

    Used for small intermediate tables that later steps read several times.
    The checkpoint goes to the session's shared checkpoint folder; a folder is
    set from `work_root` only when the session has none.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)
