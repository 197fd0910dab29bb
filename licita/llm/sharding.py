"""Balanced label propagation: linked documents share a shard while shards stay even.

Documents that share a group key are linked. Every linked document starts on a
shard of its own hash and takes the label that most of its group has. All
members of a group are linked to each other, so one round of this settles the
labels. The balance is then solved for all shards at once, from the number of groups of
each label and size: groups move whole from shards with too many rows to
those with room, and full shards exchange groups. Unlinked documents fill the
remaining places, so the row counts of any two shards differ by one at most.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.tables import numbered, read, staged

ROWS_PER_CELL = 5_000
MOST_CELLS = 400_000


def _make_room(held: list[Counter], free: list[int], shard: int, size: int) -> bool:
    """Exchange single groups with other shards until `shard` has `size` free places, if that can be done."""
    for other in sorted(set(range(len(free))) - {shard}, key=lambda s: -free[s]):
        while free[shard] < size and free[other]:
            back = [0, *sorted(n for n, count in held[other].items() if count)]
            swaps = []
            for away in (n for n, count in held[shard].items() if count):
                least = back[min(bisect_left(back, away - free[other]), len(back) - 1)]
                if away - free[other] <= least < away:
                    swaps.append((away - least, away, least))
            if not swaps:
                break
            gain, away, least = max(swaps)
            for n, giver, taker in ((away, shard, other), (least, other, shard)):
                if n:
                    held[giver][n] -= 1
                    held[taker][n] += 1
            free[shard] += gain
            free[other] -= gain
    return free[shard] >= size


def _packed(labels: dict[int, Counter], quota: list[int], closed: int) -> tuple[list[Counter], list[int], list[int]]:
    """Number of whole groups by size for each shard, its free places, and the sizes of the groups left over.

    `labels` has for each size the number of groups by label. Large groups come first, and groups stay where their
    label is as far as the balance allows. The last `closed` shards get no groups.
    """
    shards = range(len(quota))
    free, held, left = [q if s < len(quota) - closed else 0 for s, q in enumerate(quota)], [Counter() for _ in quota], []
    for size in sorted(labels, reverse=True):
        rest = labels[size].total()
        # Each shard keeps groups of its own label up to an even share, then takes others. With all sizes everywhere, shards can exchange groups later.
        share, roomy = rest // len(quota), sorted(shards, key=lambda s: -free[s])
        own = [(s, min(share, labels[size][s])) for s in shards]
        for s, most in own + [(s, n) for n in (share, share + 1, labels[size].total()) for s in roomy]:
            n = min(most - held[s][size], rest, free[s] // size)
            if n > 0:
                held[s][size] += n
                free[s] -= n * size
                rest -= n
        left += [size] * rest
    over, hopeless = [], set()
    for size in left:
        home = None
        if size <= max(quota) and size not in hopeless:
            home = next((s for s in sorted(shards, key=lambda s: -free[s]) if _make_room(held, free, s, size)), None)
        if home is None:
            hopeless.add(size)
            over.append(size)
        else:
            held[home][size] += 1
            free[home] -= size
    return held, [q if s >= len(quota) - closed else free[s] for s, q in enumerate(quota)], over


def _moves(labels: dict[int, Counter], held: list[Counter], over: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Rows (label, size, first, end, part): the groups of a label and size numbered from `first` to before `end` go to `part`.

    Parts are the shards, then one for each group in `over`.
    """
    moves, split = [], defaultdict(list)
    for i, size in enumerate(over):
        split[size].append(len(held) + i)
    for size, there in labels.items():
        wanted = Counter({s: h[size] for s, h in enumerate(held) if h[size]}) + Counter(split[size])
        stay = there & wanted
        guests = list((wanted - stay).items())
        for label, count in there.items():
            if stay[label]:
                moves.append((label, size, 0, stay[label], label))
            at = stay[label]
            while at < count:
                part, places = guests.pop()
                n = min(places, count - at)
                moves.append((label, size, at, at + n, part))
                at += n
                if n < places:
                    guests.append((part, places - n))
    return moves


def balanced_shards(docs: DataFrame, key: str, group: str, shards: int) -> DataFrame:
    """Columns `key`, `shard` (from 0) and `slot` (the gapless place in the shard), one row per row of `docs`.

    Rows with a null group have no links. A group is split only if it is larger than a shard, or if no shard
    has room for it and exchanging single groups makes none, and then over few shards. Rows with equal keys are
    placed one by one. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(group).alias("group"))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("label")
    votes = rows.where("group is not null").groupBy("group", start).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", F.xxhash64("group", "label").alias("tie"), "label"))
    groups = staged(votes.groupBy("group").agg(F.sum("n").alias("size"), most["label"].alias("label")).where("size > 1"))

    labels: dict[int, Counter] = defaultdict(Counter)
    for r in groups.groupBy("label", "size").agg(F.count(F.lit(1)).alias("groups")).collect():
        labels[r["size"]][r["label"]] = r["groups"]
    # Groups larger than a shard get whole shards to themselves, unless another group would be split for it.
    closed = sum(size // max(quota) * there.total() for size, there in labels.items() if size > max(quota))
    held, free, over = min((_packed(labels, quota, n) for n in sorted({closed, 0}, reverse=True)), key=lambda x: len(x[2]))

    spread = min(MOST_CELLS // (2 * shards + 1), total // ROWS_PER_CELL + 1)
    moves = docs.sparkSession.createDataFrame(_moves(labels, held, over), "label int, size long, first long, end long, part int")
    turns = numbered(groups, ["label", "size"], [], ["group"], total // (ROWS_PER_CELL * shards) + 1, "turn")
    placed = turns.join(F.broadcast(moves), ["label", "size"]).where("turn >= first and turn < end").select("group", "part")
    lone = len(quota) + len(over)
    linked = rows.where("group is not null").join(placed, "group", "left").select("key", F.coalesce("part", F.lit(lone)).alias("part"))
    parts = staged(linked.unionAll(rows.where("group is null").select("key", F.lit(lone).alias("part"))))
    parts = numbered(parts, ["part"], [], ["key"], spread, "place")

    # Groups that must be split take the free places of few shards; the unlinked rows fill what is left.
    shard, slot = F.col("part"), F.col("place")
    for part, size in enumerate([*over, sum(free) - sum(over)], len(quota)):
        at = 0
        while at < size:
            s = min(range(shards), key=lambda s: (free[s] < size - at, free[s] if free[s] >= size - at else -free[s]))
            n = min(free[s], size - at)
            here = (F.col("part") == part) & (F.col("place") >= at) & (F.col("place") < at + n)
            shard = F.when(here, F.lit(s)).otherwise(shard)
            slot = F.when(here, F.col("place") - at + quota[s] - free[s]).otherwise(slot)
            free[s] -= n
            at += n
    return parts.select("key", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents on 16 shards with row counts at most one apart, equal texts together where they fit."""
    text = F.col("text")
    docs = staged(
        read(spark, folder, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.when(text.isNotNull(), F.md5(text.cast("binary"))).alias("group"),
        )
    )
    # Rows of equal key are told apart by a number, so that each finds its own place again.
    docs = docs.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("size", "text_crc32")))
    placed = balanced_shards(docs.select(F.struct("doc_id", "copy").alias("row"), "group"), "row", "group", shards)
    placed = placed.select(F.col("key.doc_id").alias("_id"), F.col("key.copy").alias("_copy"), "shard", "slot")
    return docs.join(placed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
