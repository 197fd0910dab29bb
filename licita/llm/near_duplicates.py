"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct five-word shingles. Two permutations make
the whole signature: the first scatters the shingles over a circle of 2^32
places, the second ranks the places, and each further coordinate shifts the
circle by one. Bands of four coordinates bring likely pairs together, and a
pair is linked only when the full sets overlap enough.

Texts with equal sets are merged first. Each text is then compared with one other
that shares a bucket, twice over, which settles most buckets; only pairs that are
still in different components after that, and whose sets can't differ too much by
their parities, are compared one by one. So a group of copies costs a few
comparisons for each text, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.components import connected
from licita.llm.hashing import mix, sequence_hashes, word_hashes
from licita.llm.tables import read, staged
from licita.operators.keys import bounded_broadcast

SHINGLE = 5
# 32 bands of 4: a pair with similarity 0.75 shares no band once in 200,000 times.
BANDS, ROWS = 32, 4
# Of 128 signature bits, a pair with similarity 0.75 differs in 16 on average and in over 38 once in 10^8 times.
BITS_APART = 38
# Each text's set as parities: bit i tells whether an odd number of its shingles falls on place i of these.
PLACES = 1024
PARTS = 16
# Ids of texts to compare are sent to every task up to this many, and joined by a shuffle beyond.
MOST_SENT = 2_000_000
# Rounds in which each text is compared with one other before the remaining pairs are.
HOOKS = 2

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_set(data: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; A-Z count as a-z. With fewer than five words: one for the whole."""
    words = word_hashes((data or b"").lower())
    if 0 < len(words) < SHINGLE:
        return sequence_hashes(words, len(words))
    return np.unique(sequence_hashes(words, SHINGLE))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The coordinates: for every shift, the lowest rank that any shingle's place gets."""
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    places = (mix(shingles + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(places), 512):
        x = places[None, at : at + 512] + _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def parities(shingles: np.ndarray) -> np.ndarray:
    """The set as `PLACES` bits. Two sets differ in at least as many shingles as their bits differ in places."""
    places = (mix(shingles + np.uint64(3)) % np.uint64(PLACES)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PLACES) & 1).astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(ROWS, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    for batch in batches:
        rows = []
        for data in batch.column("data"):
            s = shingle_set(data.as_py())
            if not len(s):
                rows.append((0, None, None, None, None, None, None))
                continue
            sig = signature(s)
            bands = mix((sig.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64))
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            # The ranks' low bits are even; a spread of each gives one fair bit.
            bits = np.packbits((mix(sig.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).view(np.int64)
            whole = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))], np.uint64).view(np.int64)
            rows.append((len(s), int(whole[0]), int(whole[1]), int(bits[0]), int(bits[1]), parities(s), bands))
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
        arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
        names = ["doc_id", "n", "s1", "s2", "b1", "b2", "parities", "bands"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)


def _overlaps(threshold: int):
    """Rows of one pivot come together, its own text first: compare every other text with it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, shingles = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, data in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("data"), strict=True):
                own = shingle_set(data.as_py())
                if b is None:
                    pivot, shingles = a, own
                    continue
                assert pivot == a, "a pivot's text comes before the texts to compare"
                both = len(np.intersect1d(shingles, own, assume_unique=True))
                if 100 * both >= threshold * (len(shingles) + len(own) - both):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare


def _linked(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets are similar enough.

    A pivot `a` with many partners is spread over several parts, each with one
    copy of the pivot's text; a task holds two texts at a time.
    """
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    wanted = pairs.unionAll(pairs.select("a", F.lit(None).cast("long"), "part").distinct())
    rows = wanted.withColumn("doc_id", F.coalesce("b", "a")).join(texts, "doc_id")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return rows.select("a", "b", "data").mapInArrow(_overlaps(threshold), "a long, b long")


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    at = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return at.withColumn("root", F.coalesce("root", "doc_id"))


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """Components of near-duplicate texts: `doc_id`, `n_shingles`, `component_id`, one row per row of `docs`.

    `docs` has `doc_id` and `text`; documents are linked when 100 times the
    common shingles reach `threshold` times those of either. `component_id` is the smallest
    doc_id reachable. Null, empty and white-space texts have no shingles and are linked
    with nothing. Rows that repeat a doc_id count as copies of one document if their
    texts are equal, and must not differ otherwise. An empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("data"))
    kinds = "doc_id long, n long, s1 long, s2 long, b1 long, b2 long, parities array<long>, bands array<long>"
    sketches = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")).mapInArrow(_sketches, kinds))

    whole = ["n", "s1", "s2"]
    firsts = staged(sketches.where("n > 0 and doc_id is not null").groupBy(*whole).agg(F.min("doc_id").alias("first")))
    reps = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = reps.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("d1"), F.max("doc_id").alias("d2")).where("d1 < d2")
    members = staged(members.join(shared.select("bucket"), "bucket").distinct())
    # Only texts that share a bucket are compared, so the others need not move.
    partnered = bounded_broadcast(staged(members.select("doc_id").distinct()), MOST_SENT)
    texts = staged(texts.join(partnered, "doc_id", "left_semi"))
    traits = sketches.join(partnered, "doc_id", "left_semi").select("doc_id", "n", "b1", "b2", "parities", "bands")
    traits = traits.dropDuplicates(["doc_id"])

    # Rounds with one comparison for each text: with the lowest component root it shares a bucket with.
    tried = links = roots = None
    for _ in range(HOOKS):
        at = members.select("bucket", "doc_id")
        if roots is None:
            at = at.withColumn("root", F.col("doc_id"))
        else:
            at = _with_roots(at, roots)
        lowest = at.groupBy("bucket").agg(F.min("root").alias("a"))
        hooks = at.join(lowest, "bucket").groupBy("doc_id", "root").agg(F.min("a").alias("a")).where("a < root")
        hooks = hooks.select("a", F.col("doc_id").alias("b"))
        hooks = staged(hooks if tried is None else hooks.join(tried, ["a", "b"], "left_anti"))
        found = staged(_linked(hooks, texts, threshold))
        tried = hooks if tried is None else tried.unionAll(hooks)
        links = found if links is None else links.unionAll(found)
        roots = connected(links)

    # Then the pairs of a bucket that are still apart, unless numbers that bound their similarity rule them out.
    at = _with_roots(members, roots)
    mixed = at.groupBy("bucket").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 < r2").select("bucket")
    at = staged(at.join(mixed, "bucket", "left_semi").select("bucket", "doc_id", "root"))
    at = at.join(traits, "doc_id")
    x, y = at.alias("x"), at.alias("y")
    # A pair that shares several buckets comes up in the first of them only.
    first = F.array_intersect("x.bands", "y.bands")[0]
    apart = F.bit_count(F.col("x.b1").bitwiseXOR(F.col("y.b1"))) + F.bit_count(F.col("x.b2").bitwiseXOR(F.col("y.b2")))
    words = [F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PLACES // 64)]
    differ = reduce(Column.__add__, words)
    close = (
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.root") != F.col("y.root"))
        & (apart <= BITS_APART)
        & (differ * (100 + threshold) <= (F.col("x.n") + F.col("y.n")) * (100 - threshold))
        & (first == F.col("x.bucket"))
    )
    pairs = x.join(y, close).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    pairs = staged(pairs.join(tried, ["a", "b"], "left_anti"))
    roots = staged(connected(links.unionAll(_linked(pairs, texts, threshold))))

    classes = firsts.join(roots.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select(*whole, F.coalesce("root", "first").alias("component_id"))
    return sketches.select("doc_id", *whole).join(classes, whole, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """`docs` with one document of each group, the one with the smallest doc_id. Rows with a null doc_id stay."""
    found = near_duplicates(docs.select("doc_id", "text"), threshold).where("doc_id != component_id")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles, its group, and whether it is the one kept of the group."""
    found = near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
