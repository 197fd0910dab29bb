"""Collocations: phrases of two to four words that stand together more often than their parts do.

Texts are parsed into overlapping chunks first (prefix-free parsing). A chunk
ends where the words themselves say so, so equal passages give equal chunks
wherever they stand, and the corpus becomes a dictionary of distinct chunks with
their frequencies. Phrases are counted inside the distinct chunks, weighted by
these. Neighbouring chunks share `OVERLAP` words; a phrase that starts there
counts for the later chunk only.

Phrases of three words or more are counted only where all their pairs are frequent. Which
pairs are is told by a bitmap of fixed size: it never misses a frequent pair, and what
it lets through by chance is dropped by the exact counts.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import compress, pairwise
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.counting import tallied
from licita.llm.tables import read, staged

LONGEST, LEAST, TOP = 4, 30, 2000
OVERLAP = LONGEST - 1
# One word in so many ends a chunk; a chunk without such a word ends after MOST words.
TRIGGER, MOST = 16, 256
# Bits of the map of frequent pairs: 16 MB for any corpus.
SLOTS = 1 << 27
# Characters of a bitmap that Spark's bitmap functions build.
PAGE = 1 << 15

_PIECE = re.compile(rb"[.,;:!?\n-\r]+")


def add_chunks(counts: Counter, lang: str | None, text: str | None) -> None:
    """Count the chunks of a text: language, words joined by spaces, and whether the piece goes on after it."""
    lang = "und" if lang is None else lang
    for piece in _PIECE.split((text or "").encode().lower()):
        words = piece.split()
        start = 0
        for i in range(1, len(words) - OVERLAP):
            if crc32(words[i]) % TRIGGER == 0 or i - start == MOST:
                counts[lang, b" ".join(words[start : i + OVERLAP]).decode(), True] += 1
                start = i
        if words:
            counts[lang, b" ".join(words[start:]).decode(), False] += 1


def frequent_map(counts: DataFrame, least: int) -> bytes:
    """A bitmap with the slot of each phrase that occurs at least `least` times."""
    slot = F.crc32(F.concat_ws("\n", "lang", "phrase").cast("binary")) % SLOTS
    pages = counts.where(F.col("n") >= least).select(F.floor(slot / PAGE).alias("page"), (slot % PAGE).alias("bit"))
    out = bytearray(SLOTS // 8)
    for row in pages.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        out[row.page * PAGE // 8 : (row.page + 1) * PAGE // 8] = row.bits
    return bytes(out)


def short_counts(chunks: DataFrame, size: int) -> DataFrame:
    """How often each word (size 1) or pair of words (size 2) occurs: columns lang, phrase and n."""
    words, length = F.split("chunk", " "), F.size(F.split("chunk", " "))
    starts = length - F.when(F.col("goes_on"), OVERLAP).otherwise(size - 1)
    phrases = F.slice(words, F.lit(1), starts)
    if size == 2:
        phrases = F.zip_with(phrases, F.slice(words, F.lit(2), starts), lambda x, y: F.concat(x, F.lit(" "), y))
    return chunks.select("lang", F.explode(phrases).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def long_counts(chunks: DataFrame, frequent: bytes) -> DataFrame:
    """How often phrases of three words or more occur, given the map of frequent pairs.

    Phrases with a pair that is not frequent may be left out.
    """
    bits = chunks.sparkSession.sparkContext.broadcast(frequent)

    def add(counts: Counter, lang: str, chunk: str, goes_on: bool, n: int) -> None:
        words, pairs, start = chunk.split(" "), bits.value, crc32(f"{lang}\n".encode())
        slots = [crc32(f"{x} {y}".encode(), start) % SLOTS for x, y in pairwise(words)]
        known = [*(pairs[slot >> 3] >> (slot & 7) & 1 for slot in slots), 0]
        for i in compress(range(len(words) - OVERLAP * goes_on), known):
            if not known[i + 1]:
                continue
            phrase = f"{words[i]} {words[i + 1]}"
            for j in range(i + 2, i + LONGEST):
                if not known[j - 1]:
                    break
                phrase = f"{phrase} {words[j]}"
                counts[lang, phrase] += n

    return tallied(chunks.where(F.col("chunk").like("% % %")), add, "lang string, phrase string")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    `a` counts the phrase and must be `least` or more, `n` counts all words of the language. The
    phrase is cut in two where the parts, counted `l` and `r`, leave the lowest
    score: 2,000,000 a / (l + r), rounded down. A phrase that stands inside a longer one at least
    four times out of five is left out. Words are lower-cased (A-Z) and keep
    all characters but spaces, tabs and the marks that end a piece: . , ; : ! ? and line ends.

    A null language is `und`. Null and empty texts have no phrases, repeated rows count again,
    and an empty table gives an empty result.
    """
    chunks = staged(tallied(docs.select("lang", "text"), add_chunks, "lang string, chunk string, goes_on boolean"))
    words = staged(short_counts(chunks, 1))
    pairs = staged(short_counts(chunks, 2).where(F.col("n") >= least))
    longer = long_counts(chunks, frequent_map(pairs, least)).where(F.col("n") >= least)
    known = staged(reduce(DataFrame.unionByName, [words.where(F.col("n") >= least), pairs, longer]))

    split = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = split.where("size > 2").select(
        "lang", "n", F.explode(F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")).alias("phrase")
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("inside is null or cast(inside as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read(spark, folder, "documents"))
