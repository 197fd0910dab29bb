"""Spelling variants: words that differ by one letter, and the form that each rare one stands for.

Two words that one inserted, deleted or replaced letter turns into each other
agree everywhere else. So each word joins a block for either half of it, with
all words of its length and the adjacent one that agree outside that half. In a
block, a matrix product of letter counts (the Gram matrix) gives the squared
distances of all its words; one changed letter makes at most 2. Only these pairs
are compared letter by letter.

A block that grows too large is cut into blocks for either half of the changed
part, and again, down to a single letter. That loses no pair and bounds the work of a
task by the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.counting import batch_of, rows_of, tallied
from licita.llm.tables import staged

SHORTEST, LEAST = 5, 3
# A form is at least so many times as frequent as its variant.
RATIO = 2
# Words of a block, unless its words differ in a single place.
LARGEST = 2048
# Words whose distances are taken at once.
TILE = 512

RUN = re.compile("[a-zÀ-ÿ]+")


def runs(text: str | None) -> list[str]:
    """The runs of letters of a text (A-Z, a-z and U+00C0 to U+00FF), with A-Z lower-cased."""
    return RUN.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Columns `word` and `n` of the words that are long and frequent enough."""

    def add(counts: Counter, text: str | None) -> None:
        for word in runs(text):
            if len(word) >= shortest:
                counts[word,] += 1

    return tallied(docs.select("text"), add, "word string").where(F.col("n") >= least)


def _keyed(rows: DataFrame) -> DataFrame:
    """Words that agree outside the letters `a` to `b` get one key; those of the greater length have one more letter there."""
    rest = F.expr("substring(word, b + 1 + char_length(word) - size)")
    return rows.withColumn("key", F.xxhash64("size", "a", "b", F.expr("left(word, a)"), rest))


def blocks(words: DataFrame, largest: int = LARGEST) -> DataFrame:
    """A row for each word and block: key, word, n, `size` (the lesser length) and the changed part `a` to `b`."""
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("a"), half.alias("b")), F.struct(half.alias("a"), F.col("size").alias("b")))
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    rows, done = rows.select("*", F.inline(sides)).where("a < b"), []
    while True:
        rows = staged(_keyed(rows))
        large = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max(F.expr("b - a")).alias("part"))
        large = staged(large.where((F.col("rows") > largest) & (F.col("part") > 1)).select("key"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows])
        done.append(rows.join(large, "key", "left_anti"))
        middle = F.expr("(a + b) div 2").cast("int")
        sides = F.array(F.struct("a", middle.alias("b")), F.struct(middle.alias("a"), "b"))
        rows = rows.join(large, "key", "left_semi").select("word", "n", "size", F.inline(sides).alias("a", "b")).where("a < b")


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word, a column for each letter that occurs in any."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    cells = np.bincount(row * len(letters) + column, minlength=len(words) * len(letters))
    return cells.reshape(len(words), len(letters)).astype(float)


def changed_at(short: str, long: str) -> int | None:
    """The first place where one letter was replaced in, or inserted into, `short` to give `long`; None if that isn't the difference."""
    at = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    same = short[at:] == long[at + 1 :] if len(short) < len(long) else at < len(short) and short[at + 1 :] == long[at + 1 :]
    return at if same else None


def _pairs_among(rows: list[tuple]) -> Iterator[tuple]:
    """Both directions of each near pair of a few whole blocks, each pair from one of its blocks only."""
    keys = np.array([r[0] for r in rows])
    longer = np.array([len(r[1]) > r[3] for r in rows])
    counts = letter_counts([r[1] for r in rows])
    squares = (counts**2).sum(1)
    for at in range(0, len(rows), TILE):
        own = slice(at, at + TILE)
        distance = squares[own, None] + squares[None, at:] - 2 * counts[own] @ counts[at:].T
        near = (distance <= 2) & (keys[own, None] == keys[None, at:]) & ~(longer[own, None] & longer[None, at:])
        for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1))), strict=True):
            (_, w, n, size, a, b), (_, v, m, *_) = rows[at + i], rows[at + j]
            place = changed_at(*sorted((w, v), key=len))
            if place is not None and a <= min(place, size - 1) < b:
                yield w, v, m
                yield v, w, n


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    held: list[tuple] = []
    for row in rows_of(batches):
        if len(held) >= TILE and row[0] != held[-1][0]:
            yield batch_of(list(_pairs_among(held)), kind)
            held = []
        held.append(row)
    if held:
        yield batch_of(list(_pairs_among(held)), kind)


def near_words(words: DataFrame, largest: int = LARGEST) -> DataFrame:
    """Columns word, near and near_n for every two words that one letter turns into each other, in both directions."""
    rows = blocks(words, largest).select("key", "word", "n", "size", "a", "b")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_near, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last word reached from form to form. Every pass doubles the steps taken."""
    links = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Per word: its form and root, how often it occurs (`n`), its near words (`n_near`) and the form's count (`form_n`).

    Words are runs of letters of at least `shortest` characters that occur `least` times or more. Two
    words are near if one inserted, deleted or replaced character turns one into the other. The form is the
    near word that occurs most often (the first in code-point order among equals), if that is at least
    twice as often as the word itself. The root follows the forms to the last; a word without a
    form is its own. Null and empty texts have no words, repeated rows count again, and an empty
    table gives an empty result.
    """
    words = staged(word_counts(docs, shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("is_form", -F.col("best.rank") >= RATIO * F.col("n"))
    found = staged(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_form"), F.col("best.near")).alias("form"), F.when(F.col("is_form"), -F.col("best.rank")).alias("form_n"),
        )
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
