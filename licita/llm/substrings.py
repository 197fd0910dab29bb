"""Remove passages that an earlier document already has, found with suffix automata.

A window is a run of `window` words. A document loses every word of each window
that also starts in a document with a smaller doc_id.

Comparing every document with automata of the whole corpus would cost the
square of its size, so the reference text is cut into shards first. The
smallest hash of the short word groups inside a window is the window's anchor;
equal windows have equal anchors wherever they stand. Neighbouring windows with
one anchor form a span, and only a number for each span is shuffled: a span that
an earlier document has too is repeated as a whole. Words move only for the first
holders of spans whose anchor other documents surround with other words.

Those spans are dealt to shards by the anchor and the words beside it, so that a
common phrase is no single shard. In each shard, a suffix automaton takes in the
spans of earlier documents one after the other, and each later span is streamed
through it for its matching statistics: where the longest match reaches the
window's length, the window has been seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.hashing import mix, sequence_hashes, word_hashes, word_places
from licita.llm.tables import WORD, read, staged

WINDOW = 13
GRAM = 4
# A span holds at most so many windows; a longer run with one anchor gives several spans.
LONGEST = 256

_PLACE_WEIGHTS = mix(np.arange(LONGEST, dtype=np.uint64)) | np.uint64(1)


class SuffixAutomaton:
    """All word sequences of the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, words: list) -> None:
        for word in words:
            self._extend(word)
        self._extend(object())  # equal to nothing, so no match runs from one text into the next

    def _extend(self, word) -> None:
        new = self._state(dict(), self.length[self.last] + 1)
        at = self.last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            old = self.next[at][word]
            if self.length[old] != self.length[at] + 1:
                copy = self._state(dict(self.next[old]), self.length[at] + 1)
                self.link[copy] = self.link[old]
                self.link[old] = copy
                while at >= 0 and self.next[at].get(word) == old:
                    self.next[at][word] = copy
                    at = self.link[at]
                old = copy
            self.link[new] = old
        self.last = new

    def _state(self, arcs: dict, length: int) -> int:
        self.next.append(arcs)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def matches(self, words: list) -> list[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        at, length, out = 0, 0, []
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if word in self.next[at]:
                at, length = self.next[at][word], length + 1
            else:
                length = 0
            out.append(length)
        return out


def _anchor_places(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` word groups, the place of the smallest hash, the first one if several are equal."""
    at, have = np.arange(len(grams)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:-step], at[step:]
        at, have = np.where(grams[left] <= grams[right], left, right), have + step
    return at


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys start, and their lengths, `LONGEST` at most."""
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    lengths = np.diff(starts, append=len(keys))
    pieces = -(-lengths // LONGEST)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + within * LONGEST
    return starts, np.diff(starts, append=len(keys))


def _span_rows(window: int):
    """The spans of each text as numbers: anchor, first window, number of windows, and a hash of all its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, count = ["anchor", "doc_id", "start", "length", "span"], [], 0
        for batch in batches:
            for doc, data in zip(batch.column("doc_id").to_pylist(), batch.column("data"), strict=True):
                words = word_hashes(data.as_py())
                if len(words) < window:
                    continue
                grams = sequence_hashes(words, GRAM)
                anchors = grams[_anchor_places(grams, window - GRAM + 1)]
                starts, lengths = _runs(anchors)
                within = np.arange(len(anchors)) - np.repeat(starts, lengths)
                spans = mix(np.add.reduceat(sequence_hashes(words, window) * _PLACE_WEIGHTS[within], starts) + lengths.astype(np.uint64))
                out.append((anchors[starts].view(np.int64), np.full(len(starts), doc), starts.astype(np.int32), lengths.astype(np.int32), spans.view(np.int64)))
                count += len(starts)
                if count > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names)
                    out, count = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names)

    return rows


def _shard_rows(window: int):
    """Cut out the wanted spans and deal their parts to shards.

    A window reaches at least `side` words beyond its anchor on one side; the anchor
    and those words name the shard, so equal windows meet in one shard.
    """
    side = (window - GRAM + 1) // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, data, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("data"), batch.column("wanted").to_pylist(), strict=True):
                data = data.as_py()
                hashes, words = word_hashes(data), data.split()
                at = _anchor_places(sequence_hashes(hashes, GRAM), window - GRAM + 1)
                left = at - np.arange(len(at)) >= side
                shards = sequence_hashes(hashes, GRAM + side)[np.where(left, at - side, at)].view(np.int64)
                for span in wanted:
                    first = span["start"]
                    starts, lengths = _runs(shards[first : first + span["length"]])
                    for start, length in zip((starts + first).tolist(), lengths.tolist(), strict=True):
                        out.append((int(shards[start]), doc, start, b" ".join(words[start : start + length + window - 1])))
            kinds = {"shard": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "words": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds.values())], list(kinds))

    return rows


def _seen_before(window: int):
    """The word ranges of each span that spans of earlier documents in its shard hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, waiting, owner = None, None, {}, None
        for batch in batches:
            out = []
            for key, doc, start, words in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "start", "words")), strict=True):
                if key != shard:
                    shard, automaton, waiting, owner = key, None, {}, None
                if doc != owner:  # the spans of one document don't count against each other
                    if waiting:
                        automaton = automaton or SuffixAutomaton()
                        for earlier in waiting:
                            automaton.add(earlier.split(b" "))
                    waiting, owner = {}, doc
                if automaton:
                    ends = [start + i + 1 for i, n in enumerate(automaton.matches(words.split(b" "))) if n >= window]
                    out += [(doc, a, b) for a, b in merged((e - window, e) for e in ends)]
                waiting[words] = True
            kinds = {"doc_id": pa.int64(), "from": pa.int32(), "to": pa.int32()}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds.values())], list(kinds))

    return rows


def merged(ranges) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps."""
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns `doc_id` and `ranges` (word numbers `from` and `to`, the latter excluded) of what documents repeat.

    `window` is at least twice `GRAM`. An empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")
    )
    spans = texts.mapInArrow(_span_rows(window), "anchor long, doc_id long, start int, length int, span long")
    around, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span")
    judged = (
        spans.repartition("anchor")
        .withColumn("repeated", F.col("doc_id") > F.min("doc_id").over(equal))
        .withColumn("apart", F.min("doc_id").over(around) < F.max("doc_id").over(around))
        .withColumn("differ", F.min("span").over(around) < F.max("span").over(around))
        .where("repeated or apart and differ")
    )
    judged = staged(judged.select("doc_id", "start", "length", "repeated"))

    wanted = judged.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("wanted"))
    shards = texts.join(wanted, "doc_id").mapInArrow(_shard_rows(window), "shard long, doc_id long, start int, words binary")
    shards = shards.repartition("shard").sortWithinPartitions("shard", "doc_id")
    seen = shards.mapInArrow(_seen_before(window), "doc_id long, from int, to int")
    whole = judged.where("repeated").select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("length") + window - 1).alias("to"))
    return whole.unionAll(seen).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The texts without the given word ranges; the white space before a range stays."""
    out = []
    for text, cuts in zip(texts, ranges, strict=True):
        text, cuts = text.as_py(), cuts.as_py()
        if text is None or not cuts:
            out.append({"text": text, "removed": 0})
            continue
        data, at, removed, parts = text.encode(), 0, 0, []
        starts = [*word_places(data).tolist(), len(data)]
        for a, b in merged((x["from"], x["to"]) for x in cuts):
            parts.append(data[at : starts[a]])
            at, removed = starts[b], removed + b - a
        out.append({"text": b"".join([*parts, data[at:]]).decode(), "removed": removed})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, removed: str | None = None) -> DataFrame:
    """`docs` with `text` freed of passages that documents with a smaller doc_id hold, and `n_chars` to match.

    All other columns stay, and documents that repeat nothing stay as they are.
    With `removed`, the number of removed words is added under that name. Null texts and rows
    with a null doc_id are untouched; rows that repeat a doc_id with the same
    text count as one document. A document that only repeats others keeps its
    row, with nothing but white space.
    """
    ranges = staged(repeated_ranges(docs.select("doc_id", "text"), window))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"))
    cut = F.arrow_udf(_cut, "struct<text: string, removed: int>")
    kept = rows.join(ranges, "doc_id", "left").select("doc", cut("doc.text", "ranges").alias("cut"))
    columns = {"text": F.col("cut.text")}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("cut.removed") > 0, F.char_length("cut.text")).otherwise(F.col("doc.n_chars"))
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    out = [columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]
    return kept.select(*out, *([F.col("cut.removed").alias(removed)] if removed else []))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier documents, and a digest of what is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = without_repeated_passages(docs, removed="n_removed")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(
        "doc_id",
        (F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + F.col("n_removed")).cast("long").alias("n_words"),
        F.col("n_removed").cast("long"),
        F.sha2(words, 256).alias("kept_sha256"),
    )
