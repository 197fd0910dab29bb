"""Probability of texts under a byte model learned from the corpus (prediction by partial matching).

The model is a trie of contexts: the bytes before a place, up to `ORDER` of them,
and how often each byte followed. A byte is predicted from the longest known context. If it was never seen
there, the model escapes to the next shorter one, with a probability estimated from
the number of different bytes seen, and leaves out all bytes that the longer context had
already ruled out.

Contexts start with the word, so a word costs the same wherever it stands. Costs are therefore
worked out once for each distinct word and not for each place in the corpus. The trie is cut by the last two bytes of the
context: longer contexts with the same ending, and all that they escape to, lie in one part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from licita.llm.counting import batch_of, rows_of, tallied
from licita.llm.tables import read, staged

ORDER = 5
# Values of the commonest items are sent to all tasks, if their text is short; the others are joined.
COMMON, SHORT = 200_000, 40
# Stands for the end of a text among its words.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text (divided by ASCII white space, A-Z lower-cased) and its end."""
    return [*(text or b"").lower().split(), END]


def places(word: bytes) -> list[bytes]:
    """For each byte of a word as written (with the space or line end after it): the context, then the byte."""
    written = b" " + (word + b" " if word else b"\n")
    return [written[max(0, i - ORDER) : i + 1] for i in range(1, len(written))]


class ContextTrie:
    """Which bytes followed each context, and how often."""

    def __init__(self, following: dict[bytes, dict[int, int]] | None = None) -> None:
        self.following = dict(following or {})
        self._left: dict[bytes, tuple[int, int]] = {}

    def add(self, place: bytes, n: int, shortest: int = 0) -> None:
        """Count the last byte of `place` after all its contexts of at least `shortest` bytes."""
        for start in range(len(place) - shortest):
            seen = self.following.setdefault(place[start:-1], {})
            seen[place[-1]] = seen.get(place[-1], 0) + n

    def _after_escape(self, context: bytes, longer: bytes) -> tuple[int, int]:
        """Times and kinds of bytes in a context, without those that the longer one has."""
        if longer not in self._left:
            seen, out = self.following[context], self.following[longer]
            self._left[longer] = sum(seen.values()) - sum(seen[x] for x in out), len(seen) - len(out)
        return self._left[longer]

    def log10(self, place: bytes) -> float:
        """The log10 probability of the last byte of `place` after the others."""
        context, byte = place[:-1], place[-1]
        while context and context not in self.following:
            context = context[1:]
        if context not in self.following:
            return -log10(256)
        seen = self.following[context]
        times, kinds, total = sum(seen.values()), len(seen), 0.0
        while True:
            if byte in seen:
                return total + log10(seen[byte] / (times + kinds))
            if kinds:
                total += log10(kinds / (times + kinds))
            if not context:
                return total - log10(256 - len(seen))
            longer, context = context, context[1:]
            seen = self.following[context]
            times, kinds = self._after_escape(context, longer)


def place_costs(counts: DataFrame) -> DataFrame:
    """For all places of the words in `counts` (word, n): `item`, its count `n` and `value`, the log10 probability of its last byte."""

    def add_places(sums: Counter, word: bytes, n: int) -> None:
        for place in places(word):
            sums[place,] += n

    found = staged(tallied(counts.select("word", "n"), add_places, "place binary"))
    short = ContextTrie()
    # Contexts of one byte at most: no more than 65,536 rows whatever the corpus.
    for row in found.where("n > 0").groupBy(F.expr("substring(place, -2)").alias("end")).agg(F.sum("n").alias("n")).toLocalIterator():
        short.add(bytes(row.end), row.n)
    following = short.following

    def costs(part: pa.Table) -> pa.Table:
        trie, rows = ContextTrie(following), part.select(["place", "n"]).to_pylist()
        for row in rows:
            if row["n"]:
                trie.add(row["place"], row["n"], shortest=2)
        values = [trie.log10(row["place"]) for row in rows]
        return pa.table({"item": part["place"], "n": part["n"], "value": pa.array(values, pa.float64())})

    ending = F.expr("substring(place, greatest(1, octet_length(place) - 2), least(2, octet_length(place) - 1))")
    return found.withColumn("ending", ending).groupBy("ending").applyInArrow(costs, "item binary, n long, value double")


def summed(df: DataFrame, items: Callable[[bytes | None], list[bytes]], table: DataFrame, values: list[str]) -> DataFrame:
    """For each `id` of `df`, the number of items in its `data` (`times`) and the sums of `values` over them.

    `table` has one row for every `item`, with its count `n`. Most items are among the
    commonest, whose values every task holds; only the others are shuffled and joined.
    """
    short = table.where(F.octet_length("item") <= SHORT)
    best = short.orderBy(F.desc("n"), "item").limit(COMMON).select("item", *values).toArrow()
    columns = [best[c].to_pylist() for c in best.column_names]
    common = df.sparkSession.sparkContext.broadcast(dict(zip(columns[0], zip(*columns[1:], strict=True), strict=True)))
    schema = f"id {df.schema['id'].dataType.simpleString()}, item binary, times long, {', '.join(f'{v} double' for v in values)}"
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unset, out = common.value, (None,) * len(values), []
        for key, data in rows_of(batches):
            own = items(data)
            found = list(map(known.get, own))
            if None in found:
                rare = Counter(item for item, value in zip(own, found, strict=True) if value is None)
                out += [(key, item, n, *unset) for item, n in rare.items()]
                found = [value for value in found if value is not None]
            out.append((key, None, len(found), *(map(sum, zip(*found, strict=True)) if found else [0.0] * len(values))))
            if len(out) > 50_000:
                yield batch_of(out, kind)
                out = []
        yield batch_of(out, kind)

    found = staged(df.select("id", "data").mapInArrow(rows, schema))
    rare = found.where("item is not null").select("id", "item", "times").join(table.select("item", *values), "item")
    rare = rare.select("id", "times", *[(F.col("times") * F.col(v)).alias(v) for v in values])
    parts = found.where("item is null").select("id", "times", *values).unionByName(rare)
    return parts.groupBy("id").agg(*[F.sum(v).alias(v) for v in ["times", *values]])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Per `doc_id`: n_tokens, n_known, train_tokens, base_score and score, learned from the rows where `learn` is true.

    Tokens are the words of a text, with A-Z lower-cased, and its end. `score` is the log10 probability that the model
    gives the text, written with single spaces. `base_score` is that of a plain model of token
    counts, with 0.1 added to each. `n_known` counts the tokens that the learning texts have too, and `train_tokens` is the size
    of those. Null and empty texts are an end alone. Rows that share a doc_id are scored as one document, and an
    empty table gives an empty result. Without a row to learn from, all bytes are equally likely.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("data"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def add_tokens(counts: Counter, data: bytes | None, learn: bool) -> None:
        for token in tokens(data):
            counts[token,] += learn

    counts = staged(tallied(texts.select("data", "learn"), add_tokens, "word binary"))
    size = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count(F.lit(1)).alias("distinct")).first()
    costs = summed(counts.select(F.col("word").alias("id"), F.col("word").alias("data")), places, place_costs(counts), ["value"])
    base = F.log10((F.col("n") + 0.1) / (size["all"] + 0.1 * (size["distinct"] + 1)))
    vocabulary = counts.join(costs, F.col("word") == F.col("id")).select(
        F.col("word").alias("item"), "n", (F.col("n") > 0).cast("double").alias("known"), base.alias("base"), "value"
    )
    sums = summed(texts, tokens, staged(vocabulary), ["known", "base", "value"])
    return sums.select(
        F.col("id").alias("doc_id"), F.col("times").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(size["all"]).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("value").alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its probability under the model. A tenth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
