"""Language identification with bit-sliced Bloom filters of n-grams.

One filter holds every n-gram of every language: each of its places has one bit
for each language, so a lookup is the bitwise AND of a few places and returns
the set of all languages that have the n-gram. Counting the bits over a text
gives the hits of each language; after subtracting the hits that a filter as
full as this one gives by chance, the language with the most hits is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.hashing import mix
from licita.llm.tables import read

GRAM = 5
# Documents per language to learn from, about; a language with fewer gives all it has.
SAMPLE = 2000
# An n-gram belongs to a language when this share of its documents has it, and no other language has it far more often.
COMMON, RIVAL = 0.01, 0.1
HASHES = 3
CHUNK = 1 << 20

# Every ASCII byte but a letter counts as a space; upper case counts as lower case.
_FOLD = np.array([b | 32 if chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def ngrams(data: bytes) -> Iterator[np.ndarray]:
    """The n-grams of a text as numbers, in pieces of bounded size."""
    for at in range(0, max(1, len(data) - GRAM + 3), CHUNK):
        piece = b" " * (at == 0) + data[max(0, at - 1) if at else 0 : at + CHUNK + GRAM - 2] + b" " * (at + CHUNK + GRAM - 2 >= len(data))
        codes = _FOLD[np.frombuffer(piece, np.uint8)].astype(np.uint64)
        count = len(codes) - GRAM + 1
        if count > 0:
            yield sum((codes[i : i + count] << np.uint64(8 * i) for i in range(GRAM)), np.zeros(count, np.uint64))


@dataclass
class LanguageFilter:
    """`places` has a row for each 64 languages and a column for each place of the filter."""

    languages: list[str]
    places: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilter:
        size = 1 << max(10, int(16 * len(np.unique(grams))).bit_length())
        places = np.zeros((len(languages) // 64 + 1, size), np.uint64)
        for at in cls._lookup(grams, size):
            np.bitwise_or.at(places, (language // 64, at), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, places)

    @staticmethod
    def _lookup(grams: np.ndarray, size: int) -> list[np.ndarray]:
        h = mix(grams + np.uint64(1))
        return [((h >> np.uint64(20 * i)) & np.uint64(size - 1)).astype(np.int64) if i < 2 else (mix(h) & np.uint64(size - 1)).astype(np.int64) for i in range(HASHES)]

    def bit(self, values: np.ndarray, language: int) -> np.ndarray:
        return (values[language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def chance(self) -> np.ndarray:
        """For each language, how often an unknown n-gram seems to be one of its own."""
        return np.array([self.bit(self.places, i).mean() for i in range(len(self.languages))]) ** HASHES

    def hits(self, data: bytes) -> tuple[np.ndarray, int]:
        found, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(data):
            at = self._lookup(grams, self.places.shape[1])
            sets = self.places[:, at[0]]
            for more in at[1:]:
                sets = sets & self.places[:, more]
            found += [int(self.bit(sets, i).sum()) for i in range(len(self.languages))]
            total += len(grams)
        return found, total


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language of a batch, in how many of its texts each n-gram occurs."""
    for batch in batches:
        by: dict[str, list[np.ndarray]] = {}
        for lang, data in zip(batch.column("lang").to_pylist(), batch.column("data"), strict=True):
            by.setdefault(lang, []).append(np.unique(np.concatenate([np.zeros(0, np.uint64), *ngrams(data.as_py())])))
        for lang, grams in by.items():
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "n"],
            )


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilter | None:
    """Learn from `text` and `lang`, using about `sample` documents of each language; None without any.

    Rows with a null text or language teach nothing. What reaches the driver are n-grams that
    at least one in a hundred documents of a language has, so its size
    doesn't depend on the number of documents.
    """
    known = docs.where("text is not null and lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    luck = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").where(luck * F.col("rows") < sample)
    used = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    if not used:
        return None
    counts = chosen.select("lang", F.col("text").cast("binary").alias("data")).mapInArrow(_gram_counts, "lang string, gram long, n long")
    totals = F.create_map(*[F.lit(x) for k, n in used.items() for x in (k, n)])
    rates = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rate", F.col("n") / totals[F.col("lang")])
    rates = rates.where((F.col("rate") >= COMMON) & ((F.col("n") > 1) | (totals[F.col("lang")] < 20)))
    rates = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= RIVAL * F.col("most"))
    table, languages = rates.select("lang", "gram").toArrow(), sorted(used)
    place = {k: i for i, k in enumerate(languages)}
    return LanguageFilter.build(
        languages, np.asarray(table["gram"]).view(np.uint64), np.array([place[x] for x in table["lang"].to_pylist()], np.int64)
    )


def language_of(known: LanguageFilter | None):
    """A column function: text to `lang` and `score`, the share of the hits that this language has.

    Null texts and texts without a letter are `und` with score 0. Equal hits go to the first language by name.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    chance = known.chance() if known else None

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py()
            if known is None or text is None or not any(map(str.isalpha, text)):
                out.append({"lang": "und", "score": 0.0})
                continue
            hits, total = known.hits(text.encode())
            real = np.maximum(0, hits - total * chance) / (1 - chance)
            best = int(real.argmax())
            out.append({"lang": known.languages[best], "score": float(real[best] / real.sum()) if real.sum() else 0.0})
        return pa.array(out, kind)

    return predict


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language. A quarter of the documents is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predict = language_of(learn_languages(docs.where(~F.coalesce(held_out, F.lit(False)))))
    found = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
