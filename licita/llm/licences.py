"""Find licence notices with a positional index of rare words.

Every template has a key phrase that a notice must hold. The index keeps, for
each template, the rarest words of its key phrase and their places in it, where rarity is
measured over all documents. A text is scanned for those words; wherever
the rarest one of a template stands, the others must stand at the same distance,
then the whole key phrase is verified. How much of the rest of the template surrounds
it gives the score. Only built-in expressions are used, and rows never leave their task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
RARE = 2


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the key phrase within them. `base` marks plain phrase finds."""

    label: str
    text: str
    key: str
    base: bool = False

    @property
    def start(self) -> int:
        """Number of template words before the key phrase."""
        return len(self.text[: f" {self.text} ".index(f" {self.key} ")].split())


# Wording of common licence notices, in lower case and without punctuation.
TEMPLATES = (
    Template("cc-by", "licensed under cc by", "cc by", base=True),
    Template("gpl", "licensed under the gnu general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
    Template("agpl", "gnu affero general public license version 3", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
)


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words standing alone, in either case."""
    return f"(?i)(?<!{WORD})(?:{'|'.join(words)})(?!{WORD})"


def document_frequency(docs: DataFrame, templates=TEMPLATES) -> dict[str, int]:
    """In how many documents each word of the key phrases stands."""
    words = sorted({w for t in templates for w in t.key.split()})
    found = F.array_distinct(F.regexp_extract_all(F.col("text"), F.lit(_any_of(words)), F.lit(0)))
    counts = docs.select(F.explode(found).alias("word")).groupBy(F.lower("word").alias("word")).count()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts.collect()}


def _places(words: Column, marks: Column, t: Template, frequency: dict[str, int]) -> Column:
    """Where the template's key phrase stands: label, base, first word and share of the template."""
    key, whole = t.key.split(), t.text.split()
    order = sorted(range(len(key)), key=lambda i: (frequency[key[i]], i))[:RARE]
    rarest = order[0]

    def fits(x: Column) -> Column:
        at = x["at"] - rarest
        near = x["word"] == key[rarest]
        for i in order[1:]:
            near &= F.get(words, at + i) == key[i]
        return near & (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.lit(len(key))) == F.array(*map(F.lit, key)))

    def place(x: Column) -> Column:
        at = x["at"] - rarest
        there = sum((F.when(F.get(words, at - t.start + i) == w, 1).otherwise(0) for i, w in enumerate(whole)), F.lit(0))
        return F.struct(F.lit(t.label).alias("label"), F.lit(t.base).alias("base"), at.alias("at"), (there / len(whole)).alias("share"))

    return F.transform(F.filter(marks, fits), place)


def licence_notices(docs: DataFrame, frequency: dict[str, int], templates=TEMPLATES) -> DataFrame:
    """Add `n_words` and `notices` (label, base, at, share) to `docs`, which has a `text`.

    A null text counts as empty. Texts without any of the indexed words are not
    taken apart. Places are word numbers from 0; a phrase counts wherever it stands,
    also across lines and punctuation.
    """
    rarest = sorted({min(t.key.split(), key=lambda w: (frequency[w], t.key.split().index(w))) for t in templates})
    text = F.coalesce("text", F.lit(""))
    taken = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{WORD}+"), F.lit(0))
    rows = docs.withColumn("n_words", F.regexp_count(text, F.lit(f"{WORD}+")).cast("long"))
    rows = rows.withColumn("_words", F.when(text.rlike(_any_of(rarest)), taken).otherwise(F.array().cast("array<string>")))
    marks = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(rarest))
    rows = rows.withColumn("_marks", marks)
    found = F.concat(*[_places(F.col("_words"), F.col("_marks"), t, frequency) for t in templates])
    return rows.withColumn("notices", F.when(F.size("_marks") > 0, found).otherwise(F.slice(found, 1, 0))).drop("_words", "_marks")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its licence phrases and labels, and how complete the best notice is."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = licence_notices(docs, document_frequency(docs)).withColumn("basic", F.filter("notices", lambda x: x["base"]))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    starts = F.transform("basic", lambda x: x["at"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("basic").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("basic")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
