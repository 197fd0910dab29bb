"""Document fingerprints: a Merkle tree over paragraphs and sections.

A leaf is the hash of a passage: a line, or a few words of a longer line. Passages
are cut by what stands in the text, never by length, so an edit changes only the
passages around it. Some paragraphs' worth of passages make a section, which is cut by
content too. Its hash covers theirs, and the root covers the sections. Equal roots mean equal texts; otherwise the sections, then the
passages, whose hashes differ show where two versions part. Only built-in
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.llm.tables import read

SECTION = 32
# Scripts without spaces between words end a passage after a sentence mark and after one in 8 or 16 characters of their
# alphabets: Thai to Tibetan, Burmese, Khmer, the Japanese syllables, and Chinese characters.
_MARKS = "。！？、，；：…།။၊។"
_SYLLABLES = "".join(chr(c) for low, high in ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF)) for c in range(low, high) if c % 8 == 6)
_CHARACTERS = "".join(f"{chr(c)}-{chr(c + 7)}" for c in range(0x3400, 0xA000, 128))
# A passage ends after a line feed, and after a space that follows a mark or one of four common last letters.
# Other runs of more than 64 characters without a space also end passages after a few rare letters and digits.
PASSAGE_END = (
    r"(?<=\n)|(?<=[^a-z] )|(?<=[dehs] )"
    rf"|(?<=[\u0E00-\uFFFF&&[{_MARKS}{_SYLLABLES}{_CHARACTERS}]])|(?<=[07kqxKQX])(?<=\S{{64}})"
)
DOCS_PER_BLOCK = 2_000
MOST_BLOCKS = 10_000


def leaves(text: Column) -> Column:
    """Hashes of the passages, in order."""
    return F.transform(F.split(text, PASSAGE_END), lambda x: F.xxhash64(x))


def sections(leaf: Column) -> Column:
    """Hashes of the sections, each over its passages.

    A section ends where the hash of two passages in a row is a multiple of SECTION, so that an edit changes only the sections around it.
    `leaf` is a column that holds the passages' hashes already: each section reads it anew.
    """
    places = F.sequence(F.lit(1), F.size(leaf))
    ends = F.filter(places, lambda i: (F.xxhash64(F.get(leaf, i - 2), F.get(leaf, i - 1)) % SECTION == 0) | (i == F.size(leaf)))
    starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
    return F.zip_with(starts, ends, lambda a, b: F.xxhash64(F.slice(leaf, a + 1, b - a)))


def root(section: Column) -> Column:
    return F.sha2(F.array_join(section.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct passages of two trees that both have: 1 for equal trees, 0 for trees without a common leaf."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def range_of(docs: DataFrame, key: str) -> Column:
    """Number of the range that a key falls into; ranges hold similar numbers of rows, whatever the keys are. Null keys have -1."""
    blocks = min(MOST_BLOCKS, docs.count() // DOCS_PER_BLOCK + 1)
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(docs.agg(F.percentile_approx(key, shares, 10 * max(blocks, 1_000))).first()[0] or [])) if shares else []
    # A few bounds are compared first, then only those between two of them.
    step = int(len(bounds) ** 0.5) + 1
    number = F.lit(0)
    if bounds:
        reached = F.size(F.filter(F.lit(bounds[::step]), lambda x: x <= F.col(key)))
        groups = F.lit([bounds[i : i + step] for i in range(0, len(bounds), step)])
        within = F.size(F.filter(F.element_at(groups, F.greatest(reached, F.lit(1))), lambda x: x <= F.col(key)))
        number = F.greatest(reached - 1, F.lit(0)) * step + within
    return F.when(F.col(key).isNull(), F.lit(-1)).otherwise(number).cast("long")


def with_next(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add `next_<column>`: the values of the row with the next smaller key, and for the smallest key those of the largest.

    Keys are cut into ranges of similar row counts. Each range borrows the last rows of the range before
    it, so the rows are shuffled once and no task orders them all. Rows with
    equal keys follow each other by the hash of their columns; null keys are the smallest.
    """
    rows = docs.withColumn("_block", range_of(docs, key))
    ends = rows.groupBy("_block").agg(F.max(key).alias("_last"))
    everything = Window.partitionBy(F.lit(0)).orderBy("_block")
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select(F.col("_last"), F.coalesce(F.lead("_block").over(everything), F.first("_block").over(whole)).alias("_to"))
    borrowed = rows.join(F.broadcast(ends), F.col(key).eqNullSafe(F.col("_last"))).withColumn("_block", F.col("_to")).drop("_last", "_to")
    both = rows.withColumn("_own", F.lit(True)).unionByName(borrowed.withColumn("_own", F.lit(False)))
    order = Window.partitionBy("_block").orderBy("_own", F.col(key).asc_nulls_first(), F.xxhash64(*columns))
    for c in columns:
        both = both.withColumn(f"next_{c}", F.lag(c).over(order))
    return both.where("_own").drop("_own", "_block")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited version, and how alike the trees are.

    The edited text ends with the beginning of the next document in place of its own second
    half. `sections` and `edited_sections` hold the hashes below the roots, and
    `first_change` is the number, from 0, of the first section in which they differ. `removed`
    and `added` are the sections that only the text or only its edited version has, wherever they stand.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", "text").withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    trees = pairs.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        leaves(F.col("text")).alias("own"), leaves(F.col("edited")).alias("new"), leaves(F.col("next_text")).alias("next"),
    )
    trees = trees.withColumn("sections", sections(F.col("own"))).withColumn("edited_sections", sections(F.col("new")))
    same = F.zip_with("sections", "edited_sections", lambda a, b: a.eqNullSafe(b))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256",
        root(F.col("sections")).alias("fingerprint"), root(F.col("edited_sections")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        (F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1).alias("first_change"), "sections", "edited_sections",
        F.array_except("sections", "edited_sections").alias("removed"), F.array_except("edited_sections", "sections").alias("added"),
    )
