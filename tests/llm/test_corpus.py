"""Corpus operations against plain Python versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from licita.llm import hashing, language, licences, merkle, mixing, near_duplicates, neighbours, pieces, quality, sharding, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: copies, near copies, shared passages, an empty, a null and a long one."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(80)]
    out = [" ".join(base), " ".join(base), " ".join([*base[:78], "new", "end"]), None, "", " \n ", "one two", "ONE two"]
    out += [" ".join([*rng.choices(words, k=30), *base[10:40], *rng.choices(words, k=30)]) for _ in range(4)]
    out += [" ".join(rng.choices(words, k=20)) for _ in range(8)] + [" ".join(rng.choices(words, k=6000))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, None, len(t or ""), "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, root string")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages_match_a_table_of_windows(docs, texts):
    first, cut = {}, {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        cut[i] = [x for j, x in enumerate(w) if j not in gone]
    got = substrings.without_repeated_passages(docs)
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: WORD.findall(r.text or "") for i, r in rows.items()} == cut
    assert rows[3].text is None and rows[0].text == texts[0]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "copies" if i % 3 == 0 else f"pair{i // 2}" if i % 2 else None) for i in range(301)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "id long, text string"), "id", "text", 4).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
    assert sorted(r.key for r in placed) == list(range(301))
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [75, 75, 75, 76]


@pytest.mark.parametrize(
    ("sizes", "lone", "cut"),
    [
        ([2] * 600, 0, 0),  # every shard is full, so copies only meet by exchange
        ([10] * 108, 120, 0),
        ([20] * 9 + [3] * 200 + [2] * 211, 0, 0),
        ([500] + [7] * 60, 280, 1),  # one group larger than a shard
        ([200] * 6, 0, 2),  # a shard has room for one and a half
    ],
)
def test_groups_that_fit_a_shard_stay_whole(spark, sizes, lone, cut):
    groups = [f"g{i}" for i, n in enumerate(sizes) for _ in range(n)] + [None] * lone
    placed = sharding.balanced_shards(spark.createDataFrame(list(enumerate(groups)), "id long, text string"), "id", "text", 4).collect()
    slots, homes = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}, {}
    assert sorted(r.key for r in placed) == list(range(len(groups)))
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for r in placed:
        homes.setdefault(groups[r.key], set()).add(r.shard)
    assert sum(len(s) > 1 for g, s in homes.items() if g) == cut


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "a" if i % 4 else None, 1 + i % 7) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), "size", "source", "id")
    taken = mixed.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("target").alias("t"), F.max("copies").alias("c"))
    for r in taken.collect():
        assert abs(r.n - r.t) <= 10 and r.c <= 2


def test_very_long_words_differ_in_any_byte():
    a, b = b"a" * 65536, b"b" * 65536
    first, second, short, again = hashing.word_hashes(b" ".join([a + b, b + a, b"word", a + b]))
    assert first == again != second
    assert short == hashing.word_hashes(b"word")[0]


def test_the_mix_repeats_whole_rows(docs, texts):
    again = docs.unionAll(docs.where("doc_id = 9"))
    mixed = mixing.mixed_documents(again)
    assert mixed.columns == docs.columns
    rows, known = mixed.collect(), {r.doc_id: r for r in docs.collect()}
    times = Counter(r.doc_id for r in rows)
    assert all(r == known[r.doc_id] for r in rows) and times[9] in (0, 2, 4)
    assert max(n for i, n in times.items() if i != 9) <= 2
    assert mixing.mixed_documents(docs.where("false")).count() == 0


def test_other_columns_and_empty_tables_pass_through(docs):
    odd = docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(["_extra", "_of", "ranges", "doc", "cut", "same", "copies", "col"])])
    for job in (near_duplicates.without_near_duplicates, substrings.without_repeated_passages, mixing.mixed_documents):
        found = job(odd)
        assert found.columns == odd.columns
        assert {tuple(r)[-8:] for r in found.collect()} == {tuple(range(8))}
        assert job(odd.where("false")).collect() == []


def test_neighbours_match_a_full_search(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 16))
    x[7] = x[8] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert found.count() == 30
    found = found.collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 300, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(300), -score.round(12)))[:5].tolist()))
    assert len(found) == 30 and hits >= 27
    assert [r.vec_id for r in sorted(found, key=lambda r: (r.query_id, r.rank))][:2] == [7, 8]


def test_neighbour_search_stops_before_it_has_seen_all_rows():
    rng = np.random.default_rng(2)
    middles = rng.standard_normal((40, 64))
    x = middles[rng.integers(0, 40, 8000)] + rng.standard_normal((8000, 64)) / 2
    tree, limit = neighbours._Tree(np.arange(8000), x), neighbours.chi_square_limit(neighbours.CONFIDENCE, neighbours.DIRECTIONS)
    unit, hits, verified = x / np.linalg.norm(x, axis=1)[:, None], 0, 0
    for q in range(0, 8000, 200):
        ids, _, seen = tree.search(q, x[q], 5, limit)
        score = unit @ unit[q]
        score[q] = -2
        hits, verified = hits + len(set(ids) & set(np.argsort(-score)[:5])), verified + seen
    assert hits >= 180 and verified < 0.1 * 40 * 8000
    assert [len(neighbours._Tree(np.arange(n), x[:n]).search(0, x[0], 5, limit)[0]) for n in (1, 3, 50)] == [0, 2, 5]


def test_pieces_equal_the_library_and_decode_back(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = pieces.default_model()
    library, own = sentencepiece.SentencePieceProcessor(model_file=str(model)), pieces.PieceTransducer(model.read_bytes())
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "   ", "\n", "é", "日", ".", "!!", "23", "😀", "'s", "http://", "===="]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(20)))
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text
    rows = {r.doc_id: r for r in pieces.encoded(docs, model).collect()}
    assert all(r.restored for r in rows.values())
    assert rows[3].piece_ids is None and rows[4].piece_ids == []


def test_fingerprints_follow_the_text(spark, texts, tmp_dir):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: r for r in merkle.document_fingerprints(spark, tmp_dir).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (own == edited)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    found = {r.doc_id: r for r in licences.document_licences(spark, tmp_dir).collect()}
    assert found[6].n_words == 2 and found[6].n_base == 0


@pytest.mark.parametrize("letters", [range(0x4E00, 0x5E00), range(0x3042, 0x3094), range(0xE01, 0xE2F), b"abcdefghijklmnopqrstuvwxyz0123456789"])
def test_one_change_in_a_text_without_spaces_keeps_most_passages(spark, letters):
    # Random letters made up for the test.
    text = "".join(map(chr, random.Random(3).choices(letters, k=3000)))
    rows = spark.createDataFrame([(text, text[:1500] + "!" + text[1501:])], "a string, b string")
    assert rows.select(merkle.likeness(merkle.leaves(F.col("a")), merkle.leaves(F.col("b")))).first()[0] > 0.9


def test_sections_show_every_edit_and_nothing_else(spark):
    lines = [f"line {i}\n" for i in range(3000)]
    edited = [*lines[:500], "new\n", *lines[500:2000], *lines[2001:]]
    texts = spark.createDataFrame([("".join(lines),), ("".join(edited),)], "text string")
    trees = texts.select(merkle.leaves(F.col("text")).alias("leaf")).select(merkle.sections(F.col("leaf")).alias("section"))
    a, b = (r.section for r in trees.collect())
    assert len(a) > 30 and 2 <= len(set(a) - set(b)) <= 6 and 2 <= len(set(b) - set(a)) <= 6


def test_a_far_key_leaves_the_ranges_even(spark):
    ids = spark.range(40_000).select(F.when(F.col("id") == 7, F.lit(1 << 60)).when(F.col("id") > 8, F.col("id")).alias("id"))
    counts = {r["block"]: r["count"] for r in ids.groupBy(merkle.range_of(ids, "id").alias("block")).count().collect()}
    assert len(counts) > 15 and max(counts.values()) < 3_000
    following = {r.id: r.next_id for r in merkle.with_next(ids.where("id is not null"), "id", "id").collect()}
    order = sorted(following)
    assert following == dict(zip(order, [order[-1], *order[:-1]], strict=True))


def test_licence_phrases_are_found_at_their_places(spark):
    rows = [("x CC-BY\nby cc by nc",), ("All rights\nreserved, all rights",), (None,)]
    docs = spark.createDataFrame(rows, "text string")
    found = licences.licence_notices(docs, licences.document_frequency(docs)).collect()
    places = [sorted((x.at, x.label) for x in r.notices) for r in found]
    assert places == [[(1, "cc-by"), (4, "cc-by"), (4, "cc-by-nc")], [(0, "reserved")], []]


def test_classifiers_predict_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    scored = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    found = language.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
