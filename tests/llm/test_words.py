"""Phrases, spelling variants and the language model against plain Python versions, on rows made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from licita.llm import language_model, phrases, spelling

LOW = str.maketrans({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Few words, so that phrases repeat; marks, tabs, capitals, a null, an empty text and a very long one without an end."""
    rng = random.Random(11)
    words = ["de", "La", "casa", "VERDE", "río", "x\x00y", "caso", "cassa", "été", "Été", "b", "verdes"]
    out = [("es" if i % 4 else None, "".join(w + rng.choice([" ", " ", " ", "\t", ". ", "\n"]) for w in rng.choices(words, k=rng.randrange(60)))) for i in range(150)]
    out += [("es", "la casa verde " * 4000), ("fr", None), ("fr", ""), ("de", " \n.;"), ("es", "la casa verde"), ("es", "la casa verde")]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, lang, text, 1, 2, "clash") for i, (lang, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, n long, id long, word string")


def test_phrases_match_a_count_of_all(docs, texts):
    least, found = 5, defaultdict(Counter)
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOW)):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in found.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in some.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * some[p[i : i + k]]}
        rows = []
        for p in some.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        expected |= {(lang, i, p.decode(), -a, le, r, total, -s) for i, (s, a, p, le, r) in enumerate(sorted(rows)[:20], 1)}
    assert {tuple(r) for r in phrases.collocations(docs, least, 20).collect()} == expected


def test_near_words_match_all_pairs(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(500)} | {"a" * 5000, "a" * 4999 + "b", "a" * 5001})
    counts = spark.createDataFrame([(w, 1) for w in words], "word string, n long")

    def near(x, y):
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y, strict=True)) == 1
        x, y = sorted((x, y), key=len)
        return len(y) == len(x) + 1 and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))

    expected = sorted((x, y) for x in words for y in words if x != y and near(x, y))
    for largest in (2048, 8):  # the second cuts nearly all blocks, down to single letters
        assert sorted((r.word, r.near) for r in spelling.near_words(counts, largest).collect()) == expected


def test_variants_follow_the_more_frequent_word(spark, docs):
    rows = [("casas " * 40 + "casaz " * 20 + "cazaz " * 9 + "CAZAL " * 3 + "cosas " * 40 + "xyz9xyzzy " * 3 + "zu zu zu",), (None,)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        "casas": (None, "casas", 40, 2, None), "cosas": (None, "cosas", 40, 1, None), "casaz": ("casas", "casas", 20, 2, 40),
        "cazaz": ("casaz", "casas", 9, 2, 20), "cazal": ("cazaz", "casas", 3, 1, 9), "xyzzy": (None, "xyzzy", 3, 0, None),
    }
    assert spelling.spelling_variants(docs).where("word = 'caso'").isEmpty()


def test_scores_match_a_trie_held_whole(docs, texts):
    trie, counts = language_model.ContextTrie(), Counter()
    for i, (_, text) in enumerate(texts):
        counts.update(language_model.tokens((text or "").encode()) if i % 3 else [])
    for word, n in counts.items():
        for place in language_model.places(word):
            trie.add(place, n)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == len(texts)
    for i, (_, text) in enumerate(texts):
        words = language_model.tokens((text or "").encode())
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        score = sum(trie.log10(p) for w in words for p in language_model.places(w))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score == pytest.approx(score)


def test_rare_words_are_joined(docs, monkeypatch):
    before = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "COMMON", 3)
    after = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(True)).collect()}
    assert after == pytest.approx(before)


def test_bytes_after_a_context_add_up_to_one():
    trie = language_model.ContextTrie()
    for word in (b"the", b"then", b"a", b"", "été".encode()):
        for place in language_model.places(word):
            trie.add(place, 3)
    for context in (b"", b" ", b" th", b" the", b"zz", b"qthe"):
        assert sum(10 ** trie.log10(context + bytes([b])) for b in range(256)) == pytest.approx(1)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert phrases.collocations(none).isEmpty()
    assert spelling.spelling_variants(none).isEmpty()
    assert language_model.score_texts(none, F.lit(True)).isEmpty()
