"""Phrases and spelling variants against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import collocations, spelling

SCHEMA = "doc_id long, text string, lang string, n long, word string, phrase string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, "clash", "clash") for row in rows], SCHEMA)


def best_phrases(rows, least, most):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    found = {}
    for (lang, words), a in frequent.items():
        longer = [f for (other, held), f in frequent.items() if other == lang and len(held) > len(words) and any(held[i : i + len(words)] == words for i in range(len(held)))]
        if not any(100 * f >= 80 * a for f in longer):
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:most])}


@pytest.fixture(scope="module")
def prose():
    """Made-up prose with frequent pairs, runs of one word, punctuation and odd white space."""
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "the", "the", "the", "é", "Éa", "\x00", "x y", "日本"]
    ends = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    texts = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randint(0, 200))) for _ in range(60)]
    texts += ["New York City " * 40, None, "", " \t", "...", "over and over " * 3000]
    return [(i, text, ("en", "fr", None, "und")[i % 4]) for i, text in enumerate(texts)] * 2


def test_phrases_equal_plain_counts(spark, prose):
    docs = documents(spark, prose).repartition(4)
    for most in (2000, 7):
        assert {tuple(r) for r in collocations.collocations(docs, 30, most).collect()} == best_phrases(prose, 30, most)
    assert collocations.collocations(docs.limit(0)).isEmpty()


def test_phrases_survive_colliding_fingerprints(spark, prose, monkeypatch):
    plain = collocations.Words.fingerprints
    monkeypatch.setattr(collocations.Words, "fingerprints", lambda *args: plain(*args) & np.uint64(3 << 61))
    import pyarrow as pa

    rows = [row for row in prose if row[0] < 20]
    batch = pa.RecordBatch.from_pydict({"text": [r[1] for r in rows], "lang": [r[2] for r in rows]})
    words = collocations.Words(batch)
    for size in (1, 2, 4):
        starts, found = words.starts(size), Counter()
        for first, n in words.counted(starts, size):
            for i, phrase, count in zip(first, words.phrases(first, size).to_pylist(), n):
                key = words.language_names[int(words.language[i])].as_py(), phrase
                assert key not in found
                found[key] = count
        expected = Counter()
        for at in starts:
            expected[words.language_names[int(words.language[at])].as_py(), words.phrases(np.array([at]), size)[0].as_py()] += 1
        assert found == expected and len(found) > 8


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def variants(counts: dict[str, int]) -> set:
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(close[w]), counts[forms[w]] if forms[w] else None) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 8))) for _ in range(500)} | {"a" * n for n in range(6, 12)}
    counts = {word: 5 ** draw.randint(1, 6) + draw.randint(0, 3) for word in words}
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    expected = variants(counts)
    assert {tuple(r) for r in found.collect()} == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_words_of_texts_equal_plain_counts(spark):
    draw = random.Random(4)
    words = ["Weather", "weathér", "ÀÉsuivant", "straße", "x×÷yzab", "short", "telemetry", "日本language", "vehicles"]
    rows = [(i, draw.choice([" ", "-", "1"]).join(draw.choices(words, k=400)), None) for i in range(30)]
    rows += [(40, None, "en"), (41, "", "en"), (42, "weather" * 10_000, None), (1, rows[1][1], None)]
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            counts[run] += 1
    expected = variants({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert {tuple(r) for r in spelling.spelling_variants(documents(spark, rows)).collect()} == expected
    assert spelling.spelling_variants(documents(spark, [])).isEmpty()
