"""The strongest phrases against a plain count, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from matchlytics.llm import phrases

DOCS = "lang string, text string, phrase string, n int, a int"


def plain(rows, top: int, min_count: int) -> list[tuple]:
    counts, found = defaultdict(Counter), []
    for lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, inside, scored = sum(a for p, a in f.items() if len(p) == 1), set(), []
        for longer, a in f.items():
            if a >= min_count:
                parts = {longer[i:j] for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)} - {longer}
                inside |= {part for part in parts if f[part] == a}
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(found)


def texts(rows: int) -> list[tuple]:
    rng = random.Random(3)
    common = [f"w{i}" for i in range(12)] + ["É", "ß", "Ünï"]
    stock = ["New York City", "à la carte", "to be or not to", "a a a", "x\ty", "one two one two", "rare Pair"]
    found = []
    for i in range(rows):
        parts = [rng.choice(stock) if rng.random() < 0.4 else rng.choice(common) for _ in range(rng.randrange(60))]
        found.append((("en", "de", None)[i % 3], "".join(p + rng.choice([" ", "  ", ", ", ".\n", " ", " "]) for p in parts), "c", 1, 2))
    return [*found, ("en", None, None, 0, 0), ("xx", "", None, 0, 0), ("en", "a " * 3000, None, 0, 0), ("de", "\x0b,;\n", None, 0, 0)]


@pytest.mark.parametrize("top, bound", [(2000, 10**6), (15, 12_000), (4, 30_000), (9, 0)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top, bound):
    monkeypatch.setattr(phrases, "FIRST_BOUND", bound)
    rows = texts(300)
    found = phrases.strongest_phrases(spark.createDataFrame(rows, DOCS).repartition(4), top, 20)
    assert sorted(map(tuple, found.collect())) == plain(rows, top, 20)


def test_full_filters_and_small_blocks_change_nothing(spark, monkeypatch):
    rows = texts(120)
    monkeypatch.setattr(phrases, "FILTER_BITS", 32)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    found = phrases.strongest_phrases(spark.createDataFrame(rows, DOCS).repartition(2), 50, 10)
    assert sorted(map(tuple, found.collect())) == plain(rows, 50, 10)


def test_phrases_that_a_full_filter_lets_through_are_ranked_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 32)
    monkeypatch.setattr(phrases, "FIRST_BOUND", 12_000)
    rows = texts(120)
    found = phrases.strongest_phrases(spark.createDataFrame(rows, DOCS).repartition(2), 2000, 10)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2000, 10)


def test_scores_past_64_bits_are_exact(spark):
    many = 3_000_000_000_000_001
    grown = spark.createDataFrame([("en", "p q", many, 7 * many)], "lang string, phrase string, a long, n long")
    counts = spark.createDataFrame(
        [("en", "p", many, False), ("en", "q", 3 * many, False), ("en", "p q", many, False)],
        "lang string, phrase string, a long, inner boolean",
    )
    cuts = grown.selectExpr("*", "1 as k", "'p' as first", "'q' as rest")
    assert phrases._scored(grown, counts, cuts).first().score == 1000 * many * 7 * many // (3 * many * many)


def test_no_rows(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], DOCS)).count() == 0
