"""Phrase mining against counting in plain Python, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm.phrases import collocations, frequent_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, longest):
    numbers, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\t]+", piece)
            words[lang or "und"] += len(found)
            numbers.update((lang or "und", *found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    return numbers, words


def ranked(rows, least, longest):
    numbers, words = counted(rows, longest)
    kept = {p: a for p, a in numbers.items() if a >= least and len(p) > 2}
    result = []
    for (lang, *w), a in kept.items():
        inside = any(
            q[0] == lang and len(q) > len(w) + 1 and b >= a and any(list(q[i : i + len(w)]) == w for i in range(1, len(q)))
            for q, b in kept.items()
        )
        if not inside:
            cuts = [(numbers[(lang, *w[:k])], numbers[(lang, *w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            result.append((lang, -score, -a, " ".join(w).encode(), left, right, words[lang]))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["a", "B", "b", "é", "É", "c\0", "of", "the", "same", "x" * 70_000]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words[:-1]) + rng.choice([" "] * 6 + ["  ", "\t", ". ", "\n", "\x0b", "-"]) for _ in range(rng.randint(0, 60)))) for _ in range(160)]
    rows += [("en", None), ("en", ""), (None, None), ("en", " . \n"), ("en", "one phrase " * 20_000), ("es", f"rare {words[-1]} " * 9)]
    return rows + [("de", "always these five words here")] * 12


@pytest.mark.parametrize(("shards", "bits"), [(4, 20), (3, 6), (1, 16)])
def test_counts_equal_plain_counting(spark, rows, shards, bits):
    table = spark.createDataFrame([(i % 50, t, g, 1) for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    got = frequent_phrases(table.repartition(3), least=9, longest=5, shards=shards, bits=bits).collect()
    numbers, words = counted(rows, 5)
    expected = {(p[0], len(p) - 1, " ".join(p[1:]), n) for p, n in numbers.items() if n >= 9} | {(g, 0, "", n) for g, n in words.items() if n}
    assert {(r.lang, r.size, r.phrase, r.n) for r in got if r.n} == expected
    assert len(got) == len({(r.lang, r.phrase) for r in got})


def test_ranking_equals_plain_ranking(spark, rows):
    table = spark.createDataFrame([(i, t, g) for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string")
    got = collocations(frequent_phrases(table, least=9, bits=16)).collect()
    assert sorted((r.lang, -r.score, -r.a, r.phrase.encode(), r.l, r.r, r.n) for r in got) == ranked(rows, 9, 5)
    by_lang = {}
    for r in sorted(got, key=lambda r: (r.lang, -r.score, -r.a, r.phrase.encode())):
        by_lang[r.lang] = by_lang.get(r.lang, 0) + 1
        assert r["rank"] == by_lang[r.lang]


def test_scores_beyond_64_bits_are_exact(spark):
    n, a, x, y = 10**16 + 7, 10**12 + 3, 10**12 + 9, 3 * 10**12 + 1
    frequent = spark.createDataFrame(
        [("en", 0, "", n), ("en", 1, "p", x), ("en", 1, "q", y), ("en", 2, "p q", a)], "lang string, size int, phrase string, n long")
    assert [r.score for r in collocations(frequent).collect()] == [1000 * a * n // (x * y)]


def test_no_documents(spark):
    assert frequent_phrases(spark.createDataFrame([], "doc_id long, text string, lang string"), bits=16).isEmpty()
