"""Exact duplicates against a dictionary of texts, on small made-up rows."""

import hashlib
import random

import pytest

from ledgerlake.llm.exact_duplicates import exact_duplicates

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_dictionary(rows, best):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(UPPER_TO_LOWER), []).append(doc_id)
    return sorted(
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_equal_a_dictionary_of_texts(spark, keep, best):
    rng = random.Random(5)
    start = "The same beginning of many texts, longer than a splitter of a range. "
    texts = [None, "", " ", "É", "é", "É A", "É a", "A" * 400_000, "a" * 400_000, "A" * 400_001, "İ", "i̇", "Σ", "σ"]
    texts += ["Copied text"] * 300 + ["copied Text"] * 200 + [start + str(rng.randint(0, 40)) for _ in range(300)]
    rows = list(enumerate(texts, -5))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], "doc_id long, text string, mark string, head long, slot int")
    got = exact_duplicates(documents.repartition(5), keep=keep, ranges=7).collect()
    assert sorted(map(tuple, got)) == by_dictionary(rows, best)


def test_repeated_rows_keep_one_and_rows_without_id_are_left_out(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "A"), (None, "a")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [
        (1, 1, 1, True), (1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
