"""Merkle manifest against a tree built in plain Python, on small made-up rows."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.merkle_manifest import fold_proof, merkle_manifest, proof_digest, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and for each leaf its siblings in the order of the levels."""
    proofs, level, above = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for leaf, i in enumerate(above):
            proofs[leaf] += [x for j, x in enumerate(runs[i // fanout]) if j != i % fanout]
        level, above = [h(*r) for r in runs], [i // fanout for i in above]
    return level[0], proofs


@pytest.mark.parametrize(("sizes", "fanout"), [({"a": 1}, 8), ({None: 9, "b": 1, "é": 64, "z": 65}, 8), ({"a": 100, None: 3, "": 16, "b": 17}, 2)])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes, fanout):
    rows = [(g, i, h(str(g), str(i)), "x", i) for g, n in sizes.items() for i in random.Random(n).sample(range(1000), n)]
    table = spark.createDataFrame(rows, "part string, id long, leaf string, block string, nodes long").repartition(3)
    found = merkle_manifest(table, "leaf", group="part", order="id", fanout=fanout, keep=("block", "nodes"))
    got = found.select("part", "id", "block", "nodes", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof"))).collect()
    groups = {g: sorted(r for r in rows if r[0] == g) for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))}
    trees = {g: tree([r[2] for r in members], fanout) for g, members in groups.items()}
    root, upper = tree([t[0] for t in trees.values()], fanout)
    expected = {
        (g, r[1], "x", r[1], trees[g][0], root, h(*proof, *above), root)
        for (g, members), above in zip(groups.items(), upper, strict=True)
        for r, proof in zip(members, trees[g][1], strict=True)
    }
    assert len(got) == len(rows) and set(map(tuple, got)) == expected


def test_equal_rows_and_order_of_reading(spark):
    rows = [("a", i % 3, h(str(i % 4))) for i in range(40)] + [("a", None, h("n"))] * 2
    roots = set()
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        found = merkle_manifest(spark.createDataFrame(rows, "g string, o long, h string"), "h", group="g", order="o")
        roots |= {tuple(r) for r in found.select("root", fold_proof(F.col("h"), F.col("proof"))).collect()}
        assert found.count() == 42
    assert len(roots) == 1 and len(set(next(iter(roots)))) == 1


def test_digest_of_a_row(spark):
    rows = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert rows.select(row_digest("a", "b", F.col("c"), "d")).first()[0] == h("2:12", "2:é", "-", "0:")
    changed = set(itertools.chain(*rows.select(row_digest("a", "b"), row_digest("b", "a")).collect()))
    assert len(changed) == 2


def test_no_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], "g string, o long, h string"), "h", group="g", order="o").isEmpty()
