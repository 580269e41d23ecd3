"""Merkle proofs against trees built in plain Python, on rows made up for the tests."""

from hashlib import sha256

import pytest

from agroclim.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_levels(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def expected(rows):
    """id, leaf, subroot, root, proof, folded_root and verified of (stratum, id, leaf, claimed) rows."""
    strata = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        strata.setdefault(row[0], []).append(row)
    order = sorted(strata, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_levels([r[2] for r in strata[s]]) for s in order]
    top = tree_levels([t[-1][0] for t in trees])
    for number, stratum in enumerate(order):
        for place, (_, row_id, leaf, claimed) in enumerate(strata[stratum]):
            value, proof = claimed, []
            for levels, at in ((trees[number], place), (top, number)):
                for hashes in levels[:-1]:
                    run = hashes[at // 2 * 2 : at // 2 * 2 + 2]
                    run[at % 2] = value
                    proof += [h for i, h in enumerate(run) if i != at % 2]
                    value, at = digest(*run), at // 2
            yield row_id, leaf, trees[number][-1][0], top[-1][0], tuple(proof), value, value == top[-1][0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs(spark, monkeypatch, levels):
    """Trees of many shapes, whatever the size of the partitions; every fifth row has another digest by now."""
    monkeypatch.setattr(merkle, "PARTITION_LEVELS", levels)
    sizes = {None: 13, "": 1, "de": 33, "en": 2, "fr": 7, "ü": 1}
    rows = [(s, i if i % 11 else None, digest(s or "-", str(i)), digest(str(i)) if i % 5 == 0 else digest(s or "-", str(i)))
            for s, size in sizes.items() for i in range(1, size + 1)]
    rows += rows[:3]  # delivered twice
    found = merkle.prove(spark.createDataFrame(rows, "stratum string, id long, leaf string, claimed string")).collect()
    assert sorted(((*r[:4], tuple(r["proof"]), *r[5:]) for r in found), key=str) == sorted(expected(rows), key=str)


def test_single_row_and_empty_table(spark):
    schema = "stratum string, id long, leaf string, claimed string"
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
    row = merkle.prove(spark.createDataFrame([("en", 1, "a", "a")], schema)).first()
    assert row["subroot"] == row["root"] == row["folded_root"] == "a" and row["proof"] == [] and row["verified"]


def test_missing_nodes_are_the_fewest():
    """Nodes that follow from the leaves or from each other are not fetched."""
    assert merkle.missing_nodes(range(8), 8) == []
    assert merkle.missing_nodes([0, 3], 8) == [(0, 1), (0, 2), (2, 1)]
    assert merkle.missing_nodes([4], 5) == [(2, 0)]


def test_leaf_digest(spark):
    docs = spark.createDataFrame([(1, "ü:", None)], "a long, b string, c string")
    assert docs.select(merkle.leaf_digest(docs["a"], docs["b"], docs["c"])).first()[0] == digest("1:1", "3:ü:", "-")
