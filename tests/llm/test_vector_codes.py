"""Vector codes against plain k-means that compares every part with every entry."""

import numpy as np
import pytest

from agroclim.llm import vector_codes
from agroclim.llm.vector_codes import ENTRIES, PARTS, ROUNDS


def plain(vectors):
    """Codes, errors and codebooks for an array of vectors in order of their ids."""
    parts = vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)
    books = parts[:, :ENTRIES].copy()
    for turn in range(ROUNDS + 1):
        distances = np.square(parts[:, :, None] - books[:, None]).sum(-1)
        codes = distances.argmin(-1)
        for position in range(PARTS if turn < ROUNDS else 0):
            for entry in set(codes[position]):
                mine = parts[position][codes[position] == entry]
                books[position, entry] = mine.sum(0) // len(mine)
    return ["".join(f"{c:02x}" for c in row) for row in codes.T], distances.min(-1).sum(0).tolist(), books


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_same_as_plain_k_means(spark, monkeypatch, spread):
    """Small spreads give many ties and equal entries; blocks hold only a few vectors each."""
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 1 << 9)
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (300, 16))
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([*rows, (900, None, 1, "y")], "id long, vector array<long>, code int, row string").repartition(5)
    found, books = vector_codes.compress_vectors(docs.drop("code"))
    codes, errors, expected = plain(vectors)
    assert np.array_equal(books, expected)
    assert sorted((r["id"], r["code"], r["error"], r["row"]) for r in found.collect()) == [(i, c, e, "x") for i, (c, e) in enumerate(zip(codes, errors))]


def test_few_vectors_of_unequal_length(spark):
    rows = [(2, [1, 2, 3]), (None, [5]), (1, []), (1, [7])]
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "id long, vector array<long>"))
    assert books.shape == (PARTS, 4, 1) and books[0, :, 0].tolist() == [0, 7, 1, 5]
    assert sorted(r["error"] for r in found.collect()) == [0, 0, 0, 0]


def test_no_vectors(spark):
    found, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], "id long, vector array<long>"))
    assert found.columns == ["id", "code", "error"] and found.count() == 0 and books.shape[1] == 0
