"""Vector codes against plain rounds that measure every entry, on invented vectors."""

import hashlib

import numpy as np
import pytest

from encore.llm.vector_codes import Nearest, code_vectors, measured, moved

COLUMNS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(x, entries, parts, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = np.stack([((x[:, p, None] - books[p])**2).sum(axis=2) for p in range(parts)], axis=1)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        at, _ = nearest()
        for p in range(parts):
            for entry in np.unique(at[:, p]):
                mine = x[at[:, p] == entry, p]
                books[p, entry] = mine.sum(axis=0) // len(mine)
    at, errors = nearest()
    return at, errors, hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


@pytest.mark.parametrize("lists", [2, 5, 16])
def test_codes_errors_and_codebooks_equal_plain_rounds(spark, lists):
    rng = np.random.default_rng(lists)
    # Coarse values give many equal distances; some vectors repeat.
    x = rng.integers(-6, 6, (600, 8)) / 4
    x[500:] = x[:100]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "clash") for i, v in enumerate(x)]
    odd = [(1000, None, 1, ""), (1001, [None] * 8, 1, ""), (1002, [float("nan")] * 8, 1, ""), (1003, [float("inf")] * 8, 1, ""), (1004, [], 1, "")]
    got = code_vectors(spark.createDataFrame(rows + odd, COLUMNS), parts=2, entries=40, rounds=4, scale=4, nearest=lists).orderBy("vec_id").toPandas()
    at, errors, digest = plain_codes(np.floor(4 * x).astype("i8"), 40, 2, 4)
    assert got.code.tolist() == ["".join(f"{entry:02x}" for entry in row) for row in at]
    assert got.error.tolist() == errors.tolist() and set(got.codebooks_sha256) == {digest}
    labels = np.array([r[2] if r[2] is not None else -1 for r in rows])
    assert got.label_error.tolist() == [errors[labels == label].sum() for label in labels]


def test_bounds_leave_most_parts_unmeasured_after_small_moves():
    rng = np.random.default_rng(1)
    parts, book = rng.integers(-500, 500, (2000, 4)).astype("f8"), rng.integers(-500, 500, (64, 4)).astype("f8")
    old = measured(parts, book, 8)
    shifted = book + rng.integers(-3, 4, book.shape)
    new = moved(parts, shifted, np.sqrt(((shifted - book)**2).sum(axis=1)), Nearest(old.near, old.bounds, None, None), 8)
    exact = measured(parts, shifted, 8)
    assert (new.near[:, 0] == exact.near[:, 0]).all() and (new.error == exact.error).all()
    assert (new.reach == 0).mean() > 0.5 and (new.reach > 8).mean() < 0.05


def test_few_vectors_and_empty_tables(spark):
    df = spark.createDataFrame([(3, [1.0, 2.0], None, ""), (1, [0.0, 0.5], None, ""), (1, [0.0, 0.5], 2, "")], COLUMNS)
    assert [r.error for r in code_vectors(df, parts=2).collect()] == [0, 0, 0]
    assert code_vectors(df.limit(0), parts=2).count() == 0
