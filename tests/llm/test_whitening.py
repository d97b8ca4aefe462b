"""Whitening against exact fractions and numpy on made-up vectors, odd ones included."""

from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest

from countyline.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<double>, x int, whitened string, salt int"


def made_up_vectors():
    draw = np.random.default_rng(5)
    spread = draw.normal(size=(300, 5)) * [0.5, 0.3, 0.2, 0.1, 0.02] @ np.linalg.qr(draw.normal(size=(5, 5)))[0]
    rows = [(i, v.tolist(), 1, "x", 2) for i, v in enumerate(spread)]
    # One vector that many rows share, repeated ids, and rows that have to be left out.
    rows += [(1000 + i, spread[0].tolist(), 1, "x", 2) for i in range(200)] + [rows[3], (None, spread[1].tolist(), None, None, None)]
    nan, inf = float("nan"), float("inf")
    left_out = [None, [], [1.0, None, 0.0, 0.0, 0.0], [nan, 0.0, 0.0, 0.0, 0.0], [0.0, -inf, 0.0, 0.0, 0.0], [1.0, 2.0]]
    return rows + [(-i, v, 1, "x", 2) for i, v in enumerate(left_out)]


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_numpy(spark, by_count):
    rows = made_up_vectors()
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(6), components=4, by_count=by_count).collect()
    kept = [(r[0], tuple(floor(1024 * c) + 100_000 for c in r[1])) for r in rows if r[1] and len(r[1]) == 5 and all(c is not None and isfinite(c) for c in r[1])]
    fitted = [x for _, x in kept] if by_count else list({x for _, x in kept})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted, strict=True)]
    centred = np.array(fitted) - np.array(sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    deviation = Counter((i, sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))) for i, x in kept)
    assert len(got) == 4 * len(kept)
    for k in range(1, 5):
        part = [r for r in got if r.component == k]
        assert Counter((r.vec_id, r.deviation) for r in part) == deviation
        variance, direction = variances[-k], directions[:, -k]
        want = sorted(((i or -1), float((np.array(x) - np.array(sums) / n) @ direction / variance**0.5)) for i, x in kept)
        signs = [np.allclose([w for _, w in want], [v for _, v in sorted(((r.vec_id or -1), sign * r.whitened) for r in part)], atol=1e-8) for sign in (1, -1)]
        assert any(signs)
        assert {r.n for r in part} == {n}
        assert part[0].explained == pytest.approx(variance / variances.sum(), rel=1e-9)
        assert part[0].identity_error < 1e-9


def test_nothing_that_varies_gives_no_rows(spark):
    same = [(i, [0.5, 0.25], 1, "x", 2) for i in range(5)]
    for rows in ([], same, [(1, None, 1, "x", 2)]):
        assert whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_two_dimensions_have_two_components(spark):
    rows = [(i, [i / 10, (i * i % 7) / 10], 1, "x", 2) for i in range(20)]
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(r.component for r in got) == {1: 20, 2: 20}
