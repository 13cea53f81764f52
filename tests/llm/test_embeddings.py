"""Whitening and hard negatives against plain computations, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"
ODD = [(901, None, 1, "-"), (902, [0.1, None, 0.2, 0.3, 0.1, 0.2], 1, "-"), (903, [float("nan")] * 6, 2, "-"),
       (904, [float("inf")] * 6, 2, "-")]


def made_up(spark, rows: int, seed: int = 1):
    """Vectors of which a third are copies of one, with columns whose names clash and unusable rows."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (rows, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    labels = rng.integers(0, 3, rows)
    return vectors, labels, [(i, v.tolist(), int(label), "-") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]


def test_whitening_matches_eigenvectors_of_the_covariance(spark):
    vectors, _, rows = made_up(spark, 300)
    found = whitening.whiten(spark.createDataFrame(rows + ODD, SCHEMA)).toPandas()
    x = np.floor(256 * vectors.astype(float))
    different = np.unique(x, axis=0)
    n, mean = len(different), different.mean(0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    expected = (x - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert found["n"].unique().tolist() == [n] and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    deviation = {i: int(d) for i, d in enumerate(((n * x - different.sum(0)) ** 2).sum(1))}
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == deviation


def test_dependent_and_constant_dimensions_give_fewer_components(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(a), float(2 * a), 1.0, float(b)], 0, "-") for i, (a, b) in enumerate(rng.integers(-9, 9, (80, 2)))]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert sorted(found["component"].unique()) == [1, 2] and found["identity_error"].max() < 1e-4
    assert found["explained"][:2].sum() == pytest.approx(1)


def test_equal_unusable_huge_and_short_vectors(spark):
    same = [(i, [0.5, 0.5], 0, "-") for i in range(5)]
    assert whitening.whiten(spark.createDataFrame(same + ODD[:1], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(ODD, SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    uneven = [(1, [1e7, 1.0], 0, "-"), (2, [-1e7], 0, "-"), (3, [], 0, "-"), (None, [1.0, 5.0], 0, "-")]
    found = whitening.whiten(spark.createDataFrame(uneven, SCHEMA)).toPandas()
    assert len(found) == 8 and found["deviation"].isna().any()


def expected_negatives(vectors, labels, anchors):
    x, ids, out = np.floor(256 * vectors.astype(float)).astype(int), np.arange(len(vectors)), set()
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, int(p), rank, int(i), int(scores[p]), int(scores[i])) for rank, i in enumerate(fitting[:3], 1)}
    return out


@pytest.mark.parametrize("smallest", [16, 4096])
def test_hard_negatives_match_all_products(spark, monkeypatch, smallest):
    monkeypatch.setattr(hard_negatives, "SMALLEST_BLOCK", smallest)
    vectors, labels, rows = made_up(spark, 240)
    rows += [*ODD, (905, [0.1] * 6, None, "-"), (None, [0.1] * 6, 1, "-")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_negatives(vectors, labels, range(0, 240, 10))


def test_hard_negatives_without_rows_anchors_or_other_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    alone = spark.createDataFrame([(i, [1.0, float(i)], 1, "-") for i in range(4)], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(alone, F.lit(False)).count() == 0


def test_scores_beyond_exact_floats(spark):
    big = float(2 ** 20)  # times 256 and squared: above 2 ** 53
    rows = [(1, [big, 1.0], 0, "-"), (2, [big, 2.0], 0, "-"), (3, [big * 0.75, 3.0], 1, "-"), (4, [big * 0.75, 3.0], 1, "-")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    positive, negative = 2 ** 56 + 256 * 512, 3 * 2 ** 54 + 256 * 768
    assert sorted(map(tuple, found)) == [(1, 2, 1, 3, positive, negative), (1, 2, 2, 4, positive, negative)]
