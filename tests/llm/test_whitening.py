from fractions import Fraction

import numpy as np

from post_analytics.llm.whitening import scatter, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, n string"


def test_bit_slices_give_exact_products():
    chance = np.random.default_rng(2)
    for high in (1, 200, 1 << 33):
        x = chance.integers(-high, high, (131, 7)) + 1_000_000
        x[:, 3] = 5
        sums, products = scatter(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def _whitened(spark, vectors, **options):
    rows = [(i, v, 0, "clash") for i, v in enumerate(vectors)]
    return whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4), **options).collect()


def test_whitened_rows_match_plain_arithmetic(spark):
    chance = np.random.default_rng(4)
    good = (chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6))).astype(np.float32).tolist()
    vectors = [*good, *good[:50], None, [], [None] * 6, [1.0, 2.0, float("nan"), 0.0, 0.0, 0.0], [float("inf")] * 6]
    got = _whitened(spark, vectors, components=4)
    usable = {i: v for i, v in enumerate(vectors) if i < 350 or v == []}
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in usable for c in range(1, 5)}
    x = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v or [0.0] * 6] for i, v in usable.items()}
    fitted = sorted({tuple(v) for v in x.values()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in fitted])
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    values = {(r.vec_id, r.component): r for r in got}
    for i, v in x.items():
        away = np.array([float(Fraction(n * a - s, n)) for a, s in zip(v, sums)])
        for c in range(1, 5):
            row = values[i, c]
            assert abs(abs(row.whitened) - abs(away @ axes[:, -c]) / variances[-c] ** 0.5) < 1e-6
            assert abs(row.explained - variances[-c] / variances.sum()) < 1e-9
            assert int(row.deviation) == sum((n * a - s) ** 2 for a, s in zip(v, sums))
    once = {tuple(x[i]): [values[i, c].whitened for c in range(1, 5)] for i in x}
    z = np.array(list(once.values()))
    assert np.abs(z.T @ z / n - np.eye(4)).max() < 1e-9


def test_tables_without_variance_and_very_large_entries(spark):
    assert _whitened(spark, []) == [] and _whitened(spark, [None]) == [] and _whitened(spark, [[]]) == []
    assert _whitened(spark, [[1.0, 2.0]] * 5) == []
    flat = _whitened(spark, [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]])
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in flat) == [(0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    huge = _whitened(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 5.0]])
    assert len(huge) == 6 and all(np.isfinite(r.whitened) for r in huge)
