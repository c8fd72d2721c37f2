import math

import numpy as np
import pytest

from joinlens.llm import whitening
from joinlens.llm.whitening import whiten, whitened_embeddings


def test_components_equal_numpy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 100)  # many small blocks
    rng = np.random.default_rng(3)
    values = np.float32(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)))
    rows = [(i, [float(x) for x in v], 7) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [math.nan] * 12, 1), (903, [-math.inf] * 12, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, row int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(64 * values.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    variance, directions = np.linalg.eigh(centred.T @ centred / 300)
    wanted = (centred @ directions / np.sqrt(variance))[:, ::-1]
    deviation = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for v in x]
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 300 * 12 and all(r.n == 300 and r.identity_error < 1e-8 and r.deviation == deviation[r.vec_id] for r in got)
    found = np.zeros((300, 12))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(variance[12 - r.component] / variance.sum(), rel=1e-9)
    signs = np.sign((found * wanted).sum(0))
    assert np.allclose(found * signs, wanted, atol=1e-7)


def test_few_directions(spark):
    schema = "vec_id long, vector array<long>"
    flat = whiten(spark.createDataFrame([(i, [i % 5, 2 * (i % 5), 9]) for i in range(40)], schema))
    assert len(flat.explained) == 1 and flat.explained[0] == pytest.approx(1) and flat.identity_error < 1e-9
    found = [r.whitened for r in flat.rows.collect()]
    assert len(found) == 40 and np.mean(np.square(found)) == pytest.approx(1)
    for rows in ([], [(1, [4, 4])], [(1, [4, 4]), (1, [4, 4])]):
        same = whiten(spark.createDataFrame(rows, schema))
        assert [(r.deviation, r.whitened) for r in same.rows.collect()] == [(0, [])] * len(rows)
