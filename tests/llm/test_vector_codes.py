import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from joinlens.llm import vector_codes
from joinlens.llm.vector_codes import build, compress, embedding_codes, owners, sums


@pytest.mark.parametrize(("n", "width", "spread"), [(3000, 8, 300), (400, 2, 4), (300, 1, 2), (1, 3, 5), (200, 4, 0)])
def test_trees_find_the_nearest_entry(n, width, spread):
    rng = np.random.default_rng(n)
    points = np.rint(rng.normal(size=(n, width)) * spread).astype(np.int64)
    entries = points[rng.integers(0, n, 16)]
    balls, order = build(points)
    held = points[order].astype(np.int32)
    wanted = ((held[:, None].astype(np.int64) - entries) ** 2).sum(2).argmin(1)
    assert sorted(order) == list(range(n)) and (owners(balls, held, entries) == wanted).all()
    assert sums(balls, held, entries).tolist() == [[*held[wanted == k].sum(0), (wanted == k).sum()] for k in range(16)]
    for ball in balls:
        inside = held[ball["first"] : ball["last"]]
        assert len(inside) == ball["count"] and (inside.sum(0) == ball["total"]).all()
        assert np.linalg.norm(inside - ball["middle"], axis=1).max() <= ball["radius"] * (1 + 1e-9) + 1e-9


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of ``{id: whole numbers}`` by comparing every part with every entry."""
    first = [vectors[i] for i in sorted(vectors)[:entries]]
    width = len(first[0]) // parts
    codes, error, books = defaultdict(list), dict.fromkeys(vectors, 0), []
    for k in range(parts):
        cut = {i: v[k * width : (k + 1) * width] for i, v in vectors.items()}
        book = [v[k * width : (k + 1) * width] for v in first]
        for step in range(rounds + 1):
            away = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), c) for c, e in enumerate(book)) for i, v in cut.items()}
            if step < rounds:
                own = [[cut[i] for i in cut if away[i][1] == c] for c in range(len(book))]
                book = [[sum(x) // len(x) for x in zip(*o)] if o else e for o, e in zip(own, book)]
        for i, (d, c) in away.items():
            codes[i].append(c)
            error[i] += d
        books += [x for e in book for x in e]
    return codes, error, books


def test_codes_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE_POINTS", 100)
    rng = np.random.default_rng(5)
    vectors = {int(i): [int(x) for x in rng.normal(size=6) * 9] for i in rng.permutation(250)}
    vectors[3] = vectors[4] = vectors[5]
    rows = spark.createDataFrame([(i, None, v) for i, v in vectors.items()], "vec_id long, label string, vector array<long>").repartition(3)
    found, books = compress(rows, parts=3, entries=7, rounds=4)
    codes, error, wanted = plain_codes(vectors, 3, 7, 4)
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == {i: (codes[i], error[i]) for i in vectors}
    assert books.ravel().tolist() == wanted


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=16))], i % 3 or None, "x") for i in range(60)]
    odd = [(100, None, 1, ""), (101, [None] + [0.5] * 15, 1, ""), (102, [math.nan] * 16, 1, ""), (103, [math.inf] * 16, 1, ""), (104, [], 1, ""), (105, [1.0], 1, "")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, codes string").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, error, books = plain_codes({i: [math.floor(4096 * x) for x in v] for i, v, *_ in rows}, 8, 16, 6)
    by_label = defaultdict(int)
    for i, _, label, _ in rows:
        by_label[label] += error[i]
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert len(got) == 60 and {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}
    for i, _, label, _ in rows:
        assert (got[i].code, got[i].error, got[i].label_error) == (bytes(codes[i]).hex(), error[i], by_label[label])


def test_few_and_large_vectors(spark):
    schema = "vec_id long, label int, vector array<long>"
    assert compress(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(1, 1, [2**40, 0, 5]), (1, 1, [2**40, 0, 5]), (2, None, [-(2**40), 0, 5])]
    found, books = compress(spark.createDataFrame(rows, schema))
    assert sorted((r.vec_id, r.codes[0], r.error) for r in found.collect()) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)] and books.shape == (8, 3, 1)
