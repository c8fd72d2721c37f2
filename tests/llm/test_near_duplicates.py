import random

import numpy as np
import pytest
import xxhash

from joinlens.llm.near_duplicates import allocate, choose_parts, fingerprint, near_duplicates, near_pairs
from joinlens.operators.graph import connected_components


def test_fingerprint_counts_every_shingle():
    text = "The  Cat\tsat on\nthe É mat the cat sat"
    words = text.replace("The", "the").replace("Cat", "cat").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint("") == fingerprint(" \n") == 0


def test_thresholds_of_least_cost():
    assert allocate([[5, 50, 500]] * 3, 2) == [0, 0, 0]
    assert sum(allocate([[1e9, 1e10, 1e11], [5, 9, 500], [5, 50, 500]], 2)) == 0
    assert allocate([[1e9, 1e10, 1e11], [5, 9, 500], [5, 50, 500]], 2)[0] == -1


@pytest.mark.parametrize(("n", "n_parts"), [(1e5, 3), (1e7, 3), (1e8, 2), (1e10, 2)])
def test_number_of_parts_follows_the_input(n, n_parts):
    """Even fingerprints: on average ``n / 2 ** bits`` others share the value of a part."""
    cut = lambda m: [list(range(64 * k // m, 64 * (k + 1) // m)) for k in range(m)]
    options = [cut(2), cut(3)]
    sizes = [[{1 + n / 2 ** len(part): n} for part in parts] for parts in options]
    parts, thresholds = choose_parts(options, sizes, np.full(64, 0.5), 2)
    assert len(parts) == n_parts and sum(thresholds) == 3 - n_parts
    assert all(1 + n / 2 ** (len(p) - t) <= 16 for p, t in zip(parts, thresholds, strict=True))


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_same_groups_as_comparing_all(spark, max_distance):
    rng = random.Random(max_distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    values |= {v ^ 1 for v in list(values)[:20]} | {0, 3, (1 << 64) - 1}
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_distance
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and near(a, b) and root[a] != root[b]:
                old, new = sorted((root[a], root[b]))[::-1]
                root = {k: new if r == old else r for k, r in root.items()}
    pairs = near_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), max_distance)
    assert all(near(a, b) for a, b in pairs.collect())
    got = dict.fromkeys(values) | {r.node: r.component for r in connected_components(pairs, "a", "b").collect()}
    assert {k: k if v is None else v for k, v in got.items()} == root


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (1, "something else entirely here"), (7, None), (6, " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS bits", "2 AS component")
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == {5: 3, 3: 3, 9: 3, 1: 1, 7: 6, 6: 6}
    assert near_duplicates(df.limit(0)).count() == 0
