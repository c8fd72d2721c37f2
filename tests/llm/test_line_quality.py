import itertools
import os

import numpy as np
import pytest

from joinlens.llm.line_quality import FEATURES, Chains, described, document_line_quality, learn_quality, score_quality


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(1)
    sizes, pairs = np.array([3, 1, 5, 2]), rng.normal(size=(2, 2))
    logits = rng.normal(size=sizes.sum()) * 2
    chains = Chains(sizes)
    found, both = chains.marginals(logits, pairs)
    in_text_order = np.empty_like(both)
    in_text_order[chains.order] = both
    at = 0
    for n in sizes:
        total, good, follow = 0.0, np.zeros(n), np.zeros((n, 2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            p = np.exp(np.dot(labels, logits[at : at + n]) + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += p
            good += p * np.array(labels)
            for k in range(1, n):
                follow[k, labels[k - 1], labels[k]] += p
        assert found[at : at + n] == pytest.approx(good / total) and in_text_order[at : at + n] == pytest.approx(follow / total)
        at += n


def test_lines_and_their_neighbours():
    features, lengths, sizes = described(["Aa bb bb\n\nAa bb bb", "", "x" * 40_000])
    assert sizes.tolist() == [3, 1, 3] and lengths.tolist() == [8, 0, 8, 0, 16384, 16384, 7232]
    own, before, after = (features[:, k * FEATURES : (k + 1) * FEATURES] for k in range(3))
    assert own[0, [0, 1, 2]] == pytest.approx([2 / 8, 5 / 8, 1 / 8]) and own[0, -5] == own[0, -4] == pytest.approx(1 / 3)
    assert own[:, -1].tolist() == [0, 0, 1, 0, 0, 1, 0]
    assert (before[1] == own[0]).all() and (after[1] == own[2]).all() and not before[[0, 3, 4]].any() and not after[[2, 3, 6]].any()


def test_held_out_labels(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    rows = document_line_quality(spark, source).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1


def test_odd_texts(spark):
    # Made-up texts: shouting marks the bad ones.
    rows = [(i, "Some plain words.\nAnd more of them." if i % 3 else "BUY!! NOW!!\nBUY!! NOW!!", int(i % 3 > 0)) for i in range(90)]
    odd = [(900, None, None), (901, "", 1), (902, "\n\n \n", 0), (903, "BUY!! NOW!!\n" * 30_000, None), (1, rows[1][1], 0)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, quality int").selectExpr("*", "1 AS label", "2 AS n")
    field = learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in score_quality(docs, field).collect()}
    assert len(got) == 94 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901] and got[903] < 0.3
    assert all((got[i] > 0.3) == bool(q) for i, _, q in rows)
    assert score_quality(docs.limit(0), field).count() == 0
    unlearned = learn_quality(docs.drop("quality"), docs.select("doc_id", "quality").where("quality = 1"))
    assert {r.score for r in score_quality(docs, unlearned).collect()} == {0.5}
