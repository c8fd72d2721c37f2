import os

import numpy as np
import pytest

from joinlens.llm import toxicity
from joinlens.llm.toxicity import Scorer, document_toxicity, gradients, learn_toxicity, new_weights, score_toxicity, spans, spellings, window_logits, word_vectors
from joinlens.llm.samples import sigmoid


def test_gradients_match_differences():
    words = ["abc", "d", "éf", "abcd"]
    places = np.array([[0, 1, 2, -1], [3, 3, 0, 1], [2, -1, -1, -1]])
    wanted, weight = np.array([1, 0, 1]), np.array([2.0, 1, 1])
    w = {k: v.astype(float) for k, v in new_weights(1).items()}

    def loss():
        x = np.vstack([word_vectors(w, spellings(words)), np.zeros((1, toxicity.WIDTH))])[places.T] @ w["in"] + w["bias"]
        p = sigmoid(window_logits(w, x, (places >= 0).T))
        return -(weight * np.where(wanted, np.log(p), np.log(1 - p))).sum() / weight.sum()

    grad = gradients(w, spellings(words), places, wanted, weight)
    for name, g in grad.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = w[name][at], 1e-2
        w[name][at] = old + step
        up = loss()
        w[name][at] = old - step
        down = loss()
        w[name][at] = old
        assert (up - down) / (2 * step) == pytest.approx(g[at], rel=0.03, abs=1e-4), name


def test_windows_cover_whole_texts():
    for n in (0, 1, 48, 49, 84, 85, 1000):
        starts = spans(n)
        assert starts[-1] + toxicity.WINDOW >= n and all(b - a <= toxicity.STRIDE for a, b in zip(starts, starts[1:]))


def test_held_out_labels(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, source).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.05


def test_odd_texts(spark):
    # Made-up texts; one word marks the label.
    rows = [(i, "plain words here " * 5 + ("awful " if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1), (902, "fine " * 100_000 + "awful", None)], "doc_id long, text string, toxic int")
    weights = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, weights).collect()}
    assert len(got) == 93 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    assert score_toxicity(docs.limit(0), learn_toxicity(docs.drop("toxic"), docs.limit(0))).count() == 0
    texts = [t or "" for _, t, _ in rows]
    together, alone = Scorer(weights)(texts), np.concatenate([Scorer(weights)([t]) for t in texts])
    assert np.allclose(together, alone, atol=1e-4)
