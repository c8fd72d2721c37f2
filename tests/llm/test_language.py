import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from joinlens.llm.language import codewords, document_languages, identify, learn_languages
from joinlens.llm.ngrams import PIECE, fit, frequencies, labelled_frequencies, mean_weights

TEXTS = ["aba", "cd cd aba", "efe ab cdc", "zzz"]


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 6, 12):
        code = codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_long_texts_are_read_whole():
    weights = np.random.default_rng(0).random((1 << 13, 3)).astype(np.float32)
    text = "abc é 😀 " * (PIECE // 4)
    assert np.allclose(mean_weights([text, "", "ab"], weights), [frequencies(t) @ weights for t in (text, "", "ab")], atol=1e-3)


def test_held_out_documents(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    lang = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, source).join(lang, "doc_id").where("held_out AND lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_texts(spark, labelled):
    rows = [(i, t, "xx" if i % 2 else "yy") for i, t in enumerate(["aaa bbb", "ccc ddd"] * 10)]
    docs = spark.createDataFrame([*rows, (90, None, "xx"), (91, "", None), (92, "½ ² 12 + 3", "xx"), (93, "ccc", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, learn_languages(docs if labelled else docs.limit(0))).collect()}
    assert got[90] == got[91] == got[92] == ("und", 0.0)
    assert got[93][0] == ("xx" if labelled else "und") and all(0 <= s <= 1 for _, s in got.values())


def test_predictions_equal_a_plain_decoding(spark):
    docs = spark.createDataFrame([(i, t * (i % 5 + 1), t[0]) for i, t in enumerate(["aba ab ", "cdc cd ", "efe ef "] * 20)], "doc_id long, text string, lang string")
    features, labels = labelled_frequencies(docs, "text", F.col("lang"))
    code = codewords(3)
    weights = fit(features, (code[["ace".index(x) for x in labels]] > 0).astype(np.float32))
    trust = np.clip(2 * np.mean((features @ weights > 0) == (code[["ace".index(x) for x in labels]] > 0), 0) - 1, 0.01, 1)
    for text, (lang, score) in zip(TEXTS, learn_languages(docs)(TEXTS), strict=True):
        margins = frequencies(text) @ weights
        loss = [sum(t * math.log1p(math.exp(-b * m)) for b, m, t in zip(row, margins, trust)) for row in code]
        shares = [math.exp(min(loss) - x) for x in loss]
        assert lang == "ace"[loss.index(min(loss))] and score == pytest.approx(max(shares) / sum(shares), rel=1e-3)
