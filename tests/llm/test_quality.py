import os
import random
import re
from collections import Counter

import pytest

from joinlens.llm.quality import document_quality, judge, language_references, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


@pytest.mark.parametrize(
    "text", ["", " \n ", "a", "a b c", "a b c a b c", "x x x x x", "é b c 😀 #| a\n\na\r\na\n a", "a b c d\n" * 3 + "b c d a"]
)
def test_measures(text):
    assert text_measures(text)[:5] == brute(text)


def test_good_documents_stay_and_junk_goes(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, source).join(labels, "doc_id").where("NOT base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_odd_rows(spark):
    prose = "the cat sat on a mat and the dog ran off to eat some more of it while we all slept in our beds at home for hours " * 2
    rows = [(1, None, None), (2, "", "en"), (3, prose + "one two", None), (4, "## $$ %% && || " * 30, "en"), (5, prose, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS kept")
    got = {r.doc_id: r for r in judge(docs, language_references(docs)).collect()}
    assert got[1].base_failed and got[2].n_words == 0 and got[4].n_symbols == 300
    assert judge(docs.limit(0), language_references(docs.limit(0))).count() == 0
    assert judge(docs, {}).where("n_words = 0").count() == 2


def test_rare_and_unnamed_languages_have_their_own_reference(spark):
    # Made-up words: a few texts in letters without case among many Latin ones, and marks that are no prose.
    rng = random.Random(4)

    def prose(letters, n):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(400)]
        return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=150)) + "." for _ in range(n)]

    latin, arabic = prose("etaoinshrdlu", 300), prose("ابتثجحخدذرزسش", 12)
    rows = [(i, t, "en") for i, t in enumerate(latin)] + [(1000 + i, t, "ar" if i < 8 else None) for i, t in enumerate(arabic)]
    rows += [(2000, " ".join(f"#{i}$%" for i in range(150)), None), (2001, " ".join(f"#{i}$%" for i in range(150)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge(docs, language_references(docs)).collect()}
    assert all(kept[1000 + i] for i in range(12)) and sum(kept[i] for i in range(300)) >= 297
    assert not kept[2000] and not kept[2001]
