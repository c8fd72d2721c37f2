import re

from joinlens.llm.licenses import NOTICES, license_spans


def spans(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS label", "2 AS template")
    return {r.doc_id: (r.n_words, sorted((s.label, s.phrase, s.start, round(s.share, 2)) for s in r.spans)) for r in license_spans(df).collect()}


def test_phrases_at_every_place(spark):
    got = spans(spark, [(1, "The MIT License, mit-license. Mit the license"), (2, None), (3, ""), (4, "GNU General Public\nLicense " * 3)])
    assert got[1] == (8, [("mit", True, 1, 1.0), ("mit", True, 3, 1.0)])
    assert got[2] == got[3] == (0, [])
    assert got[4] == (12, [("gpl", True, x, 1.0) for x in (1, 5, 9)])


def test_notice_with_words_added_and_missing(spark):
    notice = next(t.text for t in NOTICES if t.label == "bsd")
    changed = notice.replace("source and", "source code and").replace("are permitted", "permitted")
    got = spans(spark, [(1, f"A file. {changed}"), (2, " ".join(re.findall(r"\w+", notice)[::-1])), (3, "with or without")])
    (label, phrase, start, share), = got[1][1]
    assert (label, phrase, start) == ("bsd", False, 2) and 0.7 <= share < 1
    assert got[2][1] == got[3][1] == []


def test_repeated_words_are_no_notice(spark):
    notice = next(t.text for t in NOTICES if t.label == "proprietary")
    got = spans(spark, [(1, "All rights reserved. " * 6), (2, "All rights reserved. " * 6 + notice)])
    assert got[1] == (18, []) and [s[0] for s in got[2][1]] == ["proprietary"]


def test_no_documents(spark):
    assert spans(spark, []) == {}
