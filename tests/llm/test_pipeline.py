"""The stages of the corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ta", "re", "mo", "li") for b in ("n", "s", "ld") for c in ("a", "en", "ick", "o")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "of", "and", *WORDS)) + ("." if i % 9 == 8 else "") for i in range(n))


def tables(spark, folder, rows, labels, items):
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def rows():
    return [(i, prose(i)) for i in range(60)]


def test_each_stage_drops_what_it_should(spark, tmp_path, rows):
    copy, shouted = rows[3][1], "BUY!! NOW!! " * 60
    odd = [(100, copy), (101, copy + "  "), (7, rows[7][1]), (7, rows[7][1]), (8, prose("other")), (None, prose("none")), (None, prose("nobody")), (None, prose("none"))]
    odd += [(110, shouted), (111, None), (112, ""), (113, prose(113, 40))]
    toxic = [(200 + i, prose(900 + i, 60) + " vilewords " * 4) for i in range(30)]
    folder = tables(spark, tmp_path, rows + odd + toxic, [(i, 1, 0) for i in range(60)] + [(i, 1, 1) for i, _ in toxic[:25]], [("a", rows[5][1]), ("b", None)])
    got = corpus_pipeline.run(spark, folder).collect()
    ids = sorted((r.doc_id for r in got if r.doc_id is not None))
    assert ids == sorted([*(set(range(60)) - {5}), 8, 113])
    assert sorted(r.text for r in got if r.doc_id is None) == sorted([prose("none"), prose("nobody")])
    assert all(r.rate >= 0 and r.source == "made up" for r in got)


def test_empty_tables(spark, tmp_path, rows):
    nothing = tables(spark, tmp_path / "a", [], [], [])
    assert corpus_pipeline.run(spark, nothing).count() == 0
    unlabelled = tables(spark, tmp_path / "b", rows, [], [])
    assert sorted((r.doc_id, r.rate) for r in corpus_pipeline.run(spark, unlabelled).collect()) == [(i, 1.0) for i in range(60)]
