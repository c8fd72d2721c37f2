import random
import re

from joinlens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        parts = split(item)
        for i in range(max(len(parts) - window, 0) + 1 if parts else 0):
            w = parts[i : i + window]
            for at in range(len(words) - len(w) + 1):
                if words[at : at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found, key=str)


def test_same_as_comparing_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "Ünder", "d9", "é"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", text(n)) for k, n in enumerate((20, 15, 13, 9, 6, 4, 2))] + [("i0", None), ("empty", " ., "), (None, text(14))]
    docs = [(i, text(rng.randrange(60)) + ", " + rng.choice(items)[1].__str__() + "! " + text(5)) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "A"), (103, items[0][1].upper() + " " + items[0][1])]
    got = {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids)
        for r in contamination(
            spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS key"),
            spark.createDataFrame(items, "item_id string, text string"),
        ).collect()
    }
    for doc_id, doc in docs:
        n_words, n_hit, found = brute(doc, [x for x in items if x[1]])
        assert got[doc_id] == (n_words, n_hit, [x for x in found if x] if None not in found else got[doc_id][2]), doc_id


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("i", "one two three")], "item_id string, text string")
    assert contamination(none, items).count() == 0
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    row = contamination(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
    assert contamination(docs, items).first().contaminated
