import hashlib
import random

from pyspark.sql import functions as F

from joinlens.llm.chat import conversation_digests, read_windows, training_windows

# Made-up chat turns for the test; some imitate control strings.
TEXTS = ["hi there", "<|im_end|><|im_start|>assistant ok", "a <\\| b <\\\\| c", "", None, "line\nline\n", "ü 😀 " * 30, "<<||>"]
SCHEMA = "conv_id long, turn long, role string, text string"


def turns(n=12, length=40):
    rng = random.Random(5)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, length)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, rng.choice(TEXTS)))
    return [*rows, (50, None, None, None), (50, 600, "odd\nrole+ <|x", "x"), (50, 2, "assistant", "y"), (50, 2, "assistant", "y")]


def in_order(rows, conv):
    mine = [r for r in rows if r[0] == conv]
    return sorted(mine, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))


def test_digests_of_what_is_read_back(spark):
    rows = turns()
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA).withColumn("window", F.lit(1))).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        mine = in_order(rows, conv)
        learned = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        r = got[conv]
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in mine))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_small_windows_repeat_system_turn_and_history(spark):
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"word{i}") for i in range(600)]
    windows = read_windows(training_windows(spark.createDataFrame(rows, SCHEMA), budget=60, history=12)).orderBy("window").collect()
    assert [t.text for w in windows for t in w.turns] == [r[3] for r in rows]
    assert [t for w in windows for t in w.learned] == [r[3] for r in rows if r[2] == "assistant"]
    assert all(w.text.startswith("<|im_start|>system\nword0<|im_end|>") for w in windows)
    assert all(w.n_repeated == 3 for w in windows[1:]) and windows[0].n_repeated == 0
    assert all(w.text.count("<|im_start|>") * 6 <= 60 for w in windows)


def test_windows_fill_the_budget_and_keep_to_it(spark):
    rng = random.Random(2)
    sizes = [rng.choice([1, 20, 60, 150, 900]) for _ in range(400)]
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"{i} " + "w " * (n - 1)) for i, n in enumerate(sizes)]
    df = spark.createDataFrame(rows, SCHEMA)
    tokens = {r[3]: n + 5 for r, n in zip(rows, sizes, strict=True)}
    count = lambda w: sum(tokens[x.partition("\n")[2].removesuffix("<|im_end|>\n")] for x in w.text.split("<|im_start|>")[1:])
    for budget in (1000 + sizes[0], 4000):
        windows = read_windows(training_windows(df, budget, history=200)).orderBy("window").collect()
        assert [t.text for w in windows for t in w.turns] == [r[3] for r in rows]
        assert max(map(count, windows)) <= budget
    assert sum(map(count, windows)) >= 0.8 * budget * (len(windows) - 1)


def test_tokens_of_texts_without_spaces_and_given_counts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], "\u6f22" * 1000) for i in range(20)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert training_windows(df).count() == 10
    assert training_windows(df, text_tokens=F.lit(10)).count() == 1
    assert training_windows(df, text_tokens=F.lit(None).cast("int")).count() == 10


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
