import numpy as np
import pytest
from pyspark.sql import functions as F

from joinlens.llm.mixing import fit_rates, mix, rates

SCHEMA = "doc_id long, text string, lang string"


def test_tokens_meet_the_weights(spark):
    rows = [(i, "aaa bbb abab " * (i % 7 + 1), "a") for i in range(80)] + [(100 + i, "xxx yyy xyxy " * (i % 5 + 1), "x") for i in range(20)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "a")], SCHEMA).withColumn("rate", F.lit("x"))
    mixed = mix(docs, docs.withColumn("domain", F.col("lang")), {"a": 0.5, "x": 0.5})
    sums = {r.domain: r.tokens for r in mixed.where("n_tokens > 0").groupBy("domain").agg(F.sum(F.expr("rate * n_tokens")).alias("tokens")).collect()}
    total = mixed.agg(F.sum("n_tokens")).first()[0]
    assert abs(sums["a"] - total / 2) < 0.03 * total and abs(sums["x"] - total / 2) < 0.03 * total
    assert mixed.count() == 102 and mixed.where("rate < 0 OR rate IS NULL").count() == 0


def test_a_domain_can_be_left_out(spark):
    rows = [(i, ("aaa bbb", "xxx yyy", "mmm nnn")[i % 3] + " of", "axm"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs, docs.withColumn("domain", F.col("lang")), {"a": 1.0})
    kept = {r.domain: r.tokens for r in mixed.groupBy("domain").agg(F.avg("rate").alias("tokens")).collect()}
    assert kept["a"] > 2.5 and kept["x"] < 0.2 and kept["m"] < 0.2
    assert mix(docs.limit(0), docs.withColumn("domain", F.col("lang")), {"a": 1.0}).count() == 0


def plain_rates(tokens, shares, targets):
    """Nonnegative rates with the least sum of squares of what is missing, by very many small steps."""
    rate, weight = np.ones(len(tokens)), tokens[:, None] * shares / tokens.sum()
    for _ in range(20_000):
        rate = np.maximum(rate + 4 * shares @ (targets - rate @ weight), 0)
    return rate, np.abs(targets - rate @ weight).max()


@pytest.mark.parametrize("targets", [[0.5, 0.3, 0.2], [0.9, 0.1, 0.0], [0.0, 0.0, 1.0]])
def test_rates_miss_no_more_than_many_small_steps(spark, targets):
    rng = np.random.default_rng(4)
    tokens, shares = rng.integers(1, 500, 60), rng.dirichlet([0.4, 0.4, 0.1], 60)
    docs = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, shares)], "n_tokens long, posterior array<double>").coalesce(2)
    moves, left = fit_rates(docs, np.array(targets))
    found = docs.withColumn("rate", rates(F.col("posterior"), moves)).collect()
    sums = sum(r.rate * r.n_tokens * np.array(r.posterior) for r in found) / tokens.sum()
    assert min(r.rate for r in found) >= 0 and np.abs(sums - targets).max() == pytest.approx(left, abs=1e-9)
    assert left < plain_rates(tokens, shares, np.array(targets))[1] + 0.003


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, None, "a")], SCHEMA).selectExpr("*", "1 AS posterior", "2 AS unmet")
    rows = mix(docs, docs.withColumn("domain", F.col("lang")).limit(0), {"a": 1.0}).collect()
    assert sorted((r.doc_id, r.n_tokens, r.domain, r.rate, r.unmet) for r in rows) == [(1, 2, None, 1.0, None), (2, 0, None, 1.0, None)]
