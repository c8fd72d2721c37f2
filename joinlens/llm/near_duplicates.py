"""Near-duplicate documents by SimHash fingerprints and the general pigeonhole principle.

Two fingerprints that differ in ``d`` bits at most, cut into ``m`` parts with thresholds
that sum to ``d - m + 1``, differ in some part by its threshold at most.  Bits that
agree or disagree together go to the same part.  The thresholds are chosen by
dynamic programming on the work that each part would make, so a part that tells
fingerprints apart badly is left out and others are searched wider.  The number of parts
is chosen by the same price: many fingerprints need few long parts, or too many would share one.

Fingerprints that share a part are compared pair by pair where few share it.  Where many
do, each gives the points within half the distance instead: two fingerprints are near
exactly if they have such a point in common, and few different ones can share a point,
so the work stays in proportion to the rows however many copies there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.operators.graph import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
# Up to this many fingerprints with a common part are compared pair by pair.
PAIRWISE = 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """64 bits: each is set if it is in more than half the hashes of the text's word shingles."""
    words = WORD.findall(text.encode("utf-8", "replace").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[: max(len(words) - shingle, 0)]]
    ends = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for each row of ``docs`` from its whole ``text``; null and empty texts have bits 0."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _bit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((64, 64))
    for batch in batches:
        bits = np.unpackbits(batch["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        both += bits.T.astype(np.float32) @ bits.astype(np.float32)
    cell = np.arange(64 * 64)
    yield pa.RecordBatch.from_arrays([pa.array(cell // 64), pa.array(cell % 64), pa.array(both.ravel())], ["a", "b", "n"])


def correlated_parts(both: np.ndarray, total: int, n_parts: int) -> list[list[int]]:
    """The 64 bits in ``n_parts`` groups of about equal size, each grown from the most correlated bit left."""
    share = both / max(total, 1)
    p = share.diagonal()
    spread = np.sqrt(np.clip(p * (1 - p), 1e-9, None))
    related = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, parts = set(range(64)), []
    for k in range(n_parts):
        rest = sorted(left)
        part = [max(rest, key=lambda b: related[b, rest].sum())]
        left.remove(part[0])
        while left and len(part) < 64 * (k + 1) // n_parts - 64 * k // n_parts:
            part.append(max(sorted(left), key=lambda b: related[b, part].sum()))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def allocate(costs: list[list[float]], max_distance: int) -> list[int]:
    """Thresholds from -1 to ``max_distance`` with the sum that the pigeonhole principle needs, of least cost.

    ``costs[i][t]`` is the cost of threshold ``t`` in part ``i``; -1 leaves the part out and is free.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                new = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in step or new < step[spent + t]:
                    step[spent + t] = new
        best = step
    return best[max_distance - len(costs) + 1][1]


def price(sizes: dict[float, float], n_bits: int, growth: float, threshold: int, max_distance: int) -> float:
    """The rows made by searching a part of ``n_bits`` bits with ``threshold`` of them left free.

    ``sizes`` has the number of fingerprints by how many share their value of the part, and
    ``growth`` is how much wider a bit left free makes such a group.  A group up to
    ``PAIRWISE`` is compared pair by pair; a larger one gives the points half way.
    """
    probes = comb(n_bits, threshold)
    points = sum(comb(64, r) for r in range(max_distance // 2 + 1))
    cost = 0.0
    for size, rows in sizes.items():
        group = 1 + (size - 1) * growth**threshold
        cost += rows * (probes + (probes * (group - 1) / 2 if group <= PAIRWISE else points))
    return cost


def choose_parts(options: list[list[list[int]]], sizes: list[list[dict[float, float]]], agree: np.ndarray, max_distance: int) -> tuple[list[list[int]], list[int]]:
    """The parts and thresholds of least price among ``options``; ``agree`` is how often two fingerprints agree in each bit."""
    best = None
    for parts, found in zip(options, sizes, strict=True):
        growth = [float((1 / agree[part]).mean()) for part in parts]
        costs = [
            [price(size, len(part), g, t, max_distance) for t in range(max_distance + 1)]
            for part, size, g in zip(parts, found, growth, strict=True)
        ]
        thresholds = allocate(costs, max_distance)
        total = sum(c[t] for c, t in zip(costs, thresholds, strict=True) if t >= 0)
        if best is None or total < best[0]:
            best = total, parts, thresholds
    return best[1:]


def _mask(bits: Iterable[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def near_pairs(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all values of ``distinct.bits`` differing in ``max_distance`` bits at most.

    Every such pair is linked directly or by way of others, and no link is longer than that
    distance.  ``max_distance`` must be even: points half way are in common then.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    counts = distinct.mapInArrow(_bit_counts, "a long, b long, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((64, 64))
    for a, b, n in counts:
        both[a, b] = n
    total = distinct.count()
    options = [correlated_parts(both, total, n) for n in range(min(2, max_distance + 1), max_distance + 2)]
    every = [(o, i, p) for o, parts in enumerate(options) for i, p in enumerate(parts)]
    value = lambda o, i, p: F.struct(F.lit(o).alias("option"), F.lit(i).alias("part"), F.col("bits").bitwiseAND(_mask(p)).alias("value"))
    shared = distinct.select(F.explode(F.array(*(value(*e) for e in every))).alias("v")).groupBy("v").count()
    # Groups of about the same size are summed: their size is rounded to a quarter of a power of two.
    about = F.when(F.col("count") == 1, F.lit(1.0)).otherwise(F.pow(F.lit(2.0), F.round(F.log2("count") * 4) / 4))
    sizes = [[{} for _ in parts] for parts in options]
    for r in shared.groupBy("v.option", "v.part", about.alias("size")).agg(F.sum("count").alias("rows")).collect():
        sizes[r.option][r.part][r.size] = r.rows
    set_share = both.diagonal() / max(total, 1)
    parts, thresholds = choose_parts(options, sizes, np.clip(set_share**2 + (1 - set_share) ** 2, 0.5, 1), max_distance)
    probes = []
    for i, (part, threshold) in enumerate(zip(parts, thresholds, strict=True)):
        if threshold >= 0:
            for k, free in enumerate(combinations(part, threshold)):
                value = F.col("bits").bitwiseAND(_mask(set(part) - set(free)))
                probes.append(F.struct(F.lit(i).alias("part"), F.lit(k).alias("free"), value.alias("value")))
    probed = distinct.select("bits", F.explode(F.array(*probes)).alias("probe"))
    sizes = probed.groupBy("probe").count().where("count > 1")
    probed = checkpointed(probed.join(sizes, "probe"))
    few = probed.where(F.col("count") <= PAIRWISE).select("probe", "bits")
    pairs = few.withColumnRenamed("bits", "a").join(few.withColumnRenamed("bits", "b"), "probe").where("a < b").select("a", "b")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    many = probed.where(F.col("count") > PAIRWISE).select("bits").distinct()
    flips = [_mask(c) for r in range(max_distance // 2 + 1) for c in combinations(range(64), r)]
    points = many.select("bits", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda m: F.col("bits").bitwiseXOR(m))).alias("point"))
    before = F.lag("bits").over(Window.partitionBy("point").orderBy("bits"))
    chained = points.select(before.alias("a"), F.col("bits").alias("b")).where("a IS NOT NULL")
    return pairs.union(chained).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)``: the smallest ``doc_id`` that near fingerprints lead to.

    Texts without words share the fingerprint 0 and are linked like any other.  Exact copies are
    joined by their fingerprint first, so only different fingerprints are compared.
    """
    found = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(found.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_pairs(distinct.select("bits"), max_distance), "a", "b")
    linked = distinct.join(groups, distinct["bits"] == groups["node"], "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(linked.join(smallest, "component").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: three-word shingles, two bits."""
    found = near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
