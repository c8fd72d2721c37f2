"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

Codebooks are fitted by k-means in exact whole numbers.  Every task puts its vectors' parts into metric
trees, built middle-out by the anchors hierarchy: anchors take over the points nearest to them,
their balls are merged upwards into a tree and divided further below.  A ball knows the sum and number of its
points.  In each round the codebook walks down the trees: a ball inherits the entries that can own some of its
points, strikes out those that no longer can, and is added up as a whole as soon as one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.llm.vectors import whole_vectors

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Components are held to this size, so that squared distances stay exact.
LARGEST = 1 << 27
# Vectors in a tree, and points up to which a ball isn't divided.
TREE_POINTS, LEAF_POINTS = 1 << 15, 8
# Groups of equal labels are added up and looked up in this many pieces.
LABEL_PIECES = 16


def ball_type(width: int) -> np.dtype:
    """A ball over points ``first`` to ``last`` of its tree; ``left`` and ``right`` are its halves' numbers, or -1."""
    whole = [(k, np.int64) for k in ("count", "first", "last", "left", "right")]
    return np.dtype([("middle", np.float64, width), ("radius", np.float64), ("total", np.int64, width), *whole])


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """The numbers of ``points`` around each of about the square root of their number of anchors.

    Each new anchor is the point furthest from its own anchor in the widest group, and takes over the points
    nearer to it.  Points less than half way to it from their own anchor can't be, and are not measured.
    """
    owner = np.zeros(len(points), np.int64)
    far = np.linalg.norm(points - points[0], axis=1)
    anchors = [0]
    for k in range(1, int(len(points) ** 0.5) + 1):
        new = int(far.argmax())
        if not far[new]:
            break
        between = np.linalg.norm(points[anchors] - points[new], axis=1)
        near = np.flatnonzero(far > between[owner] / 2)
        distance = np.linalg.norm(points[near] - points[new], axis=1)
        won = distance < far[near]
        owner[near[won]], far[near[won]] = k, distance[won]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The balls of a metric tree over whole-number ``points``, the root last, and the order in which they hold the points."""
    places, order = points.astype(np.float64), []
    balls: list[tuple[int, int, int]] = []

    def grow(own: np.ndarray) -> int:
        groups = anchored(places[own]) if len(own) > LEAF_POINTS else [None]
        if len(groups) == 1:
            order.append(own)
            balls.append((len(own), -1, -1))
            return len(balls) - 1
        tops = [grow(own[g]) for g in groups]
        return merged(tops, np.array([places[own[g]].mean(0) for g in groups]), np.array([len(g) for g in groups], float))

    def merged(tops: list[int], middles: np.ndarray, sizes: np.ndarray) -> int:
        """Merge the two balls that are nearest to each other until one is left."""
        apart = np.linalg.norm(middles[:, None] - middles, axis=2)
        np.fill_diagonal(apart, np.inf)
        for _ in range(len(tops) - 1):
            a, b = divmod(int(apart.argmin()), len(tops))
            balls.append((0, tops[a], tops[b]))
            tops[a] = len(balls) - 1
            middles[a] = (sizes[a] * middles[a] + sizes[b] * middles[b]) / (sizes[a] + sizes[b])
            sizes[a] += sizes[b]
            apart[b], apart[:, b] = np.inf, np.inf
            live = np.isfinite(apart[a])
            apart[a, live] = apart[live, a] = np.linalg.norm(middles[live] - middles[a], axis=1)
        return len(balls) - 1

    root = grow(np.arange(len(points)))
    return _laid_out(points, balls, order, root)


def _laid_out(points: np.ndarray, shape: list[tuple[int, int, int]], leaves: list[np.ndarray], root: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the points of each ball side by side, and measure the balls."""
    balls = np.zeros(len(shape), ball_type(points.shape[1]))
    count, balls["left"], balls["right"] = np.array(shape).T
    last, owned = np.zeros(len(shape), np.int64), iter(leaves)
    own = {i: next(owned) for i in np.flatnonzero(count).tolist()}
    order, at, stack = [], 0, [root]
    while stack:
        i = stack.pop()
        if shape[i][0]:
            order.append(own[i])
            at += shape[i][0]
            last[i] = at
        else:
            stack += shape[i][:0:-1]
    for i in np.flatnonzero(count == 0).tolist():  # halves come before their ball
        count[i], last[i] = count[shape[i][1]] + count[shape[i][2]], last[shape[i][2]]
    order = np.concatenate(order)
    before = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], 0)])
    balls["first"], balls["last"], balls["count"] = last - count, last, count
    balls["total"] = before[last] - before[last - count]
    balls["middle"] = middle = balls["total"] / count[:, None]
    leaf = np.flatnonzero(balls["left"] < 0)
    leaf = leaf[np.argsort(last[leaf])]
    distance = np.linalg.norm(points[order] - np.repeat(middle[leaf], count[leaf], axis=0), axis=1)
    radius = np.zeros(len(shape))
    radius[leaf] = np.maximum.reduceat(distance, last[leaf] - count[leaf])
    halves = np.stack([balls["left"], balls["right"]])
    apart = np.linalg.norm(middle[halves] - middle, axis=2)
    for i in np.flatnonzero(halves[0] >= 0).tolist():
        radius[i] = (apart[:, i] + radius[halves[:, i]]).max()
    balls["radius"] = radius
    return balls, order


def settled(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Which entry owns what: ``("balls", numbers, entries)`` or ``("points", numbers, entries)``.

    ``points`` are in the order of the balls.  An entry equal to an earlier one owns nothing, and of entries equally
    near to a point the first owns it.
    """
    e = entries.astype(np.float64)
    apart = np.linalg.norm(e[:, None] - e, axis=2)
    at = np.array([len(balls) - 1])
    able = ~np.tril(apart == 0, -1).any(1)[None]
    while len(at):
        ball = balls[at]
        near = ((ball["middle"][:, None] - e) ** 2).sum(2)
        near[~able] = np.inf
        best = near.argmin(1)
        # An entry whose whole side of the plane between it and the best one lies outside the ball is struck out.
        able = able & (near - near.min(1)[:, None] <= 2 * ball["radius"][:, None] * apart[best] * (1 + 1e-9) + 1e-9 * (near.min(1)[:, None] + 1))
        whole = able.sum(1) == 1
        yield "balls", at[whole], best[whole]
        leaf = ~whole & (ball["left"] < 0)
        if leaf.any():
            sizes = ball["count"][leaf]
            numbers = np.repeat(ball["first"][leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            distance = ((points[numbers].astype(np.int64)[:, None] - entries) ** 2).sum(2)
            distance[~np.repeat(able[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
            yield "points", numbers, distance.argmin(1)
        rest = ~whole & ~leaf
        at = np.concatenate([ball["left"][rest], ball["right"][rest]])
        able = np.concatenate([able[rest]] * 2)


def sums(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each entry the sum of the points that it owns, and in a last column their number."""
    out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for kind, numbers, owners in settled(balls, points, entries):
        if kind == "balls":
            np.add.at(out, owners, np.column_stack([balls["total"][numbers], balls["count"][numbers]]))
        else:
            np.add.at(out, owners, np.column_stack([points[numbers], np.ones(len(numbers), np.int64)]))
    return out


def owners(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entry nearest to each point."""
    out = np.zeros(len(points), np.int64)
    for kind, numbers, found in settled(balls, points, entries):
        if kind == "points":
            out[numbers] = found
        else:
            for ball, entry in zip(balls[numbers], found, strict=True):
                out[ball["first"] : ball["last"]] = entry
    return out


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of ``TREE_POINTS``; the last may be smaller."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for batch in (whole.slice(at, TREE_POINTS) for at in range(0, len(whole), TREE_POINTS)):
            if sum(map(len, held)) + len(batch) > TREE_POINTS:
                yield pa.concat_batches(held)
                held = []
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def planted(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """``(vec_ids, labels, trees, points, orders)``: a row for some thousand vectors, with a tree for each part."""
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}

    def grown(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            cells = np.zeros((len(batch), parts * width), np.int64)
            cells[:, : flat.shape[1]] = flat
            found = []
            for k in range(parts):
                points = cells[:, k * width : (k + 1) * width]
                balls, order = build(points)
                found.append((balls.tobytes(), points[order].astype(np.int32).tobytes(), order.astype(np.int32).tobytes()))
            lists = [pa.ListArray.from_arrays([0, len(batch)], batch[c]) for c in kinds]
            blobs = [pa.array([list(x)], pa.list_(pa.binary())) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(lists + blobs, ["vec_ids", "labels", "trees", "points", "orders"])

    schema = f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, trees array<binary>, points array<binary>, orders array<binary>"
    return vectors.select("vec_id", "label", "vector").mapInArrow(grown, schema)


def _trees(batch: pa.RecordBatch, width: int) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    for row in zip(*(batch[c] for c in ("trees", "points", "orders")), strict=True):
        yield [
            (np.frombuffer(b.as_buffer(), ball_type(width)), np.frombuffer(p.as_buffer(), np.int32).reshape(-1, width), np.frombuffer(o.as_buffer(), np.int32))
            for b, p, o in zip(*row, strict=True)
        ]


def fit_codebooks(trees: DataFrame, books: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """``books`` (part, entry, component) after ``rounds`` of k-means; means are rounded down, and unused entries stay."""
    parts, entries, width = books.shape
    for _ in range(rounds):

        def added(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, entries, width + 1), np.int64)
            for batch in batches:
                for row in _trees(batch, width):
                    for k, (balls, points, _) in enumerate(row):
                        total[k] += sums(balls, points, books[k])
            cells = total.reshape(-1, width + 1)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells.tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

        columns = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width + 1)]
        rows = trees.select("trees", "points", "orders").mapInArrow(added, "entry int, sums array<long>").groupBy("entry").agg(*columns).collect()
        books = books.reshape(-1, width).copy()
        for entry, *total, count in rows:
            if count:
                books[entry] = [s // count for s in total]
        books = books.reshape(parts, entries, width)
    return books


def encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, label, codes, error)``: the nearest entry for each part, and the sum of the squared distances to them."""
    parts, _, width = books.shape
    kinds = [trees.schema[c].dataType.elementType.simpleString() for c in ("vec_ids", "labels")]

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_trees(batch, width)):
                ids, labels = batch["vec_ids"][i].values, batch["labels"][i].values
                codes, error = np.zeros((len(ids), parts), np.int32), np.zeros(len(ids), np.int64)
                for k, (balls, points, order) in enumerate(row):
                    found = owners(balls, points, books[k])
                    codes[order, k] = found
                    error[order] += ((points - books[k][found]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(coded, f"vec_id {kinds[0]}, label {kinds[1]}, codes array<int>, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows ``(vec_id, label, vector)``, as :func:`encode` gives them, and the codebooks.

    ``vector`` is an array of whole numbers, of one length for all rows; if it can't be cut into equal ``parts``, zeros are
    added at its end.  Codebooks start as the vectors with the smallest ids (of repeated ids the smallest vectors), so fewer vectors than ``entries`` give
    smaller codebooks.  Repeated rows count each time.
    """
    held = vectors.select("vec_id", "label", F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST))).alias("vector"))
    start = [r.vector for r in held.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    width = -(-len(start[0]) // parts) if start else 1
    first = np.zeros((len(start), parts * width), np.int64)
    if start:
        first[:, : len(start[0])] = start
    trees = checkpointed(planted(held, parts, width))
    books = first.reshape(len(start), parts, width).transpose(1, 0, 2)
    if start:
        books = fit_codebooks(trees, books, rounds)
    return encode(trees, books), books


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """A code of a byte per part for each embedding, with its error and that of all embeddings of its label.

    Embeddings that are null or hold null or non-finite components are left out.
    """
    table = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"), "embedding")
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(2.0**40)), F.lit(-(2.0**40)))).cast("long"))
    found, books = compress(table.select("vec_id", "label", whole.alias("vector")))
    rows = checkpointed(found).withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PIECES)))
    # A label may belong to a third of all rows: each piece of its rows finds its own copy of the sum.
    total = rows.groupBy(F.col("label").alias("of"), "piece").agg(F.sum("error").alias("error")).groupBy("of").agg(F.sum("error").alias("label_error"))
    copies = total.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PIECES - 1))))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    joined = rows.join(copies, F.col("label").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("part")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
