"""Hard negatives by exact inner products: rows of another label, nearly as close as a positive.

Both steps, finding positives and negatives, are threshold joins of anchors with all rows.
A join starts at a high threshold, where an inverted index needs few dimensions and norms rule
out most pairs.  Windows that stay short of rows are joined again at a lower threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import stored

#: Vector components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256

#: Anchors joined with one copy of the rows, and tasks that share the rows for them.
ANCHORS_AT_ONCE = 32_768
SLABS = 32

#: Anchors scored at a time within a task.
_TILE = 256

#: Dimensions whose products are added before the remaining norms are looked at again.
_STEP = 8

#: A scaled vector longer than this takes no part: its scores might not be exact.
MAX_NORM = 2.0**26

_LOWEST = -(1 << 62)
_RESULT = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def scaled_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """vec_id, label, whole components and their norm.

    Rows with a null id or label, a null or empty vector, a null or non-finite component or a
    scaled norm above ``MAX_NORM`` are left out.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_NORM))
    norm = F.sqrt(F.aggregate("whole", F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & finite
    return rows.where(usable).select("vec_id", "label", whole.alias("whole")).withColumn("norm", norm).where(F.col("norm") < MAX_NORM)


@dataclass
class _Index:
    """Rows of a batch by dimension; each row keeps its last dimensions out as far as a norm bound allows.

    Rows are sorted by the number of dimensions they list, most first, so that the list of a
    dimension is a leading part of one matrix column.
    """

    values: np.ndarray
    remaining: np.ndarray
    listed: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, reach: float) -> _Index:
        """``reach`` is the least threshold over the norm of its anchor."""
        tails = np.sqrt(np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1])
        remaining = np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1)[:, _cuts(vectors.shape[1])]
        # The first cut whose tail alone cannot lift any anchor to its threshold.
        covered = remaining < max(reach, 0) * (1 - 1e-9)
        covered[:, -1] = True
        listed = covered.argmax(axis=1)
        order = np.argsort(-listed, kind="stable")
        return cls(vectors[order], remaining[order], listed[order], order)


def _cuts(dimensions: int) -> np.ndarray:
    return np.append(np.arange(0, dimensions, _STEP), dimensions)


def _pairs_above(anchors: np.ndarray, tails: np.ndarray, thresholds: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, rows and exact scores of all pairs that reach the anchor's threshold."""
    cuts = _cuts(anchors.shape[1])
    partial = np.zeros((len(anchors), len(index.values)))
    for step in range(len(cuts) - 1):
        some = slice(cuts[step], cuts[step + 1])
        rows = np.searchsorted(-index.listed, -step)  # those that list more than ``step`` groups of dimensions
        if not rows:
            break
        partial[:, :rows] += anchors[:, some] @ index.values[:rows, some].T
    # What the dimensions left out can add is at most the product of the remaining norms.
    at_most = tails[:, index.listed] * index.remaining[np.arange(len(index.listed)), index.listed]
    a, r = np.nonzero(partial + at_most * (1 + 1e-9) + 0.5 >= thresholds[:, None])
    scores = partial[a, r]
    for cut in np.unique(index.listed[r]):
        if cut < len(cuts) - 1:
            unfinished = np.flatnonzero(index.listed[r] == cut)
            for part in np.array_split(unfinished, len(unfinished) // 100_000 + 1):
                rest = slice(cuts[cut], None)
                scores[part] += np.einsum("ij,ij->i", anchors[a[part], rest], index.values[r[part], rest])
    kept = scores >= thresholds[a]
    return a[kept], index.order[r[kept]], scores[kept]


class _Windows:
    """The best rows so far of each anchor's windows within one task."""

    def __init__(self, batch: pa.RecordBatch, wanted: int) -> None:
        column = {name: batch.column(name) for name in ("vec_id", "label", "norm", "low", "high", "slots", "floor")}
        self.ids = column["vec_id"].to_numpy(zero_copy_only=False)
        self.labels = column["label"].to_numpy(zero_copy_only=False)
        self.vectors = _matrix(batch)
        self.thresholds = column["floor"].to_numpy(zero_copy_only=False).astype(float)
        self.first = np.cumsum([0, *(len(one) for one in column["slots"].to_pylist())])
        self.slots, self.low, self.high = (column[name].flatten().to_numpy(zero_copy_only=False) for name in ("slots", "low", "high"))
        self.wanted = wanted
        self.best = np.empty((0, 3), np.int64)  # window, score, vec_id

    def reach(self) -> float:
        norms = np.maximum(np.sqrt(np.square(self.vectors).sum(axis=1)), 1e-300)
        return float((self.thresholds / norms).min())

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer pairs to all windows of their anchors, and keep the best of each window."""
        counts = np.diff(self.first)[anchors]
        pair = np.repeat(np.arange(len(anchors)), counts)
        window = self.first[anchors][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        scores = scores.astype(np.int64)[pair]
        fits = (scores >= self.low[window]) & (scores <= self.high[window])
        found = np.stack([window[fits], scores[fits], ids[pair[fits]]], axis=1)
        rows = np.concatenate([self.best, found])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
        self.best = rows[place < self.wanted]
        # Once a window is full, only rows as good as its last one matter.
        least = self.low.copy()
        full = np.flatnonzero(place == self.wanted - 1)
        least[rows[full, 0]] = rows[full, 1]
        self.thresholds = np.maximum(self.thresholds, np.minimum.reduceat(least, self.first[:-1]))

    def result(self) -> pa.RecordBatch:
        window = self.best[:, 0]
        anchor = np.searchsorted(self.first, window, side="right") - 1
        columns = [self.ids[anchor], self.slots[window].astype(np.int32), self.best[:, 2], self.best[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _joined(anchors: DataFrame, rows: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """Per anchor and slot, the best ``wanted`` rows at or above the anchor's ``floor``, best first.

    ``anchors`` has vec_id, label, whole, norm, floor and, for each of its windows, slots, low
    and high.  Rows are dealt over ``SLABS`` tasks for every ``ANCHORS_AT_ONCE`` anchors; a task
    holds those anchors and one batch of rows.
    """
    size = F.size("whole").alias("size")
    parts = anchors.groupBy(size).agg(F.ceil(F.count(F.lit(1)) / ANCHORS_AT_ONCE).cast("int").alias("parts"))
    per_part = parts.select("size", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt_anchors = (
        anchors.withColumn("size", size).join(parts, "size")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        .withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(SLABS - 1))))
        .select("size", "part", "slab", F.lit(True).alias("anchor"), "vec_id", "label", "whole", "norm", "floor", "slots", "low", "high")
    )
    nothing = [F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in ("floor", "slots", "low", "high")]
    dealt_rows = (
        rows.withColumn("size", size).join(per_part, "size")
        .withColumn("slab", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(SLABS)).cast("int"))
        .select("size", "part", "slab", F.lit(False).alias("anchor"), "vec_id", "label", "whole", "norm", *nothing)
    )
    together = dealt_anchors.unionByName(dealt_rows)
    keys = ["size", "part", "slab"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tiles = None, []
        for batch in batches:
            place = [batch.column(k).to_numpy(zero_copy_only=False) for k in [*keys, "anchor"]]
            changes = np.flatnonzero(np.any([np.diff(p.astype(int)) != 0 for p in place], axis=0)) + 1 if len(batch) > 1 else []
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                if start == end:
                    continue
                some, now = batch.slice(start, end - start), tuple(int(p[start]) for p in place[:3])
                if now != group:
                    yield from (tile.result() for tile in tiles)
                    group, tiles = now, []
                if place[3][start]:
                    tiles += [_Windows(some.slice(at, _TILE), wanted) for at in range(0, len(some), _TILE)]
                elif tiles:
                    _score(tiles, some, same_label)
        yield from (tile.result() for tile in tiles)

    tasks = together.repartition(SLABS * max(per_part.count(), 1), *keys).sortWithinPartitions(*keys, F.desc("anchor"))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = tasks.mapInArrow(scored, _RESULT).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= wanted)


def _score(tiles: Sequence[_Windows], rows: pa.RecordBatch, same_label: bool) -> None:
    vectors, ids, labels = _matrix(rows), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    index = _Index.of(vectors, min(tile.reach() for tile in tiles))
    for tile in tiles:
        squares = np.concatenate([np.square(tile.vectors), np.zeros((len(tile.vectors), 1))], axis=1)
        tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])[:, _cuts(vectors.shape[1])]
        a, r, scores = _pairs_above(tile.vectors, tails, tile.thresholds, index)
        fits = ((tile.labels[a] == labels[r]) == same_label) & (tile.ids[a] != ids[r])
        tile.add(a[fits], scores[fits], ids[r[fits]])


def windowed_neighbours(anchors: DataFrame, rows: DataFrame, wanted: int, same_label: bool, steps: Sequence[float]) -> DataFrame:
    """The first ``wanted`` rows of every window of every anchor: anchor_id, slot, vec_id, score, rank.

    Higher scores come first, ties by smaller vec_id.  ``steps`` are the shares of each
    anchor's ``top`` score at which joins start, falling; the last join goes down to the
    anchor's lowest bound.  An anchor leaves once each of its windows is full.
    """
    found = None
    least = F.array_min("low")
    for step in [*steps, None]:
        floor = least if step is None else F.greatest(least, F.floor(F.col("top") * step).cast("long"))
        current = stored(_joined(anchors.withColumn("floor", floor), rows, wanted, same_label), "threshold-join")
        if step is None:
            return current if found is None else found.unionByName(current)
        full = current.where(F.col("rank") == wanted).groupBy("anchor_id").agg(F.count(F.lit(1)).alias("full"))
        state = anchors.join(full, anchors.vec_id == full.anchor_id, "left")
        done = (F.coalesce("full", F.lit(0)) == F.size("slots")) | (floor == least)
        complete = current.join(state.where(done).select("anchor_id").where("anchor_id is not null"), "anchor_id", "left_semi")
        found = complete if found is None else found.unionByName(complete)
        anchors = stored(state.where(~done).drop("anchor_id", "full"), "short-anchors")
        if anchors.isEmpty():
            return found
    return found


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, vector: str = "embedding"
) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    An anchor is a row for which the SQL condition ``is_anchor`` holds.  Its positives are the
    first ``positives`` other rows of its label, all if there are fewer.  A positive's negatives
    are the first ``negatives`` rows of other labels that score from ``low`` to ``high`` percent
    of the positive.  A positive with a score below zero has none.
    """
    usable = stored(scaled_vectors(rows, vector), "scaled-vectors")
    longest = usable.agg(F.max("norm").alias("longest"))
    anchors = usable.where(is_anchor)
    anywhere = [F.array(F.lit(v).cast(t)).alias(n) for n, v, t in (("slots", 0, "int"), ("low", _LOWEST, "long"), ("high", -_LOWEST, "long"))]
    alone = anchors.crossJoin(F.broadcast(longest)).select("*", *anywhere, (F.col("norm") * F.col("longest")).alias("top")).drop("longest")
    close = windowed_neighbours(alone, usable, positives, True, (0.5, 0.25))
    close = stored(close.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = (
        close.where("positive_score >= 0")
        .select("anchor_id", F.expr(f"struct(rank AS slot, (positive_score * {low:d} + 99) div 100 AS low, positive_score * {high:d} div 100 AS high)").alias("window"))
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list("window")).alias("windows"))
        .select("anchor_id", *[F.col(f"windows.{a}").alias(b) for a, b in (("slot", "slots"), ("low", "low"), ("high", "high"))])
    )
    between = anchors.join(windows, anchors.vec_id == windows.anchor_id).drop("anchor_id").withColumn("top", F.array_max("high"))
    far = windowed_neighbours(between, usable, negatives, False, (0.7, 0.5))
    return (
        far.withColumnRenamed("rank", "place").join(close.withColumnRenamed("rank", "slot"), ["anchor_id", "slot"])
        .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
