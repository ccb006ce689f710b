"""Hard negatives for contrastive training: the candidates that score just below an anchor's positives.

Anchors and candidates are dealt to blocks, and every pair of blocks is one group
of rows.  Within a group, tiles of integer vectors are multiplied by Strassen's
recursion: seven half-sized products instead of eight, in exact 64-bit arithmetic.
Each task keeps only the best few candidates per anchor; their lists are merged
by Spark.  Positives are found first; their scores then set the windows in which
the negatives of a second pass must lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import materialize

#: Factor that turns vector components into integers (rounded down).
SCALE = 256
#: Positives of an anchor, and negatives of each of its positives.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of its positive, in per cent, and at most as much.
LOWEST_PERCENT = 80

#: Rows of a block, on average, and the rows of its tiles.
BLOCK_ROWS = 8_192
TILE_ANCHORS = 512
TILE_CANDIDATES = 4_096
#: Side from which on a product is computed directly.
DIRECT = 16
#: Largest integer component: products of up to 256 components then fit in 64 bits.
LARGEST = 1 << 27


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices of any shape."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return a @ b
    if m % 2 or k % 2 or n % 2:  # zeros fill up to even sides
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
        return strassen(a, b)[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Best:
    """The highest scores of a few candidates; lists merge by offering one to the other."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates in, higher scores first, then smaller ids."""
        if len(scores) > self.size:  # those that tie with the last place stay for the comparison of ids
            enough = scores >= np.partition(scores, -self.size)[-self.size]
            scores, ids = scores[enough], ids[enough]
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        first = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[first], ids[first]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    offsets, values = vectors.offsets.to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _products(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Every anchor's row number with its scores against one tile of candidates after the other."""
    a, c = anchors.column("vector").combine_chunks(), candidates.column("vector").combine_chunks()
    width = max([1, *np.diff(a.offsets.to_numpy()), *np.diff(c.offsets.to_numpy())])
    for left in range(0, len(c), TILE_CANDIDATES):
        tile = _matrix(c.slice(left, TILE_CANDIDATES), width).T
        for top in range(0, len(a), TILE_ANCHORS):
            for row, scores in enumerate(strassen(_matrix(a.slice(top, TILE_ANCHORS), width), tile)):
                yield top + row, scores, slice(left, left + len(scores))


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _positives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best candidates of each anchor's own label."""
    ids, labels = _numbers(anchors, "vec_id", "label")
    others, kinds = _numbers(candidates, "vec_id", "label")
    best = [Best(POSITIVES) for _ in ids]
    for row, scores, at in _products(anchors, candidates):
        wanted = (kinds[at] == labels[row]) & (others[at] != ids[row])
        best[row].offer(scores[wanted], others[at][wanted])
    return _table(ids, [b.scores for b in best], [b.ids for b in best])


def _negatives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best candidates of other labels below each of the anchors' ``ceilings``."""
    ids, labels = _numbers(anchors, "vec_id", "label")
    others, kinds = _numbers(candidates, "vec_id", "label")
    best = [{c: Best(NEGATIVES) for c in row} for row in anchors.column("ceilings").to_pylist()]
    for row, scores, at in _products(anchors, candidates):
        other = kinds[at] != labels[row]
        for ceiling, found in best[row].items():
            wanted = other & (scores <= ceiling) & (scores >= -(-LOWEST_PERCENT * ceiling // 100))
            found.offer(scores[wanted], others[at][wanted])
    flat = [(i, c, b) for i, row in zip(ids, best) for c, b in row.items()]
    return _table([i for i, _, _ in flat], [b.scores for _, _, b in flat], [b.ids for _, _, b in flat], [c for _, c, _ in flat])


def _table(anchors, scores: list[np.ndarray], ids: list[np.ndarray], ceilings=None) -> pa.Table:
    sizes = list(map(len, ids))
    columns = {"anchor_id": anchors, "ceiling": ceilings} if ceilings is not None else {"anchor_id": anchors}
    out = {name: pa.array(np.repeat(np.array(values, np.int64), sizes)) for name, values in columns.items()}
    join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]))
    return pa.table(out | {"other_id": join(ids), "score": join(scores)})


def _blockwise(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], work, schema: str) -> DataFrame:
    """Apply ``work`` to every pair of a block of anchors and a block of candidates."""
    def deal(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # The aliases tell the columns of the two sides apart, which come from one table.
        return (rows.select(*[F.col(c).alias(c) for c in rows.columns], F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).groupBy("_a", "_c"))
    return deal(anchors, "_a", blocks[0], "_c", blocks[1]).cogroup(
        deal(candidates, "_c", blocks[1], "_a", blocks[0])).applyInArrow(work, schema)


def _first(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The ``size`` highest scores of each key with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of every positive of every anchor, from ``vectors`` (vec_id, embedding, label).

    Scores are inner products of the vectors in units of 1 / ``SCALE``, rounded
    down.  An anchor's positives are the ``POSITIVES`` other rows of its label that
    score highest; for each, the result lists the first ``NEGATIVES`` rows of other
    labels whose score lies within the window below the positive's.  Ties go to the
    smaller id.  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.

    Rows without id, label or vector, or with a component that is null, not finite or
    beyond ``LARGEST`` once scaled, take no part.  Of rows that share an id, that with
    the smallest label and vector counts.  Shorter vectors end in zeros.
    """
    scaled = F.transform("embedding", lambda x: F.lit(SCALE) * x.cast("double"))
    rows = materialize(
        vectors.select("vec_id", F.col("label").cast("long").alias("label"), scaled.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
               & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
        .groupBy("vec_id").agg(F.min(F.struct("label", F.transform("vector", lambda x: F.floor(x)).alias("vector"))).alias("_row"))
        .select("vec_id", "_row.*"), "vectors")
    anchors = rows.where(is_anchor)
    blocks = tuple(max(1, -(-n // BLOCK_ROWS)) for n in (anchors.count(), rows.count()))

    positives = materialize(_first(
        _blockwise(anchors, rows, blocks, _positives, "anchor_id long, other_id long, score long"), ["anchor_id"], POSITIVES)
        .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ceilings = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("ceilings"))
    negatives = _first(
        _blockwise(anchors.join(ceilings, "vec_id"), rows, blocks, _negatives, "anchor_id long, ceiling long, other_id long, score long"),
        ["anchor_id", "ceiling"], NEGATIVES)
    return negatives.withColumnRenamed("ceiling", "positive_score").join(positives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
