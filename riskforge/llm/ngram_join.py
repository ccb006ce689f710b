"""Groups of documents with similar sets of word n-grams, by a blocked sparse product.

Documents and n-grams form a sparse incidence matrix; its product with its own
transpose counts the n-grams that two documents share.  The product is computed
block by block, only where rows can be similar.  Rows meet in a block if they
agree in a band of minimum hashes, and in it only rows whose sizes allow the
similarity are multiplied.  Shared n-grams are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.components import connected_components
from riskforge.llm.hashing import mix, ngrams, signed, word_hashes
from riskforge.session import materialize

#: Chance that two documents just similar enough share no band, and so are never compared.
MISSED = 1e-7
MAX_HASHES = 400
#: Matrix entries of one block; larger groups of rows are split into blocks that meet pairwise.
BLOCK_ENTRIES = 1_000_000
#: Members of blocks up to this number (some 60 MB) are sent to the texts; beyond it texts are shuffled to them.
BROADCAST_MEMBERS = 2_000_000


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and hashes per band: the longest bands that miss a pair rarely enough."""
    best = (1, 1)
    for rows in range(1, 30):
        bands = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** rows))) if percent < 100 else 1
        if bands * rows <= MAX_HASHES:
            best = (bands, rows)
    return best


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: the first one's place, all n-grams, and where each text's begin.

    A text of fewer words is one n-gram; a text without words has none.
    """
    for first, words, bounds in word_hashes(texts, fold=True):
        counts = np.diff(bounds)
        grams = ngrams(words, size)
        parts = []
        for start, n in zip(bounds[:-1].tolist(), counts.tolist()):
            if n >= size:
                parts.append(np.unique(grams[start:start + n - size + 1]))
            else:
                parts.append(ngrams(words[start:start + n], n) if n else words[:0])
        yield first, np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, ``class`` (equal for equal sets) and its bands; no class without words."""
    bands, rows = band_shape(percent)
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, bounds in _sets(batch.column("text"), size):
                ids = batch.column("doc_id").slice(first, len(bounds) - 1)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                starts = bounds[:-1][filled]
                classes = np.zeros(len(sizes), np.uint64)
                lists = np.zeros((len(filled), bands), np.uint64)
                if len(filled):
                    classes[filled] = mix(np.add.reduceat(mix(grams), starts) + sizes[filled].astype(np.uint64))
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for i, factor in enumerate(factors):
                        x = short * factor
                        x ^= x >> np.uint32(15)
                        x *= factor
                        least = np.minimum.reduceat(x, starts)
                        lists[:, i // rows] = mix(lists[:, i // rows] * np.uint64(31) + least + np.uint64(i // rows))
                ends = np.zeros(len(sizes) + 1, np.int32)
                ends[1:] = np.cumsum(np.where(sizes > 0, bands, 0))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(signed(classes), mask=sizes == 0),
                     pa.ListArray.from_arrays(ends, signed(lists.reshape(-1)))],
                    names=["doc_id", "n_shingles", "class", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, class long, bands array<long>")


def multiply_block(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar rows of a block, as pairs of classes.

    ``table`` has class, side (0 or 1) and grams.  Rows of side 0 are multiplied
    with those of side 1, or with each other if there is only one side.
    """
    classes = table.column("class").to_numpy()
    lists = table.column("grams").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    side = table.column("side").to_numpy()
    both = bool(side.any()) and not side.all()

    right = np.flatnonzero(side) if both else np.arange(len(sizes))
    right = right[np.argsort(sizes[right], kind="stable")]
    entries = np.concatenate([columns[starts[r]:starts[r + 1]] for r in right])
    begins = np.concatenate(([0], np.cumsum(sizes[right])))
    group = np.arange(len(sizes))
    present = np.zeros(columns.max() + 1, bool)
    for row in np.flatnonzero(side == 0) if both else right:
        size = sizes[row]
        # Sizes further apart can't reach the similarity; without sides the smaller row does the work.
        low = np.searchsorted(sizes[right], -(-size * percent // 100) if both else size)
        high = np.searchsorted(sizes[right], size * 100 // percent, "right")
        others = right[low:high]
        if not len(others) or (group[others] == group[row]).all():
            continue
        own = columns[starts[row]:starts[row + 1]]
        present[own] = True
        shared = np.add.reduceat(present[entries[begins[low]:begins[high]]], begins[low:high] - begins[low], dtype=np.int64)
        present[own] = False
        for other in others[100 * shared >= percent * (size + sizes[others] - shared)]:
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                yield int(classes[row]), int(classes[other])


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    Two documents link if they share at least ``percent`` of all their distinct
    ``size``-word n-grams, A-Z taken as a-z.  A text of fewer words counts as one
    n-gram.  Null, empty and wordless texts have none and link with nothing.
    Documents with equal sets are one row of the matrix, however many there are.
    """
    summaries = materialize(_summaries(docs, size, percent), "ngrams")
    classes = materialize(
        summaries.where("class is not null").groupBy("class")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "ngrams")

    bands = classes.select("class", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    near = connected_components(bands.join(shared, "band").select(F.col("class").alias("a"), F.col("least").alias("b")))

    members = near.select(F.col("node").alias("class"), "component").join(classes.select("class", "doc_id", "n_shingles"), "class")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_ENTRIES).cast("int").alias("blocks"))
    links = _links(docs, materialize(members.join(blocks, "component"), "ngrams"), size, percent)

    groups = connected_components(links)
    first = (groups.join(classes, groups["node"] == classes["class"]).groupBy("component")
             .agg(F.min("doc_id").alias("component_id")).join(groups, "component").select("node", "component_id"))
    alone = classes.select(F.col("class").alias("node"), "doc_id").join(first, "node", "left").select(
        F.col("node").alias("class"), F.coalesce("component_id", "doc_id").alias("component_id"))
    wordless = F.xxhash64("doc_id")  # spreads them; they match no class by the second condition
    return (summaries.select("doc_id", "n_shingles", F.coalesce("class", wordless).alias("class"))
            .join(alone, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes; every row is hashed to one of its component's blocks."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, bounds in _sets(batch.column("text"), size):
                rows = [batch.column(c).slice(first, len(bounds) - 1) for c in ("class", "component", "blocks")]
                yield pa.RecordBatch.from_arrays([*rows, pa.ListArray.from_arrays(bounds.astype(np.int32), signed(found))],
                                                 names=["class", "component", "blocks", "grams"])

    def multiply(table: pa.Table) -> pa.Table:
        pairs = list(multiply_block(table, percent))
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    few = members.count() <= BROADCAST_MEMBERS
    rows = (docs.select("doc_id", "text").join(F.broadcast(members) if few else members.hint("merge"), "doc_id").select("text", "class", "component", "blocks")
            .mapInArrow(grams, "class long, component long, blocks int, grams array<long>")
            .withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")))
    pairs = rows.select("class", "component", "grams", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (pairs.select("component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                         "class", (F.col("own") > F.col("other")).cast("int").alias("side"), "grams")
            .groupBy("component", "left", "right").applyInArrow(multiply, "a long, b long"))
