"""Remove passages that occurred earlier, through a compacted de Bruijn graph of words.

Runs of 20 words are the graph's edges.  Each run is filed under the least
five-word gram in it, so equal runs are filed under the same node, and the runs
that follow each other under one node form a path.  Almost all nodes occur once
and are put aside.  A path whose text occurs elsewhere is one step however many
runs it has; where texts branch at a node, the single runs are compared.  The
places of the first occurrences then tell which words to remove.

Documents are dealt to shares of a few megabytes.  A share asks about each node,
path and run once, so a passage in very many documents is no larger a group
than there are shares.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskforge.llm.hashing import mix, ngrams, signed, word_hashes

WINDOW = 20
GRAM = 5
#: Shares per partition of the input, which keeps a share to a few megabytes.
SHARES_PER_PARTITION = 16
#: What a share is told about a path or a run of its own.
COPIED, OPEN, REPEATED = 0, 1, 2
_LAST = np.iinfo(np.int64).max


class _Share:
    """The runs and paths of some documents, in order of doc_id."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by("doc_id")
        self.table, self.ids, self.texts = table, table.column("doc_id"), table.column("text")
        self.order = self.ids.fill_null(_LAST).to_numpy()
        words, bounds, total = [], [np.zeros(1, np.int64)], 0
        for part in self.texts.chunks:
            for _, found, begins in word_hashes(part, fold=False):
                words.append(found)
                bounds.append(begins[1:] + total)
                total += len(found)
        self.bounds = np.concatenate(bounds)
        self._find_paths(np.concatenate(words) if words else np.empty(0, np.uint64))

    def _find_paths(self, words: np.ndarray) -> None:
        self.runs = ngrams(words, WINDOW)
        n = len(self.runs)
        whole = np.ones(n + 1, bool)  # runs within one document; the last place is a guard
        whole[n] = False
        for end in self.bounds[1:-1].tolist():
            whole[max(end - WINDOW + 1, 0):end] = False
        least, place = ngrams(words, GRAM), np.arange(max(len(words) - GRAM + 1, 0))
        step = 1
        while step < WINDOW - GRAM + 1:  # the least of 2, 4, 8 and then all 16 grams of a run, the first on ties
            lower = least[step:] < least[:-step]
            least, place = np.where(lower, least[step:], least[:-step]), np.where(lower, place[step:], place[:-step])
            step *= 2
        least, place = least[:n], place[:n]
        new = whole[:n].copy()
        new[1:] &= ~whole[:n - 1] | (place[1:] != place[:-1]) if n else False
        self.starts = np.flatnonzero(new)
        breaks = np.flatnonzero(~whole | np.append(new, True))
        self.ends = breaks[np.searchsorted(breaks, self.starts, "right")]  # one past the path's last run
        last = self.runs[self.ends - 1] if n else self.runs
        self.nodes = least[self.starts]
        shape = (place[self.starts] - self.starts) * 64 + self.ends - self.starts
        self.paths = mix(self.runs[self.starts] * np.uint64(3) + mix(last + np.uint64(1)) + shape.astype(np.uint64))

    def where(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and place in it of words counted over the whole share."""
        doc = np.searchsorted(self.bounds, at, "right") - 1
        return self.order[doc], at - self.bounds[doc]

    def open_runs(self, opened: np.ndarray) -> np.ndarray:
        """Places of all runs of the first occurrence of each opened path."""
        first = np.unique(self.paths, return_index=True)[1]
        chosen = np.sort(first[np.isin(self.paths[first], opened)])
        lengths = self.ends[chosen] - self.starts[chosen]
        return np.repeat(self.starts[chosen] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _first(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


def _table(share: int, **columns: np.ndarray) -> pa.Table:
    n = len(next(iter(columns.values())))
    return pa.table({"share": pa.array(np.full(n, share, np.int32))} | {k: pa.array(v) for k, v in columns.items()})


def _nodes(docs: pa.Table) -> pa.Table:
    nodes, counts = np.unique(_Share(docs).nodes, return_counts=True)
    return _table(docs.column("share")[0].as_py(), node=signed(nodes), again=counts > 1)


def _paths(docs: pa.Table, repeated: pa.Table) -> pa.Table:
    if not docs.num_rows or not repeated.num_rows:
        return _table(0, node=np.empty(0, np.int64), path=np.empty(0, np.int64), doc=np.empty(0, np.int64), at=np.empty(0, np.int64))
    share = _Share(docs)
    first = _first(share.paths)
    first = first[np.isin(signed(share.nodes[first]), repeated.column("node").to_numpy())]
    doc, at = share.where(share.starts[first])
    return _table(docs.column("share")[0].as_py(), node=signed(share.nodes[first]), path=signed(share.paths[first]), doc=doc, at=at)


def _told(known: pa.Table, kind: int) -> np.ndarray:
    return known.column("key").to_numpy()[known.column("kind").to_numpy() == kind].astype(np.int64).view(np.uint64)


def _runs(docs: pa.Table, known: pa.Table) -> pa.Table:
    if not docs.num_rows or not len(opened := _told(known, OPEN)):
        return _table(0, run=np.empty(0, np.int64), doc=np.empty(0, np.int64), at=np.empty(0, np.int64))
    share = _Share(docs)
    places = share.open_runs(opened)
    places = places[_first(share.runs[places])]
    doc, at = share.where(places)
    return _table(docs.column("share")[0].as_py(), run=signed(share.runs[places]), doc=doc, at=at)


def _removed(share: _Share, known: pa.Table) -> np.ndarray:
    """For each word of the share whether a run that occurred earlier covers it."""
    later = np.ones(len(share.paths), bool)
    later[_first(share.paths)] = False
    later |= np.isin(share.paths, _told(known, COPIED))
    delta = np.zeros(share.bounds[-1] + 1, np.int64)
    np.add.at(delta, share.starts[later], 1)
    np.add.at(delta, share.ends[later] + WINDOW - 1, -1)
    places = share.open_runs(_told(known, OPEN))
    runs = share.runs[places]
    again = np.ones(len(places), bool)
    again[_first(runs)] = False
    again |= np.isin(runs, _told(known, REPEATED))
    np.add.at(delta, places[again], 1)
    np.add.at(delta, places[again] + WINDOW, -1)
    return np.cumsum(delta[:-1]) > 0


def _kept(docs: pa.Table, known: pa.Table, carried: list[str]) -> pa.Table:
    share = _Share(docs)
    removed = _removed(share, known)
    counts = np.concatenate(([0], np.cumsum(removed)))[share.bounds]
    texts = []
    for i, text in enumerate(share.texts.to_pylist()):
        words = (text or "").encode().split()  # splits at ASCII white space only
        if counts[i] < counts[i + 1]:
            words = compress(words, ~removed[share.bounds[i]:share.bounds[i + 1]])
        texts.append(b" ".join(words))
    return pa.table({"doc_id": share.ids, "n_words": np.diff(share.bounds), "n_removed": np.diff(counts).astype(np.int64),
                     "kept": pa.array(texts, pa.binary()).cast(pa.string())} | {c: share.table.column(c) for c in carried})


def remove_repeats(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept``, its other words joined by one space.

    A word is removed if it lies in a run of 20 words of its document that also
    starts earlier: in a document with a smaller doc_id, or further ahead in the
    same one.  Null and empty texts have no words; texts of fewer than 20 words
    lose none.  Of two rows with the same doc_id the first read counts as earlier.
    ``carried`` names columns of ``docs`` to return as well, which saves a join; they
    must not be named like those above.
    """
    carried = list(carried)
    shares = SHARES_PER_PARTITION * docs.rdd.getNumPartitions()
    dealt = (docs.select("doc_id", "text", *[c for c in carried if c != "text"], F.pmod(F.xxhash64("doc_id"), F.lit(shares)).cast("int").alias("share"))
             .repartition("share"))
    by_share = dealt.groupBy("share")

    # A share lists a node once, so even the most frequent one has no more rows than there are shares.
    nodes = by_share.applyInArrow(_nodes, "share int, node long, again boolean").repartition("node")
    common = nodes.groupBy("node").agg((F.max("again") | (F.count("*") > 1)).alias("common")).where("common")
    repeated = nodes.join(common, "node").select("share", "node")

    paths = by_share.cogroup(repeated.groupBy("share")).applyInArrow(_paths, "share int, node long, path long, doc long, at long")
    first = paths.groupBy("node", "path").agg(F.min(F.struct("doc", "at")).alias("first"))
    branching = first.groupBy("node").agg((F.count("*") > 1).alias("branches"))
    own = F.struct("doc", "at")
    told = (paths.join(first.join(branching, "node"), ["node", "path"])
            .where((F.col("first") < own) | F.col("branches"))
            .select("share", F.when(F.col("first") < own, COPIED).otherwise(OPEN).alias("kind"), F.col("path").alias("key")))

    runs = by_share.cogroup(told.groupBy("share")).applyInArrow(_runs, "share int, run long, doc long, at long")
    earlier = runs.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    found = (runs.join(earlier, "run").where(F.col("first") < own)
             .select("share", F.lit(REPEATED).alias("kind"), F.col("run").alias("key")))

    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string")
    for name in carried:
        schema = schema.add(docs.schema[name])
    return by_share.cogroup(told.union(found).groupBy("share")).applyInArrow(lambda docs, known: _kept(docs, known, carried), schema)
