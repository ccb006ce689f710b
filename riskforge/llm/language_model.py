"""A hierarchical Pitman-Yor language model of words.

Every word is a restaurant whose customers are the words said right after it;
its tables are the customers of a parent restaurant that all words share.  The
seating is sampled by Gibbs sweeps: the customers of every pair of words leave
their tables and are seated again, given the tables of all other pairs.
Predictive probabilities are averaged over the samples of the last sweep.

The end of a text is a word too, and the one before a text's first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.hashing import mix, signed, word_hashes
from riskforge.session import materialize, remove_table, scratch_path, shuffles_removed

#: Sweeps over all pairs, and samples that the last one averages.
SWEEPS, SAMPLES = 3, 4
STRENGTH = 1.0
#: Shares per partition of the input; a share asks for each of its words and pairs once.
SHARES_PER_PARTITION = 4
#: Texts are scored in so many passes; what a pass asks and is told leaves the disk before the next.
PASSES = 4

#: The token that ends every text.
END = np.uint64(0x5DEECE66D1234567)


@dataclass(frozen=True)
class Sizes:
    """What all restaurants share: a fixed number of values, however large the corpus."""

    tokens: int
    words: int
    tables: float
    discount: float
    root_discount: float

    @property
    def root_size(self) -> float:
        return STRENGTH + self.tables

    @property
    def unknown(self) -> float:
        """The parent's probability of a word never seen."""
        return (STRENGTH + self.root_discount * self.words) / self.root_size


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: tokens, the token before each, and where each text begins."""
    for _, words, bounds in word_hashes(texts, fold=True):
        tokens = np.insert(words, bounds[1:], END)
        yield tokens, np.concatenate(([END], tokens[:-1])), bounds + np.arange(len(bounds))


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One value for each word and the word before it; :func:`_pair` gives the same."""
    return words ^ (before << np.uint64(1) | before >> np.uint64(63))


def _pair() -> Column:
    return F.col("word").bitwiseXOR(F.shiftleft("before", 1)).bitwiseXOR(F.shiftrightunsigned("before", 63))


def count_pairs(docs: DataFrame) -> DataFrame:
    """How often each word is said right after each other word, by their hashes, over all whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_tokens(batch.column("text")))
            if parts:
                words, before = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                _, first, said = np.unique(pair_hashes(before, words), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(before[first])), pa.array(signed(words[first])), pa.array(said)],
                                                 names=["before", "word", "said"])

    return (docs.select("text").mapInArrow(run, "before long, word long, said long")
            .groupBy("before", "word").agg(F.sum("said").alias("said")))


def _uniform(hashes: np.ndarray, draw: int) -> np.ndarray:
    """A number between 0 and 1 for each value and draw, whatever else is in the same batch."""
    return ((mix(hashes ^ mix(np.full(1, draw, np.uint64))) >> np.uint64(11)) + 0.5) * 2.0 ** -53


def _binomial(n: np.ndarray, p: np.ndarray, hashes: np.ndarray, draw: int) -> np.ndarray:
    """Binomial draws that depend only on the given hash and the number of the draw.

    Found by adding up probabilities; where more than 30 of either outcome are
    expected, by the normal limit.
    """
    u = _uniform(hashes, 2 * draw)
    out = (u > 1 - p).astype(np.int64)  # right for single trials, which nearly all are
    if len(more := np.flatnonzero(n > 1)):
        out[more] = _many_trials(n[more], p[more], u[more], _uniform(hashes[more], 2 * draw + 1))
    return out


def _many_trials(n: np.ndarray, p: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    rare = np.minimum(p, 1 - p)
    normal = np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v)
    hits = np.clip(np.rint(n * rare + np.sqrt(n * rare * (1 - rare)) * normal), 0, n).astype(np.int64)
    few = n * rare <= 30
    hits[few] = 0
    chance = np.exp(n * np.log1p(-rare))
    total, left = chance.copy(), np.flatnonzero(few & (u > chance))
    while len(left):
        k = hits[left]
        chance[left] *= (n[left] - k) / (k + 1) * rare[left] / (1 - rare[left])
        total[left] += chance[left]
        hits[left] = k + 1
        left = left[(u[left] > total[left]) & (hits[left] < n[left])]
    return np.where(p > rare, n - hits, hits)


def _seat(customers: np.ndarray, elsewhere: np.ndarray, strength: np.ndarray, sizes: Sizes, pairs: np.ndarray, draw: int) -> np.ndarray:
    """Tables that the customers of each pair open when seated one after another.

    ``elsewhere`` counts the word's tables in all other restaurants.  Once a
    pair has many customers they are seated an eighth of their number at a time.
    """
    tables, seated = np.ones(len(customers), np.int64), np.ones(len(customers), np.int64)
    left = np.flatnonzero(customers > 1)
    while len(left):
        n, t = seated[left], tables[left]
        parent = strength[left] * (elsewhere[left] + t - sizes.root_discount) / sizes.root_size
        step = np.minimum(np.maximum(n // 8, 1), customers[left] - n)
        tables[left] = t + _binomial(step, parent / (n - sizes.discount * t + parent), pairs[left], draw)
        draw += 1
        seated[left] = n + step
        left = left[seated[left] < customers[left]]
    return tables


def _sample(pairs: DataFrame, words: DataFrame, sizes: Sizes, sweep: int, samples: int) -> DataFrame:
    """``pairs`` seated again, with the mean number of tables of each over the samples."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            strength = STRENGTH + sizes.discount * b["led"].to_numpy()
            elsewhere = (b["served"] - b["tables"]).to_numpy()
            hashes = pair_hashes(*(b[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word")))
            drawn = [_seat(b["said"].to_numpy(), elsewhere, strength, sizes, hashes, (sweep * SAMPLES + i) << 32) for i in range(samples)]
            yield b[["before", "word", "said"]].assign(tables=sum(drawn) / samples)

    return (pairs.join(words.select("word", "served"), "word").join(words.select(F.col("word").alias("before"), "led"), "before")
            .mapInPandas(run, "before long, word long, said long, tables double"))


def _by_word(pairs: DataFrame) -> DataFrame:
    """Per word: how often it is said, its tables everywhere (``served``) and all tables of its own restaurant (``led``)."""
    none = F.lit(0.0)
    roles = F.array(F.struct("word", "said", F.col("tables").alias("served"), none.alias("led")),
                    F.struct(F.col("before").alias("word"), F.lit(0).cast("long").alias("said"), none.alias("served"), F.col("tables").alias("led")))
    return _sums(pairs.select(F.inline(roles)))


def _sums(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("said", "served", "led")])


def _discount(ones: int, twos: int) -> float:
    return min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)


@shuffles_removed
def train(docs: DataFrame) -> tuple[DataFrame, Sizes]:
    """The model of all whole texts in ``docs``: one row per word and per pair of words, and the shared sizes.

    Rows of words hold their ``count``, the parent's probability ``root`` and the
    parent's weight in their own restaurant, ``parent``; rows of pairs hold
    ``own``, the discounted customers.  Null and empty texts consist of the end
    token alone.  Without any text the model knows no word and gives every token
    the same probability.
    """
    pairs = materialize(count_pairs(docs), "language").withColumn("tables", F.lit(1.0))
    # A pair said once has one table in every sample.
    once, seated = pairs.where("said = 1"), pairs.where("said > 1")
    once_by_word = materialize(_by_word(once), "language")

    folder = scratch_path(docs.sparkSession, "tables", "language")

    def written(table: DataFrame, name: str, sweep: int) -> DataFrame:
        """``table`` in place of the one of the sweep before, which nothing reads any more."""
        table.write.parquet(f"{folder}/{name}/{sweep}")
        remove_table(docs.sparkSession, f"{folder}/{name}/{sweep - 1}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}/{sweep}")

    def restaurants(sweep: int) -> DataFrame:
        return written(_sums(_by_word(seated).unionByName(once_by_word)), "words", sweep)

    words = restaurants(0)
    said = pairs.agg(F.count_if(F.col("said") == 1), F.count_if(F.col("said") == 2)).first()
    served = words.agg(F.count_if(F.col("served") == 1), F.count_if(F.col("served") == 2)).first()
    total = F.coalesce(F.sum("served"), F.lit(0.0))
    tokens, distinct, tables = words.agg(F.coalesce(F.sum("said"), F.lit(0)), F.count(F.lit(1)), total).first()
    sizes = Sizes(tokens, distinct, tables, _discount(*said), _discount(*served))
    for sweep in range(SWEEPS):
        seated = written(_sample(seated, words, sizes, sweep, SAMPLES if sweep == SWEEPS - 1 else 1), "pairs", sweep + 1)
        words = restaurants(sweep + 1)
        sizes = replace(sizes, tables=words.agg(total).first()[0])

    # With the tables of the very samples that are averaged, each restaurant's probabilities sum to 1.
    none = F.lit(0.0)
    parent = (F.lit(STRENGTH) + F.lit(sizes.discount) * F.col("led")) / (F.lit(STRENGTH) + F.col("said"))
    of_words = words.select(F.col("word").alias("entry"), F.col("said").alias("count"),
                            ((F.col("served") - sizes.root_discount) / sizes.root_size).alias("root"), parent.alias("parent"), none.alias("own"))
    of_pairs = once.unionByName(seated).select(_pair().alias("entry"), F.lit(0).cast("long").alias("count"), none.alias("root"), none.alias("parent"),
                                               (F.col("said") - sizes.discount * F.col("tables")).alias("own"))
    return of_words.unionByName(of_pairs), sizes


@shuffles_removed
def score(docs: DataFrame, model: DataFrame, sizes: Sizes) -> DataFrame:
    """Log10 probability of each whole text, by the model and by smoothed word counts.

    Per document: ``n_tokens`` with the end token, ``n_known`` tokens that the
    model knows, ``score``, and ``base_score``, where a word seen ``c`` times has
    probability (c + 0.5) / (tokens + 0.5 * (words + 1)).  All unknown words are
    one event in both.  Documents are dealt to shares that look up each of their
    words and pairs once, so frequent words form no large groups.
    """
    shares = SHARES_PER_PARTITION * docs.rdd.getNumPartitions()
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shares)).cast("int").alias("share"))

    def texts(table: pa.Table) -> pa.Array:
        column = table.column("text").combine_chunks()
        return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column

    def asked(table: pa.Table) -> pa.Table:
        entries = np.unique(np.concatenate([np.unique(np.concatenate((t, pair_hashes(b, t)))) for t, b, _ in _tokens(texts(table))]))
        return pa.table({"share": pa.array(np.full(len(entries), table.column("share")[0].as_py(), np.int32)), "entry": signed(entries)})

    def scored(table: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("entry")
        entries = np.append(known.column("entry").to_numpy(), np.iinfo(np.int64).max)
        # The last place stands for all that the model doesn't know: such a word's own restaurant is empty.
        counts, root, parent, own = (np.append(known.column(c).to_numpy(), last) for c, last in (
            ("count", 0), ("root", sizes.unknown), ("parent", 1.0), ("own", 0.0)))

        def find(hashes: np.ndarray) -> np.ndarray:
            place = np.searchsorted(entries, signed(hashes))
            return np.where(entries[place] == signed(hashes), place, len(entries) - 1)

        out = []
        for tokens, before, bounds in _tokens(texts(table)):
            place = find(tokens)
            host = np.concatenate((find(before[:1]), place[:-1]))
            chance = np.log10(own[find(pair_hashes(before, tokens))] / (STRENGTH + counts[host]) + parent[host] * root[place])
            base = np.log10((counts[place] + 0.5) / (sizes.tokens + 0.5 * (sizes.words + 1)))
            known_tokens = (counts[place] > 0).astype(np.int64)
            out.append([np.diff(bounds), *[np.add.reduceat(x, bounds[:-1]) for x in (known_tokens, base, chance)]])
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0)] * 4
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": columns[0], "n_known": columns[1],
                         "base_score": columns[2], "score": columns[3]})

    def scored_pass(number: int) -> DataFrame:
        by_share = dealt.where(F.col("share") % PASSES == number).repartition("share").groupBy("share")
        found = by_share.applyInArrow(asked, "share int, entry long").join(model, "entry")
        return materialize(by_share.cogroup(found.groupBy("share")).applyInArrow(
            scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"), "language")

    return reduce(DataFrame.unionByName, map(scored_pass, range(PASSES)))
