"""Find benchmark passages in training documents by winnowed fingerprints.

Every run of ten words holds six runs of five.  Winnowing keeps the least of
those six by hash, so two texts that share ten words in a row keep the same
fingerprint there.  Fingerprints of documents and benchmark items are joined,
and each hit is extended to the ten-word windows around it, which are compared
in turn.  Every shared span of ten words or more is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.columns import NOT_ALPHANUMERIC, let, lower_ascii, window_hashes, words

WINDOW = 10
GRAM = 5
_STARTS = WINDOW - GRAM + 1
#: Benchmark windows up to this number (some 40 MB) are sent to every executor; more are shuffled.
BROADCAST_WINDOWS = 1_000_000
#: Equal rows are judged once and returned as often as they came, at most this many from one array.
_COPIES = 100_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A-Z lower-cased; null has none."""
    return F.transform(words(lower_ascii(text), NOT_ALPHANUMERIC), lambda w: F.xxhash64(w))


def fingerprints(hashes: Column) -> Column:
    """The winnowed fingerprints of a word sequence, each with the words around it.

    Array of structs: ``gram``, the hash of the kept five words; ``start``, where
    ``around`` begins; and ``around``, the words of all windows that hold them.
    """
    def keep(w: Column) -> Column:
        # The hash fills the upper half and the position the lower, so the least value names the first least word.
        placed = F.transform(w, lambda x, i: F.shiftleft(x, 32) + i)
        least = let(placed, lambda v: F.transform(
            F.slice(v, F.lit(1), F.greatest(F.size(v) - F.lit(WINDOW - 1), F.lit(0))),
            lambda x, i: F.least(x, *[F.get(v, i + j) for j in range(1, _STARTS)])))
        def around(x: Column) -> Column:
            at = x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
            first = F.greatest(at - F.lit(_STARTS - 1), F.lit(0))
            return F.struct(F.xxhash64(*[F.get(w, at + j) for j in range(GRAM)]).alias("gram"), first.alias("start"),
                            F.slice(w, first + 1, at - first + F.lit(WINDOW)).alias("around"))
        return F.transform(F.array_distinct(least), around)
    return let(hashes, keep)


def _windows(hashes: Column, start: Column, size: int = WINDOW) -> Column:
    return F.transform(window_hashes(hashes, size), lambda h, i: F.struct(h.alias("window"), (start + i).alias("at")))


def _sized(small: DataFrame) -> DataFrame:
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= BROADCAST_WINDOWS else small


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit`` and ``items``, the benchmark items found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``n_hit``
    counts words inside any shared window.  An item of fewer than ten words is
    one window of its own; for those, windows of just these lengths are compared
    too.  Null and wordless texts have no window and match nothing.  Rows that
    share a doc_id or have none are judged each by its own text.  Items of
    equal text are all reported.  ``hits`` holds the start and length of every
    shared window, in order.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("w")).where(F.size("w") > 0).checkpoint()
    long_items = items.where(F.size("w") >= WINDOW)
    grams = _sized(long_items.select(F.explode(fingerprints(F.col("w"))["gram"]).alias("gram")).distinct()
                   .withColumn("known", F.lit(True)))
    windows = _sized(long_items.select("item_id", F.explode(window_hashes(F.col("w"), WINDOW)).alias("window")).distinct())

    hashed = docs.select("doc_id", F.xxhash64("text").alias("version"), word_hashes(F.col("text")).alias("w"))
    # One row for the document itself, and one for each fingerprint.
    prints = F.concat(F.array(F.lit(None)), let(F.col("w"), fingerprints))
    near = (hashed.select("doc_id", "version", F.size("w").alias("n_words"), F.explode(prints).alias("p"))
            .select("doc_id", "version", F.when(F.col("p").isNull(), F.col("n_words")).alias("n_words"), F.col("p.gram").alias("gram"),
                    F.col("p.start").alias("start"), F.col("p.around").alias("around"))
            .join(grams, "gram", "left").where("gram is null or known"))
    found = (near.select("doc_id", "version", "n_words", F.explode_outer(_windows(F.col("around"), F.col("start"))).alias("x"))
             .select("doc_id", "version", "n_words", F.col("x.window").alias("window"), F.col("x.at").alias("at"), F.lit(WINDOW).alias("length"))
             .join(windows, "window", "left").where("n_words is not null or item_id is not null")
             .select("doc_id", "version", "n_words", "at", "length", "item_id"))
    for size in sorted(r[0] for r in items.where(F.size("w") < WINDOW).select(F.size("w")).distinct().collect()):
        short = _sized(items.where(F.size("w") == size).select("item_id", window_hashes(F.col("w"), size)[0].alias("window")))
        found = found.union(
            hashed.select("doc_id", "version", F.explode(_windows(F.col("w"), F.lit(0), size)).alias("x"))
            .select("doc_id", "version", F.lit(None).cast("int").alias("n_words"), F.col("x.window").alias("window"),
                    F.col("x.at").alias("at"), F.lit(size).alias("length"))
            .join(short, "window").select("doc_id", "version", "n_words", "at", "length", "item_id"))
    hit = F.when(F.col("item_id").isNotNull(), F.struct("at", "length"))
    # Each row has one entry with its number of words.
    judged = (found.groupBy("doc_id", "version")
              .agg(F.max("n_words").cast("long").alias("n_words"), F.count("n_words").alias("copies"),
                   F.sort_array(F.collect_set(hit)).alias("hits"),
                   F.collect_set("item_id").alias("items"))
              .select("doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"), "items", "hits", "copies"))
    part = F.least(F.lit(_COPIES), F.col("copies") - F.col("from")).cast("int")
    return (judged.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(_COPIES).cast("long"))).alias("from"))
            .select("doc_id", "n_words", "n_hit", "items", "hits", F.explode(F.array_repeat(F.lit(0), part)).alias("copy")).drop("copy"))


def hit_words(hits: Column) -> Column:
    """How many words lie inside the sorted spans, each counted once."""
    def add(state: Column, span: Column) -> Column:
        end = span["at"] + span["length"]
        fresh = F.greatest(end - F.greatest(span["at"], state["end"]), F.lit(0))
        return F.struct((state["words"] + fresh).alias("words"), F.greatest(state["end"], end).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(hits, start, add, lambda s: s["words"])
