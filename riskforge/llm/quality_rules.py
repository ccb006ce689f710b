"""Text quality: fixed checks and an ordered list of learned threshold rules.

The list is learned by sequential covering.  Each rule is a conjunction of
thresholds on text statistics that grows one condition at a time on part of
the labelled documents, is pruned on the rest, and then removes the documents
that it covers before the next rule is learned.  The result is a readable,
ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.columns import covered, let, window_hashes, words

SYMBOLS = r"[#*$%&|<>]"
LOUD = r"[A-Z!?]"
REPEAT_WINDOW = 5
#: Labelled documents that the rules are learned from: the first by hashed id.
MAX_LABELLED = 4_000
#: Quantiles of each class that serve as thresholds of a statistic.
CUTS = [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]
MAX_RULES = 12
MAX_CONDITIONS = 3
#: A rule must be right for this share of the documents that it covers.
MIN_PRECISION = 0.8
MIN_COVERED = 8


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text.

    A null text counts as empty; all its counts are 0.  ``n_dup_lines`` counts
    lines holding a word that equal an earlier line; ``n_repeat_words`` counts
    words inside any five-word window that occurs at least twice in the text.
    Columns of these names that ``docs`` has already are replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: (F.size(F.split(full, pattern)) - 1).cast("long")
    lines = F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    tokens = words(full)
    docs = docs.drop("n_dup_lines", "n_symbols", "n_loud", "n_words", "word_chars", "n_repeat_words", "of_words")
    return docs.select("*", F.inline(F.array(F.struct(
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        count(SYMBOLS).alias("n_symbols"),
        count(LOUD).alias("n_loud"),
        let(tokens, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"))).alias("of_words"),
    )))).select("*", "of_words.*").drop("of_words")


def _repeated(hashes: Column) -> Column:
    def marked(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def twice(s: Column) -> Column:
            same = F.transform(s, lambda x, i: F.when(
                (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"])),
                x["i"]))
            return F.sort_array(F.filter(same, lambda x: x.isNotNull()))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            covered(let(placed, twice), REPEAT_WINDOW))
    return let(window_hashes(hashes, REPEAT_WINDOW), marked)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The fixed checks: under ten words, or over a fifth of them in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def rule_features() -> dict[str, Column]:
    """What rules may test: shares of the text, so that length alone says little."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "loud_per_word": per_word("n_loud"),
        "repeated_share": per_word("n_repeat_words"),
        "dup_lines_per_word": per_word("n_dup_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` or, with ``above`` false, ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.cut) == self.above

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def labelled_statistics(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Rule features and ``bad`` (0 or 1) of at most ``limit`` labelled documents.

    Documents that the fixed checks refuse teach nothing and are left out.
    A document labelled twice counts as bad if either label says so.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    stats = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return (stats.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .select(F.col("bad").cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
                    *[c.alias(name) for name, c in rule_features().items()]))


def learn_rules(sample: DataFrame) -> list[Rule]:
    """Ordered rules that mark bad documents, by sequential covering.

    ``sample`` holds the bounded set of :func:`labelled_statistics`.  Ties go to
    the first statistic and the lowest cut, so equal samples give equal rules.
    An empty or one-sided sample gives no rules.
    """
    names = list(rule_features())
    rows = [r.asDict() for r in sample.collect()]
    cuts = sorted({Condition(n, above, q) for n in names for bad in (0, 1) for above in (True, False)
                   for q in _quantiles([r[n] for r in rows if r["bad"] == bad])},
                  key=lambda c: (names.index(c.feature), c.cut, c.above))
    grow, prune = [r for r in rows if not r["held"]], [r for r in rows if r["held"]]
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (rule := _prune(_grow(grow, cuts), prune)):
        caught = [r["bad"] for r in grow + prune if _matches(rule, r)]
        if len(caught) < MIN_COVERED or sum(caught) < MIN_PRECISION * len(caught):
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not _matches(rule, r)] for part in (grow, prune))
    return rules


def _quantiles(values: list[float]) -> list[float]:
    values = sorted(values)
    return [values[int(q * (len(values) - 1))] for q in CUTS] if values else []


def _matches(rule: Rule, row: dict) -> bool:
    return all(c.holds(row) for c in rule)


def _grow(rows: list[dict], cuts: list[Condition]) -> Rule:
    """Add the condition with the most information gained until only bad documents are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < (bad := sum(r["bad"] for r in rows)) < len(rows):
        def gain(c: Condition) -> float:
            kept = [r["bad"] for r in rows if c.holds(r)]
            return sum(kept) * (math.log2(sum(kept) / len(kept)) - math.log2(bad / len(rows))) if sum(kept) else 0.0
        best = max(cuts, key=gain)
        if gain(best) <= 0:
            break
        rule, rows = (*rule, best), [r for r in rows if best.holds(r)]
    return rule


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """The prefix of the rule that separates the held documents best; shorter on ties."""
    def worth(part: Rule) -> float:
        caught = [r["bad"] for r in rows if _matches(part, r)]
        return (2 * sum(caught) - len(caught)) / len(caught) if caught else -1.0
    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression: false for a document that a rule marks."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(F.lit(True) if not rule else _all(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def _all(rule: Rule) -> Column:
    first, *rest = [c.column() for c in rule]
    for condition in rest:
        first = first & condition
    return first


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    Null and empty texts have no words, fail the fixed checks and are not kept.
    """
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (text_statistics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & verdict(rules)))
