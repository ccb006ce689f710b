"""Canonical spellings of category levels.

Two spellings are close if, apart from case and outer white space, they differ by
at most one character.  They are never compared pairwise.  Each text joins one
meeting point per character, named by the text without it and its place: those
who meet there differ at that place alone.  It also joins every level that equals
it without one character.  Levels that meet, directly or through others, form a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.session import materialize

#: Columns whose levels are codes; a near spelling is another code.
CODES = ["PricingStrategy"]

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _meetings(levels: DataFrame) -> DataFrame:
    """(node, point): the points where each distinct text of a column meets others."""
    texts = levels.select("column", "text").distinct()
    at = F.explode(F.when(F.length("text") > 0, F.sequence(F.lit(1), F.length("text"))).otherwise(F.array().cast("array<int>")))
    shorter = (texts.where(~F.col("column").isin(CODES)).select("*", at.alias("at"))
               .withColumn("rest", F.expr("concat(substr(text, 1, at - 1), substr(text, at + 1))")))
    digits = lambda column: F.regexp_replace(column, "[^0-9]", "")
    replaced = shorter.select("column", "text", F.concat_ws("\0", digits("text"), "at", "rest").alias("point"))
    known = texts.select(F.col("column").alias("_c"), F.col("text").alias("_t"))
    removed = (shorter.join(known, (F.col("column") == F.col("_c")) & (F.col("rest") == F.col("_t")))
               .where(digits("text") == digits("rest")).select("column", "text", F.col("rest").alias("point")))
    points = texts.withColumn("point", F.col("text")).union(replaced).union(removed)
    return points.select(F.concat_ws("\0", "column", "text").alias("node"), F.concat_ws("\0", "column", "point").alias("point"))


def _groups(meetings: DataFrame) -> DataFrame:
    """(node, group): the smallest node that each can be reached from.

    Every round passes the smallest known node on through the meeting points and
    then takes over what that node knows, so long chains need few rounds.
    """
    links = materialize(meetings, "levels")
    groups = materialize(links.groupBy("node").agg(F.min("node").alias("group")), "levels")
    while True:
        least = links.join(groups, "node").groupBy("point").agg(F.min("group").alias("least"))
        passed = links.join(least, "point").groupBy("node").agg(F.min("least").alias("near"))
        further = groups.select(F.col("node").alias("near"), F.col("group").alias("far"))
        found = materialize(passed.join(further, "near").select("node", F.least("near", "far").alias("group")), "levels")
        if found.join(groups, ["node", "group"], "left_anti").isEmpty():
            return found
        groups = found


def canonical_levels(vocabulary: DataFrame) -> DataFrame:
    """column, level, canonical_level and transactions for each level of ``vocabulary`` (column, level, transactions).

    Close spellings hold the same digits in the same order, so ``ProductId_1`` never
    joins ``ProductId_2``.  A group's canonical level is the one with the most
    transactions, ties to the lowest by code point.
    """
    levels = materialize(vocabulary.select("column", "level", "transactions",
                                           F.lower(F.regexp_replace("level", _OUTER_SPACE, "")).alias("text")), "levels")
    members = levels.withColumn("node", F.concat_ws("\0", "column", "text")).join(_groups(_meetings(levels)), "node")
    canonical = members.groupBy("group").agg(F.min_by("level", F.struct(-F.col("transactions"), "level")).alias("canonical_level"))
    return members.join(canonical, "group").select("column", "level", "canonical_level", "transactions")
