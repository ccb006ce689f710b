"""Merkle manifest of a table: one digest for all of it, and a short proof for every row.

The rows of a group are the leaves of its tree, in order.  On each level, runs
of ``arity`` consecutive nodes are hashed to their parents until one node, the
subroot, is left; the subroots form a tree of their own in the same way.  A
level joins the nodes with themselves at the computed indexes of their siblings,
and the first node of each run emits the parent.

Digests are SHA-256.  An inner node hashes the hexadecimal text of its children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import materialize

#: Nodes hashed to one parent.
ARITY = 3


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def _hash(digests: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; equal to the manifest's if the row is unchanged."""
    up = F.aggregate(proof, F.unhex(digest), lambda node, level: _hash(F.concat(level["before"], node, level["after"])))
    return F.lower(F.hex(up))


def proof_digest(proof: Column) -> Column:
    """One digest of a proof: of its siblings' digests, level by level, from left to right."""
    levels = F.transform(proof, lambda level: F.lower(F.hex(F.concat(level["before"], level["after"]))))
    return F.sha2(F.array_join(levels, ""), 256)


def _numbered(rows: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """``rows`` with ``_group``, a number that grows with the group, and each row's ``_index`` among its ``_size`` rows.

    Rows are sorted by ranges, so a large group spreads over many tasks; only the
    counts of each range are added up per group.
    """
    keys = [F.asc_nulls_first(F.col("_key")), *order]
    placed = materialize(rows.withColumn("_key", group).repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id()), "merkle", "order")
    part = F.shiftright("_at", 33)  # the upper bits of these ids number the partition
    whole = Window.partitionBy("_key")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("_key", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select(F.col("_key").alias("_range_key"), "_part", F.min("_first").over(whole).alias("_group"),
                      (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(whole).alias("_size")))
    return (placed.join(ranges, F.col("_key").eqNullSafe(F.col("_range_key")) & (part == F.col("_part")))
            .withColumn("_index", F.col("_at") + F.col("_shift")).drop("_key", "_range_key", "_part", "_shift", "_at"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests before and after them in their run, one self-join for each shift within the run."""
    slot = F.col("_index") % arity
    found = nodes
    for shift in range(1, arity):
        other = nodes.select(F.col("_group").alias("_g"), F.col("_index").alias("_i"), F.col("_digest").alias(f"_sibling{shift}"))
        place = F.col("_index") - slot + (slot + shift) % arity
        found = found.join(other, (F.col("_group") == F.col("_g")) & (place == F.col("_i")), "left").drop("_g", "_i")

    def text(wrapped: bool) -> Column:
        # Shifts that run over the end of the run come back at its start.
        shifts = [(s, (slot + s >= arity) == F.lit(wrapped)) for s in range(1, arity)]
        return F.concat(*[F.coalesce(F.when(there, F.col(f"_sibling{s}")), F.lit(b"")) for s, there in shifts])

    return found.select(*nodes.columns, text(True).alias("_before"), text(False).alias("_after"))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the groups' trees from the leaves up, and the one node of each group that is left.

    A group with a single node keeps it as it is until the largest group is done.
    """
    most = nodes.agg(F.max("_size")).first()[0] or 0
    levels: list[DataFrame] = []
    while most > 1 or not levels:
        levels.append(materialize(_with_siblings(nodes, arity), "merkle", "level"))
        parent = F.when(F.col("_size") > 1, _hash(F.concat("_digest", "_after"))).otherwise(F.col("_digest"))
        nodes = levels[-1].where(F.col("_index") % arity == 0).select(
            "_group", F.floor(F.col("_index") / arity).alias("_index"), F.ceil(F.col("_size") / arity).alias("_size"), parent.alias("_digest"))
        most = -(-most // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with the columns of their group's row in ``tops``, whose ``_proof`` grows by each level passed."""
    given = [c for c in tops.columns if c not in ("_group", "_proof")]
    above = tops.withColumn("_index", F.lit(0).cast("long"))
    for number in reversed(range(len(levels))):
        up = above.select(F.col("_group").alias("_g"), F.col("_index").alias("_i"), F.col("_proof").alias("_rest"), *given)
        here = levels[number].join(up, (F.col("_group") == F.col("_g")) & (F.floor(F.col("_index") / arity) == F.col("_i")))
        own = F.array(F.struct(F.col("_before").alias("before"), F.col("_after").alias("after")))
        kept = ["_group", "_index"] if number else [c for c in levels[0].columns if c not in ("_before", "_after")]
        above = here.select(*kept, *given, F.when(F.col("_size") > 1, F.concat(own, "_rest")).otherwise(F.col("_rest")).alias("_proof"))
    return above


def build_manifest(rows: DataFrame, group: str, order: str, arity: int = ARITY) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the siblings that :func:`fold` needs.

    ``rows`` holds each row's digest as ``leaf`` (see :func:`row_digest`) and any
    other columns, which are kept.  Within a group, leaves ascend by ``order``;
    groups ascend by ``group``.  Nulls come first: rows without a group form one of
    their own.  Rows that tie are ordered by their digest, and repeated rows are
    leaves of their own.  An empty table gives an empty manifest.

    Every level is written once, and nodes meet by group and index, so a group of
    any size spreads over all tasks.  Names that start with ``_`` are reserved.
    """
    leaves = materialize(rows.withColumn("_digest", F.unhex("leaf")), "merkle", "leaves")
    levels, subroots = _climb(_numbered(leaves, F.col(group), [F.asc_nulls_first(order), F.asc("_digest")]), arity)
    # The subroots are the leaves of the upper tree, in the order of their groups.
    members = subroots.select(F.col("_group").alias("_of"), F.col("_digest").alias("_subroot"), "_digest")
    upper, root = _climb(_numbered(members, F.lit(0), [F.asc("_of")]), arity)
    no_proof = F.array().cast("array<struct<before:binary,after:binary>>")
    tops = _descend(upper, root.select("_group", F.col("_digest").alias("_root"), no_proof.alias("_proof")), arity)
    found = _descend(levels, tops.select(F.col("_of").alias("_group"), "_subroot", "_root", "_proof"), arity)
    return found.select(*rows.columns, F.lower(F.hex("_subroot")).alias("subroot"), F.lower(F.hex("_root")).alias("root"),
                        F.col("_proof").alias("proof"))
