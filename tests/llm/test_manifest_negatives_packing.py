"""Merkle manifests, hard negatives and packing against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskforge.llm import hard_negatives, merkle_manifest, packing
from riskforge.llm.queries import BYTE_VOCABULARY, vocabulary


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after it on every level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at - at % arity
            proofs[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + arity])))
        nodes = [sha("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
        places = [at // arity for at in places]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_manifest_equals_a_plain_tree(spark, arity):
    rng = random.Random(arity)
    sources = [None, "", "a", "b", "é", "ﬀ", "𝒳"]
    rows = [(i, "hot" if i % 3 else rng.choice(sources), rng.choice([None, "", "x\ny", "é"])) for i in rng.sample(range(1000), 150)]
    rows += [(None, "a", "no id"), (None, "a", "none either")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    built = merkle_manifest.build_manifest(
        table.withColumn("leaf", merkle_manifest.row_digest("doc_id", "source", "text")), "source", "doc_id", arity)
    changed = merkle_manifest.row_digest("doc_id", "source", F.concat("text", F.lit("!")))
    got = {(r.doc_id, r.text): r for r in built.withColumns({
        "folded": merkle_manifest.fold(F.col("leaf"), F.col("proof")), "other": merkle_manifest.fold(changed, F.col("proof")),
        "digest": merkle_manifest.proof_digest(F.col("proof"))}).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, sha("".join(map(field, row))), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[s], key=lambda x: x[:3])], arity) for s in order]
    root, upper = climb([t[0] for t in trees], arity)
    assert len(got) == len(rows)
    for source, (subroot, proofs), rest in zip(order, trees, upper):
        for (_, _, leaf, row), proof in zip(sorted(groups[source], key=lambda x: x[:3]), proofs):
            r = got[row[0], row[2]]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root)
            assert r.digest == sha("".join(b + a for b, a in proof + rest))
            assert (r.other == root) == (row[2] is None)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", sha("x"))], "doc_id long, source string, leaf string")
    row = merkle_manifest.build_manifest(one, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle_manifest.build_manifest(one.limit(0), "source", "doc_id").count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(3)
    for shape in [(1, 1, 1), (17, 33, 65), (40, 64, 100), (33, 0, 5)]:
        a, b = rng.integers(-2**27, 2**27, shape[:2]), rng.integers(-2**27, 2**27, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows):
    """Hard negatives by comparing every anchor with every row."""
    vectors = {}
    for i, v, label in sorted((r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2], r[1]), reverse=True):
        vectors[i] = [int(np.floor(256 * x)) for x in v], label
    out = set()
    for a, (v, label) in vectors.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in vectors.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            found = [s for s in scores if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(found, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vector = lambda: [rng.choice([0.5, 0.25, -0.125, 0.3]) for _ in range(20)]
    rows = [(i, vector(), rng.randrange(3)) for i in range(200)]
    rows += [(i, rows[20][1], rng.randrange(3)) for i in range(200, 260)]  # copies tie
    rows += [(300, None, 1), (301, vector(), None), (302, [None] * 20, 1), (303, [float("nan")] * 20, 1), (304, [float("inf")] * 20, 1),
             (None, vector(), 1), (310, [0.5], 1), (320, [], 2), (7, vector(), 2), rows[10], (330, [-x for x in rows[0][1]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    expected = plain_negatives(rows)
    assert len(expected) > 100
    for block, tile in ((8_192, 4_096), (40, 16)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", tile)
        got = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(6)
    words = ["the", "river", "Ünder", "x,y", "it's", "\n\n", "  ", "42", "한국어", "<|endoftext|>"]
    texts = {i: " ".join(rng.choices(words, k=int(rng.expovariate(0.004)))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: " " * 400_000 + "x", 1003: "word " * 30_000}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int").repartition(3)
    table = table.union(spark.createDataFrame([(None, "no id", 0)], table.schema))
    rows = packing.pack_documents(table, vocabulary(name=BYTE_VOCABULARY)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.tokens) // 4 > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    texts[None] = "no id"
    assert set(pieces) == set(texts)
    for doc, parts in pieces.items():
        parts.sort(key=lambda r: r.start)
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.tokens for r in parts), "<u4").tolist() == ids
        assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids)}
    lengths = []
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        lengths.append(sum(r.length for r in parts))
    assert all(n <= 1_024 and n & (n - 1) == 0 for n in lengths)  # nothing to pad
    assert sum(n < 1_024 for n in lengths) <= 10 * table.rdd.getNumPartitions()
    assert packing.pack_documents(table.limit(0), vocabulary(name=BYTE_VOCABULARY)).count() == 0


def test_documents_go_to_the_cheapest_sequence_with_room():
    pieces = [(n, 0, np.arange(n, dtype=np.uint32), n) for n in (200, 300, 400, 500, 600)]
    filled, left = packing.assign(pieces, [1_000, 1_000])
    assert [[(doc, start, len(ids)) for doc, start, ids, _ in s] for s in filled] == [
        [(600, 0, 600), (300, 0, 300), (200, 0, 100)], [(500, 0, 500), (400, 0, 400), (200, 100, 100)]]
    assert left == []
    filled, left = packing.assign(pieces, [1_000])
    assert [(doc, start, len(ids)) for doc, start, ids, _ in left] == [(500, 400, 100), (400, 0, 400), (300, 0, 300), (200, 0, 200)]
