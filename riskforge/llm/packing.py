"""Packing of tokenized documents into sequences of equal length and similar attention cost.

Attention over a piece of ``n`` tokens costs a linear and a quadratic part.
Documents are taken in descending order of that cost, and each goes to the
sequence that costs least so far among those with room for it.  The sequences
of a window have room for exactly its tokens, so none is padded; a document is
cut only where no sequence can take it whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskforge.llm.bpe import byte_symbols

#: Tokens of a whole sequence.
SEQUENCE = 1_024
#: Tokens that a task gathers before it packs them, 4 bytes each.
WINDOW_TOKENS = 1 << 20
#: Rows tokenized at once.
BATCH_ROWS = 500
#: Cost of a token that attends to nothing, in units of one attended pair of tokens.
TOKEN_COST = 2_048

#: How byte-level vocabularies part a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")

#: A document's part: (doc_id, tokens before it, its ids, tokens of the document).
Piece = tuple[int | None, int, np.ndarray, int]


class ByteBpe:
    """A byte-level vocabulary, read from a ``tokenizers`` JSON file's content."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.special = set(special)
        self.fast = tiktoken.Encoding("documents", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.plain = Tokenizer.from_str(definition)

    def encode(self, text: str) -> np.ndarray:
        """Token ids; names of special tokens in the text become these tokens."""
        named = {name for name in self.special if name in text}
        try:
            return self.fast.encode_to_numpy(text, allowed_special=named, disallowed_special=())
        except ValueError:  # white space of some hundred thousand characters in a row
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def cost(tokens: int) -> int:
    """Estimated cost of attention within a piece."""
    return tokens * (TOKEN_COST + tokens)


def assign(pieces: list[Piece], rooms: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences with the given rooms; returns their pieces, and what no sequence had room for.

    The rooms may hold fewer tokens than there are, never more.
    """
    room, spent = np.array(rooms, np.int64), np.zeros(len(rooms), np.float64)
    filled: list[list[Piece]] = [[] for _ in rooms]
    left: list[Piece] = []
    for doc, start, ids, total in sorted(pieces, key=lambda p: -cost(len(p[2]))):
        while len(ids):
            fits = room >= len(ids)
            if fits.any():
                to = int(np.where(fits, spent, np.inf).argmin())
            elif not room.size or not room[to := int(room.argmax())]:
                left.append((doc, start, ids, total))
                break
            part = ids[:room[to]]
            filled[to].append((doc, start, part, total))
            room[to] -= len(part)
            spent[to] += cost(len(part))
            start, ids = start + len(part), ids[len(part):]
    return filled, left


def _short_rooms(tokens: int) -> list[int]:
    """Powers of two that add up to ``tokens``."""
    return [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]


def pack_documents(docs: DataFrame, definition: str, sequence: int = SEQUENCE, end: int = 0) -> DataFrame:
    """Pack every whole text of ``docs`` (doc_id, text) into sequences of ``sequence`` tokens.

    ``definition`` is the content of the vocabulary's JSON file; ``end`` is the id
    that closes each document.  Returns one row per piece: doc_id; start, the
    tokens of its document before it; length; tokens, its ids as little-endian
    unsigned 32-bit numbers; doc_tokens, the length of its document; sequence_id;
    and offset, its place there.  A null or empty text holds the closing id alone.

    Each task packs its own rows, so nothing is shuffled.  All sequences are whole
    but for the last tokens of a task: these fill sequences of powers of two.
    Rows are documents of their own, also if they share a doc_id or have none.
    The result is repeatable as long as ``docs`` deals the same rows to the same
    partitions, as files do; write other inputs to a table first.
    """
    context = docs.sparkSession.sparkContext.broadcast(definition)  # a fixed file, some 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(context.value).encode
        number = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []
        tokens = 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), ids.tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                              names=[c.split()[0] for c in _SCHEMA.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part, whole = batch.slice(at, BATCH_ROWS), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), end).astype("<u4")
                    cut = len(ids) - len(ids) % sequence
                    whole += [[(doc, i, ids[i:i + sequence], len(ids))] for i in range(0, cut, sequence)]
                    if cut < len(ids):
                        waiting.append((doc, cut, ids[cut:].copy(), len(ids)))
                        tokens += len(ids) - cut
                if whole:
                    yield rows(whole)
                if tokens >= WINDOW_TOKENS:
                    filled, waiting = assign(waiting, [sequence] * (tokens // sequence))
                    tokens %= sequence
                    yield rows(filled)
        if waiting:
            rooms = [sequence] * (tokens // sequence) + _short_rooms(tokens % sequence)
            yield rows(assign(waiting, rooms)[0])

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)
