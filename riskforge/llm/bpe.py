"""Byte-pair encoding and decoding with a given vocabulary.

The distinct words of a partition are laid out as one sequence of symbols, and
an index maps every adjacent pair to all its positions.  Merges are applied in
ascending rank, each at all positions of its pair at once, and the lists of the
pairs beside them are updated.  A word's tokens are then reused for all its
occurrences.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words whose tokens a worker keeps; it starts anew beyond that.
KEPT_WORDS = 400_000
#: Rows encoded at once; their words are held as single strings meanwhile.
BATCH_ROWS = 2_000

#: Control characters that Python counts as white space and Unicode does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary with word ends, read from a ``tokenizers`` JSON file's content.

    Text is composed (NFC), lower-cased and split at white space and by the
    file's own pattern; white space itself is not encoded.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in chain(vocab.items(), self.special.items())}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if len(made) < len(merges) or any(made.get(x, -1) >= rank for rank, m in enumerate(merges) for x in m):
            raise ValueError("merges must be ordered: each after those that make its parts")
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]

        # No byte of UTF-8 is 255, so it parts the pieces.
        symbols = byte_symbols()[:255]
        self.inner = np.array([vocab[s] for s in symbols] + [-1], np.int64)
        self.last = np.array([vocab[s + model["end_of_word_suffix"]] for s in symbols] + [-1], np.int64)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        split = [self._words(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        self._learn(list({w for words in split for w in words if w not in known}))
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by one space, special tokens included."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))

    def _words(self, text: str) -> list[str]:
        if "<|" in text and len(parts := self.at_special.split(text)) > 1:
            # A leading space tells a special token from a word of the same letters.
            return [w for p in parts for w in ([" " + p] if p in self.special else self._words(p))]
        # Lower-casing here maps each character alone; Python would pick the final sigma by its context.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [w for w in _SPACE.split(text) if w] if _NOT_SPACE.search(text) else text.split()

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their tokens."""
        found = [() if w[0] == " " else [w] if w.isascii() and w.isalpha() else self.pieces(w) for w in words]
        tokens, ends = self._merge([p for pieces in found for p in pieces])
        raw, at, piece = tokens.astype(np.int32).tobytes(), 0, 0
        for word, pieces in zip(words, found):
            if word[0] == " ":
                self.known[word] = np.int32(self.special[word[1:]]).tobytes()
                continue
            piece += len(pieces)
            end = 4 * ends[piece - 1] if pieces else at
            self.known[word], at = raw[at:end], end

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_of[at], -1)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, list[int]]:
        """All pieces' tokens in one array, and where each piece ends in it."""
        if not pieces:
            return np.empty(0, np.int64), []
        # The separator in front and behind gives every symbol a neighbour.
        raw = np.frombuffer(b"\xff" + b"".join(p.encode("utf-8", "replace") + b"\xff" for p in pieces), np.uint8)
        token = np.where(np.append(raw[1:], 255) == 255, self.last[raw], self.inner[raw])
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray, ranks: np.ndarray) -> None:
            """Add positions to the lists of their pairs."""
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if len(ranks) > 1:
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in where:
                        where[rank] = []
                        heapq.heappush(active, rank)
                    where[rank].append(places[a:b])

        note(np.arange(len(token) - 1), self._ranks(token[:-1], token[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            lists = where.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if left == right:
                at = _apart(at, after)
            if not len(at):
                continue
            used = after[at]
            token[at], token[used] = merged, -2  # -2 marks a symbol that is used up
            follows = after[at] = after[used]
            before[follows] = at
            ahead = before[at]
            note(np.concatenate((ahead, at)),
                 self._ranks(np.concatenate((token[ahead], token[at])), np.concatenate((token[at], token[follows]))))
        ends = np.cumsum(token >= 0)[np.flatnonzero(token == -1)[1:]]
        return token[token >= 0], ends.tolist()


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one symbol, every second, from the left."""
    kept, taken = [], -1
    for at in places.tolist():
        if at != taken:
            kept.append(at)
            taken = after[at]
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Columns ``doc_id``, ``token_ids`` and ``decoded`` of every whole text.

    ``definition`` is the content of the vocabulary's JSON file.  Null and empty
    texts give no tokens and an empty ``decoded``.  Names of special tokens in a
    text are encoded as these tokens.  Rows are worked on one by one, so a lost
    task is simply run again.
    """
    context = docs.sparkSession.sparkContext.broadcast(definition)  # a fixed file, some 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(context.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                texts = batch.column("text").slice(start, BATCH_ROWS).to_pylist()
                ids = list(bpe.encode([t or "" for t in texts]))
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, BATCH_ROWS), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array([bpe.decode(x) for x in ids], pa.string())],
                    names=["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")
