"""Byte-level BPE encoding and decoding with a given vocabulary.

A sequence of tokens is what the merges of BPE give exactly if every two
neighbours are: if merging the bytes of both gives the two again. So a piece
of text is encoded from left to right with the longest token that is
compatible with the one before, going back where none is. Whether two tokens
are compatible is worked out once and remembered. No position is tried again
after it has failed, so the time is linear in the length of the piece.

The longest token at a position is looked up in the trie of an Aho-Corasick
automaton over the vocabulary, with each byte as the character of that number.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.llm.words import joined, pieces

# How text is parted before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space at an end of a text or beside other white space.
_OTHER_SPACES = re.compile(r" \s|\s |^ | $").search

# Token pairs that a worker remembers before it starts afresh.
REMEMBERED = 500_000
# Encoded words that it remembers before those not met since the last time go.
# Most different words of a corpus occur once, and a worker keeps its memory between tasks.
WORDS = 150_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file: a line for each token with its bytes in base 64 and its id.

    It is read where the job is planned, from a local path or any that Spark
    opens, and sent to the tasks: a vocabulary's size is fixed.
    """
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class Vocabulary:
    """Encodes and decodes single texts."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ids = {base64.b64decode(token).decode("latin-1"): int(i) for token, i in lines}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.split = regex.compile(PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.longest = max(map(len, self.ids))
        self.edges: dict[tuple[int, int], list[tuple[int, str]] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def halves(self, token: str) -> list[str]:
        """The two parts that the last merge of a token joins, or more if merging never gives the token."""
        parts = list(token)
        while len(parts) > 2:
            ranked = [(self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(itertools.pairwise(parts))]
            rank, i = min(ranked)
            if rank == len(self.ids):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[int, str]] | None:
        """What lies at the left (0) or right (-1) edge of a token while it is merged: (rank, part), from its byte on."""
        found = self.edges.get((token, side))
        if found is None:
            text = self.tokens[token]
            parts = self.halves(text)
            inner = [] if len(text) == 1 else self.edge(self.ids[parts[side]], side) if len(parts) == 2 else None
            found = self.edges[token, side] = inner if inner is None else [*inner, (token if len(text) > 1 else -1, text)]
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives the two again.

        Merges run in the order of their ranks. So both edges grow towards
        the tokens, and the tokens stay apart if at no time the parts that
        meet would merge before one of them grows.
        """
        a, b = self.edge(left, -1), self.edge(right, 0)
        fits = a is not None and b is not None
        i = j = 0
        never = len(self.ids)
        while fits:
            grow_a = a[i + 1][0] if i + 1 < len(a) else never
            grow_b = b[j + 1][0] if j + 1 < len(b) else never
            across = self.ids.get(a[i][1] + b[j][1], never)
            if across < grow_a and across <= grow_b and across < never:
                fits = False
            elif grow_a == grow_b == never:
                break
            elif grow_a <= grow_b:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece, given as a string of bytes."""
        if piece in self.ids:
            return [self.ids[piece]]
        ids, pairs, longest_prefix = self.ids, self.pairs, self.automaton.longest_prefix
        path, lengths, at, last = [], [], 0, -1
        length = longest_prefix(piece[: self.longest])
        while True:
            while length:
                token = ids.get(piece[at : at + length])
                if token is not None:
                    fits = last < 0 or pairs.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                length -= 1
            if length:
                path.append(token)
                lengths.append(length)
                at, last = at + length, token
                if at == len(piece):
                    return path
                length = longest_prefix(piece[at : at + self.longest])
            else:  # a shorter token one place back; this place is not reached again, as its tokens are unique
                path.pop()
                length = lengths.pop()
                at, last, length = at - length, path[-1] if path else -1, length - 1

    def encode(self, text: str) -> list[int]:
        """The tokens of a whole text."""
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def packed(self, text: str) -> bytes:
        """The tokens of a whole text as 32-bit integers in a row.

        A single space between two words always starts a piece, so a text
        without other spaces is taken word by word, and most words are known.
        """
        words = [text] if "\0" in text or _OTHER_SPACES(text) else text.replace(" ", "\0 ").split("\0")
        found = list(map(self.known.get, words))
        if None in found:
            found = [ids or self.known.get(word) or self.new_word(word) for word, ids in zip(words, found)]
        return b"".join(found)

    def new_word(self, word: str) -> bytes:
        """The tokens of a word, or part of one, that was not met lately."""
        ids = self.earlier.get(word)
        if ids is None:
            parts = self.split(word)
            if len(parts) == 1:
                ids = array("i", self.encode_piece(word.encode().decode("latin-1"))).tobytes()
            else:
                ids = b"".join([self.known.get(part) or self.new_word(part) for part in parts])
        if len(word) <= 64:
            if len(self.known) >= WORDS:
                self.earlier, self.known = self.known, {}
            self.known[word] = ids
        return ids


@lru_cache(1)
def _vocabulary(ranks: bytes) -> Vocabulary:
    """One for each worker, however many tasks it runs."""
    return Vocabulary(ranks)


@lru_cache(1)
def _contents(ranks: bytes) -> pa.Array:
    """The bytes of each token at the place of its id."""
    tokens = {int(i): base64.b64decode(token) for token, i in map(bytes.split, filter(None, ranks.splitlines()))}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def encode(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of every whole text; a null text is an empty one, which has none.

    Splitting and merging follow the vocabulary's rules; no text is taken for
    a special token. A column named ``out`` is replaced. Without ``keep_text``
    the texts are left out of the result.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in pieces(batches, text):
            each = [vocabulary.packed(x or "") for x in batch.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, each)]) // 4
            ids = pa.array(np.frombuffer(b"".join(each), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ids)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, out])

    kept = [c for c in docs.columns if keep_text or c != text]
    return docs.mapInArrow(run, T.StructType([*docs.select(kept).schema, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null. A column named ``out`` is replaced."""
    encoded = encoded.drop(out)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = _contents(shared.value)
        for batch in pieces(batches, ids):
            yield pa.RecordBatch.from_arrays([*batch.columns, joined(contents, batch.column(ids))], [*batch.schema.names, out])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(out, T.BinaryType())]))
